"""Input tables stored by name as plain Parquet in a single data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tenorline import schemas
from tenorline.functions.times import TimeRange
from tenorline.runtime import batch_limit_options
from tenorline.sources import files
from tenorline.sources.keyed import KeyedTable
from tenorline.sources.store import SENTENCE_TABLE, TAG_TABLE, validate_name


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet file or directory with an explicit schema."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self, time_range: TimeRange | None = None) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return (
            df if time_range is None else df.filter(time_range.holds(col("datetime")))
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read existing and newly arriving files as a stream. Raise if the path does not exist."""
        reader = self.spark.readStream.schema(self.schema).options(
            **batch_limit_options(self.spark, files_per_batch)
        )
        if not files.is_file(self.spark, self.path):
            return reader.parquet(self.path)
        # The file stream source rejects a single file path, but accepts a glob that matches it.
        parent_dir, separator, file_name = self.path.rpartition("/")
        return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")


class Dataset:
    """The tables in a data directory, or in one ``namespace`` under it. Jobs read only the tables they need.

    If the directory is a store namespace, ``sentences`` and ``tags`` resolve to the store's keyed
    tables, so jobs that read them work on both a live store and Parquet dumps.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, namespace: str | None = None
    ):
        data_dir = str(data_dir).rstrip("/") + (
            f"/{validate_name(namespace)}" if namespace else ""
        )

        def get_table(name: str, schema: StructType) -> ParquetTable:
            return ParquetTable(spark, f"{data_dir}/{name}.parquet", schema)

        self.raw_posts = get_table("raw_posts", schemas.RAW_POSTS)
        self.feed_messages = get_table("feed_messages", schemas.FEED_MESSAGES)
        self.scored_lines = get_table("scored_lines", schemas.SCORED_LINES)
        self.rated_sentences = get_table("rated_sentences", schemas.RATED_SENTENCES)
        self.lexicon = get_table("polarity_lexicon", schemas.LEXICON)
        self.tracked_terms = get_table("tracked_terms", schemas.TRACKED_TERMS)
        self.saved_searches = get_table("saved_searches", schemas.SAVED_SEARCHES)
        self.place_names = get_table("place_names", schemas.PLACE_NAMES)

        self.sentences: ParquetTable | KeyedTable = get_table(
            "stored_sentences", schemas.SENTENCES
        )
        self.tags: ParquetTable | KeyedTable = get_table("stored_tags", schemas.TAGS)
        stored_tags = KeyedTable(spark, f"{data_dir}/tags", TAG_TABLE)
        if stored_tags.exists():
            self.sentences = KeyedTable(spark, f"{data_dir}/sentences", SENTENCE_TABLE)
            self.tags = stored_tags

    def tag_stream(self) -> DataFrame:
        """The tag rows as they land in ``stored_tags.parquet``. A store rewrites its rows, and is refused."""
        if not isinstance(self.tags, ParquetTable):
            raise ValueError(
                f"{self.tags.path} is a store's table, which cannot be followed as a stream"
            )
        return self.tags.stream()
