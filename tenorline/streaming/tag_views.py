"""Views maintained from a stream of tag rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, window

from tenorline import schemas
from tenorline.functions import search
from tenorline.operators.sketches import get_heavy_hitters, update_frequency_summary
from tenorline.sources.snapshots import Snapshots
from tenorline.sources.table_spec import TableSpec
from tenorline.streaming.job import RETAINED_SNAPSHOTS, StreamingJob, TableView


class SlidingSentiment(TableView):
    """Aggregates hit counts and sentiment for the watched tags over a sliding window.

    There is no watermark, so late rows are always accepted and windows never close. State grows with
    the number of watched tags times the number of windows, not with the number of rows.
    """

    SPEC = TableSpec(
        schemas.struct(
            tag=schemas.STRING,
            window_start=schemas.TIMESTAMP,
            hits=schemas.LONG,
            negative_hits=schemas.LONG,
            mean_sentiment=schemas.DOUBLE,
            version=schemas.LONG,
        ),
        key=("tag", "window_start"),
        precedence=("version", "hits", "negative_hits", "mean_sentiment"),
        partition="month",
        time="window_start",
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        watched_tags: Sequence[str],
        length: str = "1 hour",
        slide: str = "10 minutes",
    ):
        super().__init__(spark, output_dir)
        self._watched = watched_tags
        self._length = length
        self._slide = slide

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            source.filter(search.match_any_term("tag", self._watched))
            .groupBy("tag", window("datetime", self._length, self._slide))
            .agg(
                count("*").alias("hits"),
                count_if(col("sentiment") < 0).alias("negative_hits"),
                avg("sentiment").alias("mean_sentiment"),
            )
            .withColumn("window_start", col("window.start"))
        )


class FrequentTags(StreamingJob):
    """Maintains a tag cloud over an unbounded stream, using a frequency summary with a fixed number of counters.

    The summary is saved under each batch ID, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, output_dir: str, counters: int = 2000):
        super().__init__(spark, f"{output_dir}/progress")
        self._counters = counters
        schema = schemas.struct(tag=schemas.STRING, est_hits=schemas.LONG)
        self.summaries = Snapshots(
            spark, f"{output_dir}/summary", schema, keep=RETAINED_SNAPSHOTS
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return source.select("tag")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.summaries.publish(
            update_frequency_summary(self.summaries.read(), batch_df, self._counters),
            batch_id,
        )

    def read(self, share: float = 0.002) -> DataFrame:
        """Return every tag with at least ``share`` of the rows so far. Tags just below the threshold may be included."""
        return get_heavy_hitters(self.summaries.read(), self._counters, share)
