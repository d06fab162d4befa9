"""Secondary index from post ID to day partitions, used to prune partitions in lookups by ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, shiftright

from tenorline import schemas
from tenorline.functions.times import utc_day
from tenorline.operators.joins import JoinSide
from tenorline.runtime import ScratchTables
from tenorline.sources import files, probing
from tenorline.sources.store import Store
from tenorline.sources.table_spec import TableSpec

# IDs increase over time, so partitions based on their high-order bits fill sequentially.
_RANGE_BITS = 56
_MIN_GROWTH = 0.25

_SPEC = TableSpec(
    schemas.struct(
        id_range=schemas.INT,
        tweet_id=schemas.STRING,
        day=schemas.DATE,
        version=schemas.LONG,
    ),
    key=("id_range", "tweet_id", "day"),
    precedence=("version",),
    partition="id_range",
    file_order=("tweet_id",),
)


class PostIds:
    """The distinct ``tweet_id`` values of a DataFrame, prepared for lookups in other tables."""

    def __init__(self, rows: DataFrame, scratch: ScratchTables):
        self._ids = JoinSide(
            rows.select("tweet_id").distinct(),
            keep=scratch.table,
            least=F.min("tweet_id"),
            greatest=F.max("tweet_id"),
            ranges=collect_set(_id_range().cast("string")),
        )
        self.ranges: list[str] = self._ids.measures["ranges"]
        within_probe_limit = self._ids.count <= probing.MAX_PROBES
        self._listed = (
            [row.tweet_id for row in self._ids.rows.collect()]
            if within_probe_limit
            else None
        )

    def among(self, rows: DataFrame, id_column: str = "tweet_id") -> DataFrame:
        """Filter ``rows`` to these IDs, pushing down an IN list for small sets and a min/max range otherwise."""
        min_id, max_id = (
            lit(self._ids.measures[bound]) for bound in ("least", "greatest")
        )
        predicate = (
            col(id_column).between(min_id, max_id)
            if self._listed is None
            else col(id_column).isin(self._listed)
        )
        return self._ids.joined_to(
            rows.filter(predicate), [id_column], "left_semi", tweet_id=id_column
        )


class PostDayIndex:
    """A narrow table of post IDs and days. Posts are indexed before they are stored, so none is ever missing."""

    def __init__(self, store: Store):
        self._store = store
        self._table = store.table("post_days", _SPEC)

    def start(self) -> None:
        """Backfill the index from the store's existing posts, unless a backfill has already completed."""
        marker_path = f"{self._table.path}/started"
        if not files.exists(self._store.spark, marker_path):
            if not (self._store.sentences.is_new() and self._store.tags.is_new()):
                tagged_df = self._store.tags.read_written().select(
                    col("tweetid").alias("tweet_id"), "datetime"
                )
                self.record(
                    self._store.sentences.read_written()
                    .select("tweet_id", "datetime")
                    .union(tagged_df)
                )
            files.make_dir(self._store.spark, marker_path)

    def record(self, posts_df: DataFrame) -> None:
        day = utc_day(col("datetime")).alias("day")
        self._table.upsert(
            posts_df.select(_id_range().alias("id_range"), "tweet_id", day).distinct()
        )

    def of(self, ids: PostIds) -> list[str]:
        """Return the day partitions in which any of these posts has ever been stored."""
        days_df = (
            ids.among(self._table.read_written(ids.ranges))
            .select(col("day").cast("string"))
            .distinct()
        )
        return [row.day for row in days_df.collect()]

    def compact(self) -> None:
        self._table.compact(_MIN_GROWTH)


def _id_range() -> Column:
    return coalesce(
        shiftright(col("tweet_id").try_cast("long"), _RANGE_BITS), lit(0)
    ).cast("int")
