"""Daily aggregates of the tag table, stored so that queries over long time ranges need not scan it."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenorline import schemas
from tenorline.functions.times import TimeRange
from tenorline.operators.sketches import daily_user_sketches
from tenorline.operators.trends import daily_summary
from tenorline.sources.dataset import ParquetTable
from tenorline.sources.keyed import KeyedTable
from tenorline.sources.snapshots import PartitionedSnapshots

_TAG_DAY = schemas.struct(tag=schemas.STRING, tag_date=schemas.DATE, hits=schemas.LONG)
ROLLUP = schemas.extend(
    _TAG_DAY,
    posts=schemas.LONG,
    users=schemas.LONG,
    positive_hits=schemas.LONG,
    negative_hits=schemas.LONG,
    mean_sentiment=schemas.DOUBLE,
)
USER_SKETCHES = schemas.extend(_TAG_DAY, users=schemas.BINARY)


class DailyTable:
    """An aggregate table with one row per tag and UTC day, partitioned by day."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        summarize: Callable[[DataFrame], DataFrame],
    ):
        self._days = PartitionedSnapshots(spark, path, schema, "tag_date")
        self._summarize = summarize

    def refresh(
        self,
        tags: ParquetTable | KeyedTable,
        date_range: tuple[date, date] | None = None,
    ) -> None:
        """Recompute all partitions, or only the inclusive ``date_range``, e.g. after late-arriving data."""
        tags_df = tags.read(TimeRange.of_days(*date_range) if date_range else None)
        summary_df = self._summarize(tags_df).hint("rebalance", "tag_date")
        self._days.replace(
            summary_df.sortWithinPartitions("tag_date", "tag"),
            _list_iso_dates(date_range) if date_range else None,
        )

    def read(self, date_range: tuple[date, date] | None = None) -> DataFrame:
        """Read all partitions, or only those in the inclusive ``date_range``."""
        if date_range is None:
            return self._days.read()
        partition_dirs = self._days.partition_folders()
        return self._days.read_partitions(
            partition_dirs[day]
            for day in _list_iso_dates(date_range)
            if day in partition_dirs
        )


def tag_rollup(spark: SparkSession, path: str) -> DailyTable:
    return DailyTable(spark, path, ROLLUP, daily_summary)


def tag_user_sketches(spark: SparkSession, path: str) -> DailyTable:
    return DailyTable(spark, path, USER_SKETCHES, daily_user_sketches)


def _list_iso_dates(date_range: tuple[date, date]) -> list[str]:
    start_date, end_date = date_range
    return [
        (start_date + timedelta(days=n)).isoformat()
        for n in range((end_date - start_date).days + 1)
    ]
