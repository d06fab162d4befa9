"""Partitioned snapshots exposed as Spark bucketed tables, for shuffle-free joins on the bucket key.

Spark reads bucketing metadata only from its catalog, so each snapshot is registered lazily as an
external table whose partitions point to the snapshot's directories. The session's in-memory catalog
is sufficient: all durable state is in those directories, and dropping a table does not delete them.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from tenorline.runtime import (
    bounded_tasks,
    estimate_input_bytes,
    is_local,
    session_settings,
    shuffle_partitions,
)
from tenorline.sources import files
from tenorline.sources.snapshots import SnapshotMetadata, PartitionedSnapshots

# Number of buckets per partition for a new table. A merge runs one task per bucket.
BUCKETS = "spark.tenorline.buckets"
# Maximum average bucket size before a partition needs more buckets.
MAX_BUCKET_BYTES = 256 << 20
# Maximum Parquet input per bucket when a job's full input is known up front.
BUCKET_INPUT_BYTES = 32 << 20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def default_buckets(spark: SparkSession) -> int:
    num_cores = spark.sparkContext.defaultParallelism
    return int(
        spark.conf.get(
            BUCKETS,
            str(
                num_cores
                if is_local(spark)
                else max(num_cores, shuffle_partitions(spark))
            ),
        )
    )


@contextmanager
def sized_for(*inputs: DataFrame) -> Iterator[None]:
    """Set the bucket count for tables written within the context, based on the size of ``inputs``.

    A merge sorts a whole bucket in one task, and each bucket adds one file per day, so use the smallest
    multiple of the core count that bounds the bucket size. An explicit ``BUCKETS`` setting takes precedence.
    """
    spark = inputs[0].sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    required_buckets = num_cores * (
        estimate_input_bytes(inputs) // (num_cores * BUCKET_INPUT_BYTES) + 1
    )
    num_buckets = spark.conf.get(BUCKETS, str(required_buckets))
    with session_settings(spark, {BUCKETS: num_buckets}), bounded_tasks(
        *inputs, pieces=required_buckets
    ):
        yield


def scale_bucket_count(num_buckets: int, partition_bytes: int) -> int:
    """Double ``num_buckets`` until ``partition_bytes`` fits, so that a growing table is rarely rewritten."""
    while partition_bytes > num_buckets * MAX_BUCKET_BYTES:
        num_buckets *= 2
    return num_buckets


def bucket_id(key: Sequence[str], num_buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to a row."""
    return pmod(F.hash(*key), lit(num_buckets))


class BucketedSnapshots(PartitionedSnapshots):
    """Partitioned snapshots that are bucketed by ``key`` when written with ``replace_in_buckets``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: str,
        key: Sequence[str],
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, schema, partition, options)
        self._key = list(key)
        self._declared: str | None = None

    def buckets(self, version: int | None = None) -> int | None:
        """Return the bucket count of a snapshot (the latest by default), or None if it is not bucketed."""
        return self.note(version).get("buckets")

    def replace_in_buckets(
        self,
        df: DataFrame,
        num_buckets: int,
        partitions: Iterable[object] | None = None,
    ) -> int:
        """Like ``replace``, but bucketed. If ``partitions`` is set, all others must have the same bucket count.

        The previous snapshot stays in the catalog for in-flight queries; the one before it is dropped.
        """
        metadata = self.note()
        version = self.replace(
            df,
            partitions,
            {
                "buckets": num_buckets,
                "table": _new_table_name(),
                "previous": metadata.get("table"),
            },
        )
        if metadata.get("previous"):
            self.spark.sql(f"DROP TABLE IF EXISTS {metadata['previous']}")
        return version

    def as_table(self, version: int) -> DataFrame:
        """Read a bucketed snapshot as a catalog table. Queries list only the directories left after partition pruning."""
        metadata = self.note(version)
        table_name = metadata["table"]
        if self._declared != table_name:
            root = files.qualify_path(self.spark, self.path)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({self.schema.toDDL()}) USING parquet "
                f"PARTITIONED BY ({self.partition}) "
                f"CLUSTERED BY ({', '.join(self._key)}) INTO {metadata['buckets']} BUCKETS "
                f"LOCATION {_quote_sql_string(root + self.folder(version).removeprefix(self.path))}"
            )
            partition_clauses = [
                f"PARTITION ({self.partition} = {'NULL' if value == _NULL_PARTITION else _quote_sql_string(value)}) "
                f"LOCATION {_quote_sql_string(root + partition_dir.removeprefix(self.path))}"
                for value, partition_dir in self.partition_folders(version).items()
            ]
            if partition_clauses:
                self.spark.sql(
                    f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
                )
            self._declared = table_name
        return self.spark.table(table_name).select(self.schema.names)

    def _save(self, df: DataFrame, path: str, metadata: SnapshotMetadata) -> None:
        if "buckets" not in metadata:
            return super()._save(df, path, metadata)
        table_name = _new_table_name()
        writer = (
            self._writer(df)
            .partitionBy(self.partition)
            .bucketBy(metadata["buckets"], self._key)
        )
        writer.option("path", files.qualify_path(self.spark, path)).saveAsTable(
            table_name
        )
        self.spark.sql(f"DROP TABLE {table_name}")


def _new_table_name() -> str:
    return f"spark_catalog.default.tenorline_{uuid.uuid4().hex}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
