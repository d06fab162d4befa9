"""Salted and broadcast joins for data with skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StringType

from tenorline.runtime import checkpoint, materialize_with_metrics, shuffle_partitions

# A key with more rows than this is hot, and is split into salt buckets of about this size.
ROWS_PER_PIECE = 50_000
# Cap the number of salted keys to bound their broadcast size. Any other key has under 0.1% of
# the rows; it is joined unsalted, or split by Spark's adaptive skew handling.
MAX_HOT_KEYS = 1_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32

SALT = "_salt"


def find_hot_keys(
    rows: DataFrame, join_keys: Sequence[str], size: str | None = None
) -> DataFrame:
    """Return the hash and salt bucket count of each hot key in ``rows``.

    If the input is already aggregated by key, ``size`` names its row count column.
    """
    key_hash = xxhash64(*join_keys).alias("_key")
    key_counts = (
        rows.groupBy(key_hash).count()
        if size is None
        else rows.select(key_hash, col(size).alias("count"))
    )
    max_buckets = shuffle_partitions(rows.sparkSession) * 4
    num_buckets = least(ceil(col("count") / ROWS_PER_PIECE), lit(max_buckets))
    return (
        key_counts.filter(col("count") > ROWS_PER_PIECE)
        .orderBy(desc("count"), "_key")
        .limit(MAX_HOT_KEYS)
        .groupBy("_key")
        .agg(F.max(num_buckets).cast("int").alias("_pieces"))
    )


def add_salt(
    rows: DataFrame, join_keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Assign each row to a salt bucket by hashing its contents, so task retries are deterministic."""
    salt = pmod(xxhash64(*rows.columns), col("_pieces")).cast("int")
    return (
        _with_salt_bucket_count(rows, join_keys, hot_keys)
        .withColumn(SALT, salt)
        .drop("_pieces")
    )


def replicate_per_salt(
    rows: DataFrame, join_keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Replicate each row once per salt bucket of its key."""
    salts = explode(sequence(lit(0), col("_pieces") - 1))
    return (
        _with_salt_bucket_count(rows, join_keys, hot_keys)
        .withColumn(SALT, salts)
        .drop("_pieces")
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``rows``.

    Spark's skew join optimization is skipped when the other side is an aggregate on the same key,
    which is the usual case here. Only hot-key rows of ``lookup`` are replicated. Detecting hot keys
    costs a pass over ``rows``, unless ``size`` names a ``lookup`` column of approximate per-key counts.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the rows of the lookup side")
    hot_keys = (
        find_hot_keys(rows, join_keys)
        if size is None
        else find_hot_keys(lookup, join_keys, size)
    )
    return (
        add_salt(rows, join_keys, hot_keys)
        .join(replicate_per_salt(lookup, join_keys, hot_keys), [*join_keys, SALT], how)
        .drop(SALT)
    )


class JoinSide:
    """A materialized DataFrame whose estimated size determines the join strategy.

    Small tables are broadcast to avoid shuffling the other side, which adaptive execution would
    shuffle before it knew this side's size. Large tables use a salted join.
    Additional ``aggregates`` are computed in the same pass and stored in ``measures``. The rows are
    checkpointed, unless ``keep`` materializes them elsewhere, such as in ``ScratchTables``.
    """

    def __init__(
        self,
        rows: DataFrame,
        max_broadcast_bytes: int | None = None,
        keep: Callable[[DataFrame], DataFrame] = checkpoint,
        **aggregates: Column,
    ):
        string_cols = [
            field.name
            for field in rows.schema.fields
            if isinstance(field.dataType, StringType)
        ]
        byte_lengths = [coalesce(octet_length(name), lit(0)) for name in string_cols]
        row_bytes = sum(byte_lengths, lit(_ROW_OVERHEAD_BYTES + 8 * len(rows.columns)))
        self.rows, self.measures = materialize_with_metrics(
            keep, rows, count=count("*"), bytes=F.sum(row_bytes), **aggregates
        )
        self.count = self.measures["count"]
        broadcast_threshold = (
            MAX_BROADCAST_BYTES if max_broadcast_bytes is None else max_broadcast_bytes
        )
        self.is_small = (self.measures["bytes"] or 0) <= broadcast_threshold

    def joined_to(
        self,
        left: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        size: str | None = None,
        **renames: str,
    ) -> DataFrame:
        """Join ``left`` with this table, first renaming this table's columns as ``old=new``."""
        right = self.rows.toDF(*[renames.get(name, name) for name in self.rows.columns])
        if self.is_small:
            return left.join(broadcast(right), list(join_keys), how)
        return skew_join(left, right, join_keys, how, size)


def _with_salt_bucket_count(
    rows: DataFrame, join_keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    joined = rows.withColumn("_key", xxhash64(*join_keys)).join(
        broadcast(hot_keys), "_key", "left"
    )
    return joined.select(*rows.columns, coalesce("_pieces", lit(1)).alias("_pieces"))
