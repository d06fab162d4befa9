"""Top-k and ranking operators that avoid sorting an entire input or group in a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tenorline.runtime import save_table

Order = Sequence[Column | str]

_SAMPLE_STEP = 100
# monotonically_increasing_id uses this many low bits for the position within a partition, and the rest for its ID.
_POSITION_BITS = 33


def top_k(df: DataFrame, order: Order, k: int, rank: str = "rank_no") -> DataFrame:
    """Return the first ``k`` rows by ``order``, with a 1-based rank as the first column.

    Each partition computes a local top ``k``, and only those rows are merged.
    """
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.select(F.row_number().over(Window.orderBy(*order)).alias(rank), "*")


def numbered(
    df: DataFrame,
    order: Order,
    rank: str = "row_no",
    materialize: Callable[[DataFrame], DataFrame] = save_table,
) -> DataFrame:
    """Add a global 1-based row number by ``order`` as the first column, for inputs of any size.

    Each task sorts and numbers one range partition, which ``materialize`` stores. Only partition sizes are collected.
    """
    indexed = materialize(
        df.orderBy(*order).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
        )
    )
    offset = get(from_json(lit(str(offsets)), "array<long>"), partition_id)
    return indexed.select(
        (offset + col("_place") % (1 << _POSITION_BITS)).alias(rank), *df.columns
    )


def prefilter_top_k(
    df: DataFrame, key_cols: Sequence[str], k: int, row_count: int
) -> DataFrame:
    """Reduce ``row_count`` rows to about ``2 * k`` that include the first ``k`` by the unique key ``key_cols``.

    Use before ``top_k`` when ``k`` is too large to merge every partition's results in one task. The cutoff
    is estimated from a sample, and applied only if a count confirms that at least ``k`` rows remain.
    """
    if row_count <= 4 * k:
        return df
    sample = df.filter(pmod(xxhash64(*key_cols), lit(_SAMPLE_STEP)) == 0).select(
        *key_cols
    )
    cutoff = (
        sample.orderBy(*key_cols)
        .limit(2 * k // _SAMPLE_STEP + 10)
        .agg(F.max(struct(*key_cols)))
    )
    filtered = df.filter(struct(*key_cols) <= cutoff.scalar())
    return filtered if filtered.count() >= k else df


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    k: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows per group: the group columns, a 1-based rank, then the remaining columns.

    Each task limits a group to ``k`` rows before the shuffle, which keeps skewed groups small. Spark does
    this automatically below its window group limit threshold; larger ``k`` uses an explicit salted first pass.
    """
    other_cols = [name for name in df.columns if name not in group_cols]
    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.withColumn("_share", pmod(xxhash64(*other_cols), lit(256)))
        df = _first(salted, [*group_cols, "_share"], order, k, rank)
    return _first(df, group_cols, order, k, rank).select(*group_cols, rank, *other_cols)


def _first(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int, rank: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)
