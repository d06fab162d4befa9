"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64


def max_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """For each key, return the ``order_cols`` of the row that sorts highest by them. Nulls sort lowest.

    Partial aggregation collapses duplicate keys before the shuffle, however skewed they are.
    ``extra_aggs`` are additional aggregates computed over each key's rows.
    """
    # Spark uses sort-based aggregation for structs. A leading hash resolves nearly every comparison
    # on a single long, avoiding field-by-field comparison of ids with a common prefix.
    grouped = df.groupBy(xxhash64(*key_cols).alias("_hash"), *key_cols)
    aggregated = grouped.agg(F.max(struct(*order_cols)).alias("_winner"), *extra_aggs)
    return aggregated.select("*", "_winner.*").drop("_hash", "_winner")
