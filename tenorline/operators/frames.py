"""Small helpers for composing DataFrames."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing ones with null."""
    existing_cols = set(rows.columns)
    exprs = [col(name) if name in existing_cols else lit(None) for name in schema.names]
    return rows.select(
        [
            expr.cast(field.dataType).alias(field.name)
            for expr, field in zip(exprs, schema.fields)
        ]
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream transformations.

    Predicate pushdown inlines projected expressions into the filter, which would parse or score
    the text again for every reference. A generator acts as a barrier to that pushdown.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, inline(array(struct(*fields))))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def mean(total: Column | str, count: Column | str) -> Column:
    """Compute the overall mean from per-group ``total`` and ``count``, or null if there are no values."""
    return try_divide(F.sum(total), F.sum(count))


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with 0, since their sign is only rounding noise."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)
