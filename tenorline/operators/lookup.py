"""Key-value lookups for use inside column expressions."""

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    crc32,
    explode,
    from_json,
    get,
    lit,
    map_from_entries,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from tenorline.operators.joins import skew_join

MAX_INLINE_ENTRIES = 30_000
MAX_INLINE_BYTES = 4 * 1024 * 1024
_ENTRIES_PER_BUCKET = 2

LookupFn = Callable[[Column], Column]


def constant_map(entries: Mapping[str, object], value_type: DataType) -> LookupFn:
    """Build a constant-time lookup function from a key column to its value in ``entries``, or null."""
    # Map lookups in Spark are linear scans, so hash the entries into many small buckets.
    buckets = [{} for _ in range(len(entries) // _ENTRIES_PER_BUCKET + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket_maps = from_json(
        lit(json.dumps(buckets)), ArrayType(MapType(StringType(), value_type))
    )
    return lambda key: get(
        bucket_maps, (crc32(key.cast("binary")) % len(buckets)).cast("int")
    )[key]


class Lookup:
    """A lookup table with a unique string ``key`` and a ``value``, supporting many lookups per row.

    A small table is inlined into the query plan as a literal, so lookups need no shuffle.
    A larger one is joined, giving each row a map of only the entries it needs.
    """

    def __init__(self, table: DataFrame, max_inline_entries: int = MAX_INLINE_ENTRIES):
        self._table = table.select("key", "value").filter(col("key").isNotNull())
        self._inline = self._inlined(max_inline_entries)

    def with_column(
        self,
        df: DataFrame,
        name: str,
        keys: Column,
        build_column: Callable[[LookupFn], Column],
    ) -> DataFrame:
        """Add column ``name`` as ``build_column(lookup_fn)``, where ``lookup_fn`` returns a key's value or null.

        ``keys`` is an array of every key that ``build_column`` may look up for a row.
        """
        if self._inline is not None:
            return df.withColumn(name, build_column(self._inline))

        with_keys = df.withColumn("_keys", array_distinct(keys))
        with_keys = with_keys.withColumn("_digest", sha2(to_json("_keys"), 256))
        requested_keys = with_keys.select(
            "_digest", explode("_keys").alias("key")
        ).distinct()
        matched_entries = (
            skew_join(requested_keys, self._table, ["key"])
            .groupBy("_digest")
            .agg(map_from_entries(collect_list(struct("key", "value"))).alias("_found"))
        )
        joined = skew_join(
            with_keys.drop("_keys"), matched_entries, ["_digest"], "left"
        )
        result = joined.withColumn(name, build_column(lambda key: col("_found")[key]))
        return result.select(*dict.fromkeys([*df.columns, name]))

    def _inlined(self, max_entries: int) -> LookupFn | None:
        value_json = to_json(array("value"))
        entries = self._table.select("key", value_json).limit(max_entries + 1).collect()
        estimated_bytes = sum(len(key) + len(value) for key, value in entries)
        if len(entries) > max_entries or estimated_bytes > MAX_INLINE_BYTES:
            return None
        values = {key: json.loads(value)[0] for key, value in entries}
        return constant_map(values, self._table.schema["value"].dataType)
