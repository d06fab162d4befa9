"""Keyed table definitions and the rules for deduplicating rows that share a key."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tenorline import schemas
from tenorline.functions.times import utc_day, utc_month
from tenorline.operators.frames import union_all
from tenorline.operators.keys import max_per_key

_PARTITION_TRANSFORMS = {"day": utc_day, "month": utc_month}


@dataclass(frozen=True)
class TableSpec:
    """Schema, storage layout and deduplication rules of a keyed table.

    ``precedence`` lists the non-key columns to order by; the greatest row per key is kept. Columns in
    ``earliest`` and ``latest`` instead take their minimum or maximum over all rows with that key.
    ``partition`` is either a key column, or ``day`` or ``month`` derived from the key column ``time``.

    Set ``bucketed`` to bucket a large table by its key, which must never be null. For a day-partitioned
    table that serves key lookups, ``probe`` names the most selective key column.
    """

    schema: StructType
    key: tuple[str, ...]
    precedence: tuple[str, ...]
    partition: str
    time: str | None = None
    file_order: tuple[str, ...] = ()
    hidden: tuple[str, ...] = ("version",)
    earliest: tuple[str, ...] = ()
    latest: tuple[str, ...] = ()
    bucketed: bool = False
    probe: str | None = None

    @property
    def columns(self) -> list[str]:
        """The columns exposed to readers."""
        return [name for name in self.schema.names if name not in self.hidden]

    @property
    def values(self) -> list[str]:
        """The non-key columns, which an upsert can change."""
        return [name for name in self.schema.names if name not in self.key]

    @property
    def stored_schema(self) -> StructType:
        if self.time is None:
            return self.schema
        return schemas.extend(self.schema, **{self.partition: schemas.DATE})

    def stored_columns(self, input_columns: Iterable[str]) -> list[Column]:
        """Return the stored columns cast to their declared types, with nulls for those not in ``input_columns``."""
        input_columns = set(input_columns)
        columns = [
            (col(field.name) if field.name in input_columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in self.schema.fields
        ]
        if self.time is not None:
            columns.append(
                _PARTITION_TRANSFORMS[self.partition](col(self.time)).alias(
                    self.partition
                )
            )
        return columns

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate to one row per key."""
        key = list(self.key)
        if self.partition not in key and self.partition in df.columns:
            key.append(self.partition)
        return max_per_key(df, key, self.precedence, self._extremes(df))

    def winners_in_buckets(self, df: DataFrame, num_buckets: int) -> DataFrame:
        """Deduplicate to one row per key, with one task per bucket.

        Rows are grouped by the key alone. When the shuffle partition count equals the bucket count
        (the default), the aggregation's shuffle also buckets the rows, so Spark skips the repartition.
        """
        grouped = df.groupBy(*self.key).agg(
            F.max(struct(*self.precedence)).alias("_winner"), *self._extremes(df)
        )
        bucketed = grouped.repartition(num_buckets, *self.key).select("*", "_winner.*")
        return bucketed.select(self.stored_columns(bucketed.columns))

    def contests(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return each incoming key with its deduplicated incoming (``offer``) and existing (``before``) values.

        ``before`` is null for keys missing from ``existing``. Both sides are aggregated in a single shuffle.
        """
        sides = {"before": existing, "offer": incoming}
        combined = union_all(
            df.select(*self.key, struct(*self.values).alias(side))
            for side, df in sides.items()
        )

        def aggregate_side(side: str) -> Column:
            row = col(side)
            best = F.max(
                when(
                    row.isNotNull(),
                    struct(*[row[name].alias(name) for name in self.precedence]),
                )
            )
            values = {name: best[name] for name in self.precedence}
            values |= {name: F.min(row[name]) for name in self.earliest}
            values |= {name: F.max(row[name]) for name in self.latest}
            return when(
                best.isNotNull(),
                struct(*[values[name].alias(name) for name in self.values]),
            ).alias(side)

        return (
            combined.groupBy(*self.key)
            .agg(*map(aggregate_side, sides))
            .filter(col("offer").isNotNull())
        )

    def outcome(self, old: Column, new: Column) -> list[Column]:
        """Merge two structs of ``values`` using the same rules as ``winners``. Either may be null."""
        old_rank, new_rank = (
            struct(*[row[name].alias(name) for name in self.precedence])
            for row in (old, new)
        )

        def merge_column(name: str) -> Column:
            if name in self.precedence:
                return when(new_rank > old_rank, new[name]).otherwise(old[name])
            return (least if name in self.earliest else greatest)(old[name], new[name])

        return [merge_column(name).alias(name) for name in self.values]

    def merged_by_broadcast(self, base: DataFrame, upserts: DataFrame) -> DataFrame:
        """Merge a small set of ``upserts`` into ``base`` by key, shuffling only the matching base rows."""
        # A hash collision is harmless: it only sends an extra base row through deduplication.
        key_hash = xxhash64(*self.key)
        upsert_hashes = broadcast(upserts.select(key_hash.alias("_digest")))
        condition = key_hash == col("_digest")
        candidates = upserts.unionByName(
            base.join(upsert_hashes, condition, "left_semi")
        )
        return base.join(upsert_hashes, condition, "left_anti").unionByName(
            self.winners(candidates)
        )

    def merged_in_buckets(
        self, base: DataFrame, upserts: DataFrame, num_buckets: int
    ) -> DataFrame:
        """Merge ``upserts`` into the bucketed table ``base`` by key, shuffling only the upserts."""
        key = list(self.key)
        # Joins filter out null keys. Filter up front so both joins read the same rows and reuse one shuffle.
        key_not_null = reduce(Column.__and__, [col(name).isNotNull() for name in key])
        deduped = self.winners_in_buckets(upserts.filter(key_not_null), num_buckets)
        updates = deduped.select(*key, struct(*self.values).alias("_offer")).hint(
            "merge"
        )
        immutable_cols = [name for name in base.columns if name not in self.values]
        merged = base.join(updates, key, "left").select(
            *immutable_cols, *self.outcome(struct(*self.values), col("_offer"))
        )
        # Use a left join and a null filter, since an anti join would be pushed below the bucket shuffle.
        base_keys = base.select(*key, lit(True).alias("_held")).hint("merge")
        inserts = (
            deduped.join(base_keys, key, "left")
            .filter(col("_held").isNull())
            .drop("_held")
        )
        return merged.unionByName(inserts).unionByName(
            self.winners(upserts.filter(~key_not_null))
        )

    def _extremes(self, df: DataFrame) -> list[Column]:
        min_aggs = [
            F.min(name).alias(name) for name in self.earliest if name in df.columns
        ]
        return min_aggs + [
            F.max(name).alias(name) for name in self.latest if name in df.columns
        ]
