"""Data skipping for looking up a batch's keys without scanning entire day partitions.

Files are sorted by time slot and have a Bloom filter on one key column, the probe column. Most keys
in a batch fall in the latest few slots, which Parquet locates using page statistics. Late-arriving
keys are spread across many slots; for those, the Bloom filters skip nearly every row group.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, lit, timestamp_seconds, unix_seconds

from tenorline.functions.search import any_of
from tenorline.functions.times import MINUTE

SLOT_SECONDS = 10 * MINUTE
# Maximum number of values checked against the Bloom filters. Slots of the remaining values are scanned in full.
MAX_PROBES = 2_000
# Maximum number of slot ranges per filter. Above this, the closest ranges are merged and their gaps scanned too.
MAX_RANGES = 32


def bloom_filter_options(probe: str) -> dict[str, str]:
    """Return Parquet options for an adaptively sized Bloom filter on ``probe``, selective enough for ``MAX_PROBES``."""
    return {
        f"parquet.bloom.filter.enabled#{probe}": "true",
        f"parquet.bloom.filter.fpp#{probe}": "0.00002",
        f"parquet.bloom.filter.candidates.number#{probe}": "10",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.block.row.count.limit": "200000",
    }


def time_slot(time: str) -> Column:
    return floor(unix_seconds(time) / SLOT_SECONDS)


@dataclass(frozen=True)
class Scan:
    """The day partitions to read and a predicate to push down to Parquet."""

    days: set[str]
    holds: Column


def plan_scans(keys: DataFrame, time: str, probe: str) -> list[Scan]:
    """Plan up to two disjoint scans covering every stored row that matches ``keys`` on ``time`` and ``probe``.

    Only per-slot counts and at most ``MAX_PROBES`` values are collected to the driver.
    """
    probes_df = keys.select(time_slot(time).alias("slot"), probe).dropna().distinct()
    slot_counts = sorted(
        (count, slot) for slot, count in probes_df.groupBy("slot").count().collect()
    )
    num_sparse = sum(
        total <= MAX_PROBES for total in accumulate(count for count, _ in slot_counts)
    )
    sparse_slots, dense_slots = (
        [slot for _, slot in group]
        for group in (slot_counts[:num_sparse], slot_counts[num_sparse:])
    )
    scans = (
        [Scan(_days(dense_slots), _in_slots(time, dense_slots))] if dense_slots else []
    )
    if sparse_slots:
        probe_values = {
            row[probe]
            for row in probes_df.filter(col("slot").isin(sparse_slots)).collect()
        }
        predicate = _in_slots(time, sparse_slots) & _isin(probe, sorted(probe_values))
        scans.append(
            Scan(
                _days(sparse_slots),
                predicate & ~scans[0].holds if dense_slots else predicate,
            )
        )
    return scans


def _isin(name: str, values: Sequence) -> Column:
    """Build an IN predicate equivalent to ``Column.isin``.

    ``isin`` makes one JVM call per value, so strings are instead sent in a single SQL expression,
    hex-encoded to avoid escaping.
    """
    if not all(isinstance(value, str) for value in values):
        return col(name).isin(values)
    literals = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS STRING)" for value in values
    )
    return expr(f"`{name}` IN ({literals})")


def _slot_start(slot: int) -> datetime:
    return datetime.fromtimestamp(slot * SLOT_SECONDS, UTC)


def _days(slots: Sequence[int]) -> set[str]:
    return {_slot_start(slot).date().isoformat() for slot in slots}


def _in_slots(time: str, slots: Sequence[int]) -> Column:
    slots = sorted(slots)
    gaps = [
        (right - left, left, right)
        for left, right in pairwise(slots)
        if right > left + 1
    ]
    largest_gaps = sorted(
        gap[1:] for gap in sorted(gaps, reverse=True)[: MAX_RANGES - 1]
    )
    bounds = [slots[0], *(bound for gap in largest_gaps for bound in gap), slots[-1]]

    def to_timestamp(slot: int) -> Column:
        return timestamp_seconds(lit(slot * SLOT_SECONDS))

    return any_of(
        (col(time) >= to_timestamp(a)) & (col(time) < to_timestamp(b + 1))
        for a, b in zip(bounds[::2], bounds[1::2])
    )
