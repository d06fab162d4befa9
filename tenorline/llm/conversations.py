"""Shared helpers for ordering conversation rows (``conv_id``, ``turn``, ``role`` and ``text``).

Most conversations are short and are ordered with a window function. Those with more than
``SEGMENT_TURNS`` turns are range-partitioned instead, so that no single task receives all their turns.
"""

import hashlib
import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tenorline.llm.documents import sanitize_text
from tenorline.operators.joins import JoinSide
from tenorline.runtime import ScratchTables, distribute_package

SEGMENT_TURNS = 1024

_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class IndexedTurns:
    """Turns with their zero-based position (``place``), their ``segment`` and their conversation's ``n_turns``.

    ``short`` holds the single-segment conversations. ``long`` holds the rest, or is None if there are none.
    """

    short: DataFrame
    long: DataFrame | None

    def union(
        self,
        transform_short: Callable[[DataFrame], DataFrame],
        transform_long: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Transform the short and long conversations separately and union the results."""
        return (
            transform_short(self.short)
            if self.long is None
            else transform_short(self.short).unionByName(transform_long(self.long))
        )

    def all(self) -> DataFrame:
        return self.short if self.long is None else self.short.unionByName(self.long)


def select_turns(conversations: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the four turn columns and ``extra_cols`` where ``conv_id`` is not null. Null roles and texts become empty."""
    numeric_cols = [col(name).cast("long") for name in ("conv_id", "turn")]
    text_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
    return conversations.where(col("conv_id").isNotNull()).select(
        *numeric_cols, *text_cols, *extra_cols
    )


def index_turns(
    turns: DataFrame, order: Sequence[str], scratch: ScratchTables
) -> IndexedTurns:
    """Number the rows of each ``conv_id`` by ``order``, nulls first. Duplicate rows get consecutive positions."""
    turn_counts = turns.groupBy("conv_id").agg(count("*").alias("n_turns"))
    long_conversations = JoinSide(
        turn_counts.where(col("n_turns") > SEGMENT_TURNS), keep=scratch.table
    )
    turn_window = Window.partitionBy("conv_id").orderBy(*order)
    index_cols = {
        "n_turns": count("*").over(
            turn_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
        "place": row_number().over(turn_window).cast("long") - 1,
        "segment": lit(0).cast("long"),
    }
    if not long_conversations.count:
        return IndexedTurns(turns.withColumns(index_cols), None)
    indexed_short = long_conversations.joined_to(
        turns, ["conv_id"], "left_anti", size="n_turns"
    ).withColumns(index_cols)

    # Range partitioning cannot split identical rows, so collapse them into counts and explode them again afterwards.
    long_turns = long_conversations.joined_to(turns, ["conv_id"], size="n_turns")
    row_counts = long_turns.groupBy(long_turns.columns).agg(
        count("*").alias("copies"), count("*").alias("end")
    )
    partitioned = scratch.table(
        row_counts.repartitionByRange("conv_id", *order).withColumn(
            "range", spark_partition_id()
        )
    )
    with_end_offsets = with_running_totals(
        partitioned, "range", order, ["end"], F.sum, operator.add
    )
    end = col("end")
    runs = with_end_offsets.withColumn(
        "first", explode(sequence(end - col("copies"), end - 1, lit(SEGMENT_TURNS)))
    )
    positions = sequence("first", least(col("first") + SEGMENT_TURNS, end) - 1)
    indexed_long = runs.repartition("conv_id", "first").select(
        *long_turns.columns, explode(positions).alias("place")
    )
    segment = call_function("div", col("place"), lit(SEGMENT_TURNS))
    return IndexedTurns(
        indexed_short, scratch.table(indexed_long.withColumn("segment", segment))
    )


def with_running_totals(
    rows: DataFrame,
    chunk_col: str,
    order: Sequence[str],
    columns: Sequence[str],
    total: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace ``columns`` with their running ``total`` per conversation. ``chunk_col`` must also follow ``order``.

    Each chunk is processed independently, and only the per-chunk totals are gathered per conversation.
    ``combine`` merges two totals and must have 0 as its identity.
    """
    chunk_key = ["conv_id", chunk_col]
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy(chunk_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_totals = rows.groupBy(chunk_key).agg(
        *[total(name).alias(name) for name in columns]
    )
    preceding_totals = struct(
        *[
            coalesce(total(name).over(preceding_window), lit(0)).alias(name)
            for name in columns
        ]
    )
    running_window = (
        Window.partitionBy(chunk_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: combine(col("carried")[name], total(name).over(running_window))
        for name in columns
    }
    return (
        rows.join(
            chunk_totals.select(*chunk_key, preceding_totals.alias("carried")),
            chunk_key,
        )
        .withColumns(running_totals)
        .drop("carried")
    )


def sha256_concat_by_key(
    pieces: DataFrame, key: Sequence[str], order: str, separator: str
) -> DataFrame:
    """Return the ``sha256`` hex digest of each ``key``'s ``text`` values, concatenated in ``order`` and skipping nulls.

    Partial hashes cannot be merged, so a key's rows are streamed through one task without buffering them all.
    """
    distribute_package(pieces.sparkSession)
    schema = pieces.select(*key, col("text").alias("sha256")).schema
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key_values, group_rows in groupby(rows, lambda row: row[:-1]):
            digest = hashlib.sha256()
            for i, text in enumerate(
                row[-1] for row in group_rows if row[-1] is not None
            ):
                digest.update((separator + text if i else text).encode())
            yield *key_values, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), _DIGESTS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return (
        pieces.repartition(*key)
        .sortWithinPartitions(*key, order)
        .select(*key, "text")
        .mapInArrow(hash_partition, schema)
    )
