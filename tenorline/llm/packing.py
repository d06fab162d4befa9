"""Pack tokenized documents into bounded-length sequences using best-two-fit bin packing.

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then replaced
by two unpacked pieces if that leaves less unused capacity (Friesen and Langston,
"Analysis of a compound bin packing algorithm", 1991).
"""

from bisect import bisect_right, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tenorline.llm import tokenizing
from tenorline.llm.documents import select_unique_texts, map_slices
from tenorline.operators.joins import JoinSide
from tenorline.runtime import (
    ScratchTables,
    materialize_with_metrics,
    save_table,
    distribute_package,
    ensure_parallelism,
)

SEQUENCE_LENGTH = 4096
PIECES_PER_SHARD = 50_000

_PIECE_KEY = ["doc_id", "piece"]


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    eos_id: int = 1,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns one row per zero-based ``piece``, with the ``start`` and ``length`` of its ``ids`` in the document.
    ``ids`` are little-endian unsigned 32-bit integers. Null or empty text yields only the EOS token.
    Rows with a null ``doc_id`` are dropped, duplicate ids are deduplicated by keeping the maximum text,
    and other columns are ignored.
    """
    tokenizer_broadcast = tokenizing.broadcast_tokenizer(
        docs.sparkSession, tokenizer_path
    )

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Mapping[str, Any]]:
        encoder = tokenizing.get_encoder(tokenizer_broadcast.value)
        for batch in batches:
            rows = [
                (
                    doc_id,
                    start // capacity,
                    start,
                    min(capacity, len(ids) - start),
                    ids[start:][:capacity].tobytes(),
                )
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(), encoder.encode(batch["text"], eos_id)
                )
                for start in range(0, len(ids), capacity)
            ]
            yield dict(zip((*_PIECE_KEY, "start", "length", "ids"), zip(*rows)))

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(
        ensure_parallelism(select_unique_texts(docs)),
        tokenize_batches,
        schema,
        tokenizing.SLICE_BYTES,
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, laying pieces out contiguously from 0.

    ``(doc_id, piece)`` must be unique, and ``length`` must be between 1 and ``capacity``. Other columns
    pass through, but existing ``sequence_id`` and ``offset`` columns are replaced. Only keys and lengths
    are packed, in hash-partitioned shards that therefore have similar length distributions. A second
    pass pools and repacks the pieces from each shard's least-filled sequence. Ties are broken by key,
    so the result is deterministic. Empty input returns no rows.
    """
    distribute_package(pieces.sparkSession)
    pieces, metrics = materialize_with_metrics(
        save_table, pieces.drop("sequence_id", "offset"), count=count("*")
    )
    with ScratchTables(pieces.sparkSession, "packing") as scratch:
        first_pass, n_shards = _pack_shards(
            pieces, metrics["count"], capacity, pieces_per_shard, 0
        )
        first_pass, metrics = materialize_with_metrics(
            scratch.table, first_pass, count=count_if("emptiest")
        )
        second_pass, _ = _pack_shards(
            first_pass.filter("emptiest"),
            metrics["count"],
            capacity,
            pieces_per_shard,
            n_shards,
        )
        assignments = JoinSide(
            first_pass.filter("not emptiest")
            .union(second_pass)
            .drop("length", "emptiest")
        )
    return pieces.join(
        broadcast(assignments.rows) if assignments.is_small else assignments.rows,
        _PIECE_KEY,
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one training row per sequence, with its ``length`` and its ``ids`` and ``doc_ids`` in offset order."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(col("parts.ids"), lit(b""), lambda acc, x: concat(acc, x))
    grouped = packed.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("length")
    )
    return grouped.select(
        "sequence_id", "length", col("parts.doc_id").alias("doc_ids"), ids.alias("ids")
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack ``lengths`` into bins and return the indexes in each bin. Equal lengths are packed in input order."""
    unpacked_by_length: list[list[int]] = [[] for _ in range(capacity + 1)]
    for index, length in reversed(list(enumerate(lengths))):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {capacity}"
            )
        unpacked_by_length[length].append(index)
    available_lengths = [
        length for length, indexes in enumerate(unpacked_by_length) if indexes
    ]

    def pop_piece(length: int) -> int:
        if len(unpacked_by_length[length]) == 1:
            del available_lengths[bisect_right(available_lengths, length) - 1]
        return unpacked_by_length[length].pop()

    def find_best_pair(max_total: int) -> tuple[int, ...]:
        candidates = np.array(
            available_lengths[
                : bisect_right(available_lengths, max_total - available_lengths[0])
            ],
            np.int64,
        )
        smaller = np.arange(np.searchsorted(candidates, max_total // 2, "right"))
        if not len(smaller):
            return ()
        larger = (
            np.searchsorted(candidates, max_total - candidates[smaller], "right") - 1
        )
        # Only the last of the smaller lengths can pair with itself, which requires two pieces of that length.
        if (
            larger[-1] == smaller[-1]
            and len(unpacked_by_length[candidates[smaller[-1]]]) < 2
        ):
            smaller, larger = smaller[:-1], larger[:-1]
        if not len(smaller):
            return ()
        best = np.argmax(candidates[smaller] + candidates[larger])
        return int(candidates[larger[best]]), int(candidates[smaller[best]])

    bins = []
    while available_lengths:
        current_bin, slack = [], capacity
        while n_fitting := bisect_right(available_lengths, slack):
            slack -= available_lengths[n_fitting - 1]
            current_bin.append(pop_piece(available_lengths[n_fitting - 1]))
        shortest = lengths[current_bin[-1]]
        if (
            slack
            and available_lengths
            and len(current_bin) > 1
            and sum(pair := find_best_pair(slack + shortest)) > shortest
        ):
            replaced = current_bin.pop()
            current_bin.extend(pop_piece(length) for length in pair)
            if not unpacked_by_length[shortest]:
                insort(available_lengths, shortest)
            unpacked_by_length[shortest].append(replaced)
        bins.append(current_bin)
    return bins


def _pack_shards(
    pieces: DataFrame,
    n_pieces: int,
    capacity: int,
    pieces_per_shard: int,
    first_shard: int,
) -> tuple[DataFrame, int]:
    """Return the sequence assignments and shard count. Sequence ids include the shard id to stay unique."""
    n_shards = n_pieces // pieces_per_shard + 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in _PIECE_KEY])
        lengths = shard["length"].to_pylist()
        bin_ids = np.zeros(len(shard), np.int64)
        offsets = np.zeros(len(shard), np.int64)
        bin_sizes = []
        for bin_id, indexes in enumerate(best_two_fit(lengths, capacity)):
            bin_size = 0
            for index in indexes:
                bin_ids[index], offsets[index] = bin_id, bin_size
                bin_size += lengths[index]
            bin_sizes.append(bin_size)
        sequence_ids = bin_ids + (shard["shard"][0].as_py() << 32)
        assignments = {
            "sequence_id": sequence_ids,
            "offset": offsets,
            "emptiest": bin_ids == np.argmin(bin_sizes),
        }
        return pa.table(
            {name: shard[name] for name in (*_PIECE_KEY, "length")} | assignments
        )

    keyed = pieces.select(
        col("doc_id").cast("long"), col("piece").cast("int"), col("length").cast("long")
    )
    keyed = keyed.withColumn(
        "shard", first_shard + pmod(xxhash64(*_PIECE_KEY), lit(n_shards))
    )
    schema = "doc_id long, piece int, length long, sequence_id long, offset long, emptiest boolean"
    # Shards are small but CPU-intensive, so repartition explicitly to stop AQE from coalescing them into one task.
    return (
        keyed.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema),
        n_shards,
    )
