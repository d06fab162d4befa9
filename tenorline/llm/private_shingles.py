"""Count the shingles unique to each document, using a multi-level shuffle of packed blocks.

Shingles are counted in hash ranges of bounded size, so the number of ranges grows with the corpus. Sending
a block from every input batch to every range would make the block count grow quadratically. Instead, each
sender splits its shingles into at most ``FAN_OUT`` partitions, and intermediate relays merge and repartition
them until they reach their target range. Three levels support about 200 TB of text.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, spark_partition_id

from tenorline.llm import worker
from tenorline.llm.documents import map_slices
from tenorline.llm.words import distinct, offsets, segment_sums

FAN_OUT = 256
# Approximate number of shingles per hash range and per relay.
SHINGLES_PER_RANGE = 2_000_000

# Block layout: shingles the sender saw once, repeated shingles, and the doc ids and per-document counts of the former.
_PACKED_COLUMNS = ("owned", "shared", "owners", "counts")
_BLOCK_SCHEMA = (
    "sender long, part long, owned binary, shared binary, owners binary, counts binary"
)


def count_private_shingles(
    texts: DataFrame, shingle_fn: Callable[[list[str]], list[np.ndarray]], total: int
) -> DataFrame:
    """Return ``private``, a lower bound on the number of shingles unique to each ``doc_id``.

    ``shingle_fn`` returns the distinct 64-bit shingles of each text, and ``total`` is the corpus-wide shingle
    count. Documents missing from the result have a count of zero. The final shuffle level truncates hashes to
    32 bits; a collision can only make a unique shingle appear shared. Counts are shuffled back in the same
    blocks and aggregated by sender.
    """

    def count_singletons(blocks: pa.Table) -> pa.Table:
        with worker.task():
            return _count_singletons_by_owner(blocks)

    def sum_by_document(blocks: pa.Table) -> pa.Table:
        doc_indexes, doc_ids = pd.factorize(_unpack_blocks(blocks["owners"], np.int64))
        private_counts = np.bincount(
            doc_indexes, _unpack_blocks(blocks["private"], np.int32), len(doc_ids)
        )
        return pa.table({"doc_id": doc_ids, "private": private_counts.astype(np.int64)})

    blocks = _range_partition_shingles(
        texts, shingle_fn, _partition_counts_by_level(total // SHINGLES_PER_RANGE + 1)
    )
    block_counts = blocks.groupBy("part").applyInArrow(
        count_singletons, "sender long, owners binary, private binary"
    )
    partial_counts = block_counts.groupBy("sender").applyInArrow(
        sum_by_document, "doc_id long, private long"
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("private").alias("private"))


def _partition_counts_by_level(n_ranges: int) -> list[int]:
    """Return the partition count for each shuffle level. Each count is a multiple of the previous one."""
    levels = [min(n_ranges, FAN_OUT)]
    while levels[-1] < n_ranges:
        levels.append(levels[-1] * min(-(-n_ranges // levels[-1]), FAN_OUT))
    return levels


def _range_partition_shingles(
    texts: DataFrame,
    shingle_fn: Callable[[list[str]], list[np.ndarray]],
    levels: list[int],
) -> DataFrame:
    """Shuffle all shingles into blocks whose ``part`` is their final-level partition id."""

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Mapping[str, Any]]:
        for batch in batches:
            shingle_sets, doc_ids = (
                shingle_fn(batch["text"].to_pylist()),
                batch["doc_id"].to_numpy(),
            )
            owners = np.repeat(doc_ids, [len(shingles) for shingles in shingle_sets])
            yield _partition_hashes(
                int(doc_ids[0]),
                np.concatenate(shingle_sets),
                owners,
                levels[0],
                is_last=len(levels) == 1,
            )

    # A retried task may produce different batch boundaries, so choose the relay by Spark partition id only.
    blocks = map_slices(texts, partition_batches, _BLOCK_SCHEMA)
    source = spark_partition_id()
    for n_parts, n_next in pairwise(levels):
        relays = blocks.withColumn(
            "relay", pmod(source, lit(levels[-1] // n_parts))
        ).groupBy("part", "relay")
        blocks = relays.applyInArrow(
            _make_repartitioner(n_parts, n_next, is_last=n_next == levels[-1]),
            _BLOCK_SCHEMA,
        )
        source = floor(col("sender") / n_parts)
    return blocks


def _make_repartitioner(
    n_parts: int, n_next: int, is_last: bool
) -> Callable[[pa.Table], pa.Table]:
    schema = pa.schema(
        {"sender": pa.int64(), "part": pa.int64()}
        | dict.fromkeys(_PACKED_COLUMNS, pa.binary())
    )

    def repartition_blocks(blocks: pa.Table) -> pa.Table:
        hashes = np.concatenate(
            [_unpack_blocks(blocks[name], np.uint64) for name in ("owned", "shared")]
        )
        owners = np.repeat(
            _unpack_blocks(blocks["owners"], np.int64),
            _unpack_blocks(blocks["counts"], np.int32),
        )
        sender = blocks["relay"][0].as_py() * n_parts + blocks["part"][0].as_py()
        return pa.table(
            _partition_hashes(sender, hashes, owners, n_next, is_last), schema
        )

    return repartition_blocks


def _partition_hashes(
    sender: int, hashes: np.ndarray, owners: np.ndarray, n_parts: int, is_last: bool
) -> dict[str, list]:
    """Partition ``hashes`` into blocks, returned as a dict of columns.

    The leading hashes align with the doc ids in ``owners``; the rest are already known to be shared.
    Repeated shingles are deduplicated so that a common passage cannot skew a range.
    """
    is_shared = pd.Index(hashes).duplicated(keep=False)
    is_shared[len(owners) :] = True
    owners = owners[~is_shared[: len(owners)]]
    hashes = np.concatenate([hashes[~is_shared], distinct(hashes[is_shared])])
    partition_ids = (hashes >> np.uint64(32)) % np.uint64(n_parts)
    order = np.argsort(partition_ids.astype(np.min_scalar_type(n_parts)), kind="stable")
    blocks = {name: [] for name in ("sender", "part", *_PACKED_COLUMNS)}
    for indexes in filter(
        len, np.split(order, np.flatnonzero(np.diff(partition_ids[order])) + 1)
    ):
        n_owned = np.searchsorted(indexes, len(owners))
        shingles = hashes[indexes].astype(np.uint32 if is_last else np.uint64)
        doc_ids = owners[indexes[:n_owned]]
        run_starts = np.flatnonzero(np.diff(doc_ids, prepend=~doc_ids[:1]))
        arrays = (
            shingles[:n_owned],
            shingles[n_owned:],
            doc_ids[run_starts],
            np.diff(run_starts, append=n_owned).astype(np.int32),
        )
        for column, value in zip(
            blocks.values(),
            (sender, int(partition_ids[indexes[0]]), *(a.tobytes() for a in arrays)),
        ):
            column.append(value)
    return blocks


def _count_singletons_by_owner(blocks: pa.Table) -> pa.Table:
    """Count the shingles that occur exactly once in a hash range, per block and owning document."""
    owned = _unpack_blocks(blocks["owned"], np.uint32)
    counts = _unpack_blocks(blocks["counts"], np.int32)
    all_hashes = np.concatenate([owned, _unpack_blocks(blocks["shared"], np.uint32)])
    private_counts = segment_sums(
        ~pd.Index(all_hashes).duplicated(keep=False)[: len(owned)], offsets(counts)
    ).astype(np.int32)
    block_offsets = offsets(
        pc.binary_length(blocks["counts"]).to_numpy() // counts.itemsize
    )
    packed_counts = pa.array(
        [chunk.tobytes() for chunk in np.split(private_counts, block_offsets[1:-1])],
        pa.binary(),
    )
    return blocks.select(["sender", "owners"]).append_column("private", packed_counts)


def _unpack_blocks(blocks: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blocks.to_pylist()), kind)
