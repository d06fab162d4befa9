"""Select rare n-grams (seeds) of benchmark items as join keys for matching corpus passages.

Rarity is relative rather than a fixed count, so the same rule applies at any corpus size: in each window
of an item's n-grams, the seeds are the n-gram with the lowest corpus frequency and those nearly as rare.
N-grams absent from the corpus cannot match and are skipped. An item duplicated a million times therefore
keeps its seeds, as does a passage shared by many items, while a common phrase between rarer ones is excluded.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, lead, shiftright, when

from tenorline.llm.documents import map_slices
from tenorline.llm.words import Words
from tenorline.llm.worker import broadcast
from tenorline.operators.joins import JoinSide
from tenorline.runtime import ScratchTables

# Every window of this many consecutive n-grams in an item has a seed, provided any of them occurs in the corpus.
WINDOW_SIZE = 4
# Maximum ratio of a seed's frequency to the lowest in its window. An edited copy only increases the counts
# of the n-grams it retains, so the rarest n-gram tends to be one that is missing from that copy.
LEEWAY = 4
# Number of 64-bit cells in the bitmap that tasks use to prefilter the corpus, regardless of benchmark size.
# A denser bitmap only lets more false positives through to the join.
_SIEVE_CELLS = 1 << 20


def select_rare_seeds(
    items: DataFrame, corpus: DataFrame, ngram_size: int, scratch: ScratchTables
) -> DataFrame:
    """Return one row per ``item_no`` and seed ``gram``, scanning ``corpus`` once.

    ``items`` has one row per ``item_no``, with its ``text`` and number of ``copies``. Items that share
    a seed form a class: ``class_id`` identifies the class and ``n_items`` is its size, including copies.
    N-grams that tie within a window are all selected.
    """
    item_ngrams = scratch.table(_extract_item_ngrams(items, ngram_size))

    def count_ngrams(
        _: pa.RecordBatch, row_indices: np.ndarray, hashes: np.ndarray
    ) -> Mapping[str, Any]:
        return dict(zip(("gram", "uses"), np.unique(hashes, return_counts=True)))

    def sum_counts(partial_counts: DataFrame) -> JoinSide:
        return JoinSide(
            partial_counts.groupBy("gram").agg(F.sum("uses").alias("uses")),
            keep=scratch.table,
        )

    counts = _scan_candidate_ngrams(
        corpus,
        item_ngrams,
        ngram_size,
        count_ngrams,
        "gram long, uses long",
        sum_counts,
    )
    by_item = Window.partitionBy("item_no").orderBy("place")
    is_window_start = (col("place") == 0) | lead("place", WINDOW_SIZE - 1).over(
        by_item
    ).isNotNull()
    seeds = scratch.table(
        counts.joined_to(item_ngrams, ["gram"], "left")
        .withColumn(
            "fewest",
            when(
                is_window_start,
                F.min("uses").over(by_item.rowsBetween(0, WINDOW_SIZE - 1)),
            ),
        )
        .withColumn(
            "is_seed",
            col("uses")
            <= LEEWAY * F.max("fewest").over(by_item.rowsBetween(1 - WINDOW_SIZE, 0)),
        )
        .filter("is_seed")
        .select("gram", "item_no", "copies")
        .distinct()
    )
    classes = seeds.groupBy("gram").agg(
        bit_xor("item_no").alias("class_id"), F.sum("copies").alias("n_items")
    )
    return JoinSide(classes, keep=scratch.table).joined_to(
        seeds.drop("copies"), ["gram"], size="n_items"
    )


def find_seed_matches(
    corpus: DataFrame, seeds: DataFrame, ngram_size: int, scratch: ScratchTables
) -> DataFrame:
    """Join ``seeds`` to the ``doc_id`` and size in ``bytes`` of each document that contains their ``gram``."""

    def get_hits(
        batch: pa.RecordBatch, row_indices: np.ndarray, hashes: np.ndarray
    ) -> Mapping[str, Any]:
        row_indices, hashes = np.unique(np.stack([row_indices, hashes]), axis=1)
        sizes = pc.binary_length(batch["text"]).cast(pa.int64())
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "bytes": sizes.take(row_indices),
            "gram": hashes,
        }

    hits = _scan_candidate_ngrams(
        corpus,
        seeds,
        ngram_size,
        get_hits,
        "doc_id long, bytes long, gram long",
        scratch.table,
    )
    return JoinSide(seeds, keep=scratch.table).joined_to(hits, ["gram"])


def _extract_item_ngrams(items: DataFrame, ngram_size: int) -> DataFrame:
    def extract_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Mapping[str, Any]]:
        for batch in batches:
            words = Words.of_any_script(batch["text"].to_pylist())
            positions, hashes = words.ngrams(ngram_size)
            row_indices = words.owners[positions]
            item_columns = {
                name: batch[name].take(row_indices) for name in ("item_no", "copies")
            }
            yield {
                **item_columns,
                "place": positions - words.first[row_indices],
                "gram": hashes.view(np.int64),
            }

    return map_slices(
        items, extract_ngrams, "item_no long, copies long, place long, gram long"
    )


def _scan_candidate_ngrams[Kept](
    corpus: DataFrame,
    targets: DataFrame,
    ngram_size: int,
    build_columns: Callable[
        [pa.RecordBatch, np.ndarray, np.ndarray], Mapping[str, Any]
    ],
    schema: str,
    keep: Callable[[DataFrame], Kept],
) -> Kept:
    """Scan ``corpus`` for n-grams that may match a ``gram`` in ``targets`` and materialize the output with ``keep``.

    ``build_columns`` builds the output from a batch, the row index of each candidate in it, and their hashes.
    """
    cell = shiftright("gram", 6).bitwiseAND(_SIEVE_CELLS - 1).alias("cell")
    nonzero_cells = (
        targets.groupBy(cell)
        .agg(expr("bit_or(shiftleft(1L, int(gram & 63)))").alias("bits"))
        .toArrow()
    )
    n_cells = _SIEVE_CELLS

    with broadcast(
        corpus.sparkSession, [column.to_numpy() for column in nonzero_cells.columns]
    ) as broadcast_cells:

        def filter_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Mapping[str, Any]]:
            bitmap = np.zeros(n_cells, np.int64)
            bitmap.put(*broadcast_cells.value)
            for batch in batches:
                words = Words.of_any_script(batch["text"].to_pylist())
                positions, hashes = words.ngrams(ngram_size)
                hashes = hashes.view(np.int64)
                candidate_indices = np.flatnonzero(
                    bitmap[(hashes >> 6) & (n_cells - 1)] >> (hashes & 63) & 1
                )
                yield build_columns(
                    batch,
                    words.owners[positions[candidate_indices]],
                    hashes[candidate_indices],
                )

        return keep(map_slices(corpus, filter_ngrams, schema))
