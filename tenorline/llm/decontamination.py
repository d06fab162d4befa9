"""Detect benchmark contamination in training text, including edited or paraphrased copies, using seed-and-extend.

Rare n-grams from the benchmark items serve as seeds (see ``seeds``). When a seed occurs in a document,
the surrounding passage is aligned with the item using word-level Smith-Waterman, which tolerates
substitutions, insertions and deletions. Passages that contain too few of the item's words to reach the
score threshold are pruned before alignment.

Items that share a seed, such as the questions on one reading passage, form a class. A passage is aligned
with the shortest item first, and with the others only if that one does not match. Text shared by many
documents and many items therefore produces one row per document instead of one per document-item pair.

If the benchmark's measured size is small, it is broadcast and the corpus is scanned twice without a shuffle.
A larger benchmark is split into blocks, and each block is joined to the documents that contain its seeds,
which requires a third scan.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tenorline.llm import worker
from tenorline.llm.documents import (
    select_unique_texts,
    map_slices,
    sanitize_text,
    slice_batches,
)
from tenorline.llm.seeds import find_seed_matches, select_rare_seeds
from tenorline.llm.words import Words, distinct, lookup_sorted, mix64, offsets, ranges
from tenorline.operators.joins import JoinSide
from tenorline.runtime import (
    ScratchTables,
    materialize_with_metrics,
    save_table,
    ensure_parallelism,
)

MATCH, MISMATCH, GAP = 2, -1, -1
# An alignment must score the equivalent of this many matching words, or match the entire item.
MIN_MATCHED_WORDS = 8
# Cap the threshold at this many matching words so that partial copies of long items are also detected.
SUFFICIENT_MATCHED_WORDS = 13
# Approximate size of the benchmark block (texts and seeds) that each task holds in memory.
BLOCK_BYTES = 16 << 20

# Documents joined to the same block are split across tasks in partitions of about this size.
_PART_BYTES = 32 << 20
_SEED_BYTES = 24
_FILTER_BITS = 24
# Items are processed in batches of about this many passage words to bound memory use for common seeds.
_TURN_WORDS = 1 << 19

_SEED_COLUMNS = ("gram", "class_id", "n_items")
_MATCH_COLUMNS = ("doc_id", "item_no", "start", "end", "class_id", "n_items", "score")
_MATCH_SCHEMA = "doc_id long, item_no long, start long, end long, class_id long, n_items long, score double"
_PASSAGE_COLUMNS = ("item_id", "score", "start", "end", "class_id", "n_items")


class LeakedPassages(NamedTuple):
    """The ``passages`` that match a benchmark item, and their class ``members`` as (``class_id``, ``item_id``) rows."""

    passages: DataFrame
    members: DataFrame


def find_leaked_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    min_score: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> LeakedPassages:
    """Return one row per document passage that matches a ``benchmark`` item, regardless of how many items share it.

    Words are lowercased runs of letters and digits, or single characters in scripts written without
    spaces, such as Chinese and Thai. ``score`` is the alignment score divided by that of an exact copy
    of ``item_id``; ``start`` and ``end`` are code point offsets into the text. A match must reach
    ``min_score``, with the threshold bounded by ``MIN_MATCHED_WORDS`` and ``SUFFICIENT_MATCHED_WORDS``.
    It is detected if it contains a seed, which is guaranteed for any ``seed_words + seeds.WINDOW - 1``
    consecutive words of the item.

    ``class_id`` identifies the ``n_items`` items that contain the passage's least shared seed; ``members``
    lists them. Passages contained in another passage are dropped. Identical spans are deduplicated by
    highest score, then lowest ``item_id``. Use ``find_leaks`` to score a document against every item.

    Null or empty texts and items shorter than a seed never match. Texts are searched in full, without
    truncation. Duplicate items count once, and an item without an ID is reported with a null ``item_id``.
    Documents with a null ID are dropped, and duplicate IDs resolve to the lexicographically greatest
    text. Other columns are ignored. The result is empty if either input is empty.
    """
    return _find_leaked_passages(
        select_unique_texts(docs),
        benchmark,
        _MatchCriteria(seed_words, min_score, every_item=False),
        block_bytes,
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seed_words: int = 3, min_score: float = 0.4
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``leaks`` (see ``find_leaked_passages``) and highest ``score``."""
    texts = select_unique_texts(docs)
    passages = _find_leaked_passages(
        texts,
        benchmark,
        _MatchCriteria(seed_words, min_score, every_item=False),
        BLOCK_BYTES,
    ).passages
    sorted_leaks = sort_array(collect_list(struct(*_PASSAGE_COLUMNS)))
    leaks_by_doc = passages.groupBy("doc_id").agg(
        F.max("score").alias("score"), sorted_leaks.alias("leaks")
    )
    return (
        texts.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("score").isNotNull().alias("contaminated"),
            coalesce("score", lit(0.0)).alias("score"),
            coalesce("leaks", array()).alias("leaks"),
        )
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    min_score: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching (``doc_id``, ``item_id``) pair, for auditing selected documents or items.

    Match criteria and edge cases are the same as in ``find_leaked_passages``. ``score``, ``start`` and
    ``end`` come from the best alignment, with ties broken by earliest start. Text shared by several items
    counts for each of them, so the result can be as large as the cross join of documents and items.
    """
    items = _index_items(benchmark)
    criteria = _MatchCriteria(seed_words, min_score, every_item=True)
    with ScratchTables(docs.sparkSession, "leaks") as scratch:
        alignments, _ = _find_alignments(
            select_unique_texts(docs), items, criteria, block_bytes, scratch
        )
        best_alignment = F.max(
            struct("score", (-col("start")).alias("early"), "start", "end")
        ).alias("best")
        pairs = (
            alignments.join(items.drop("text"), "item_no")
            .groupBy("doc_id", "item_id")
            .agg(best_alignment)
        )
        return save_table(pairs.select("doc_id", "item_id", "best.*").drop("early"))


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's raw score and its end offsets in ``item`` and ``passage``."""
    gap_penalties = -GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, start=1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
            ),
            0,
        )
        # The gap penalty is linear, so a running maximum handles all gaps within the row in one pass.
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        if row[passage_end := int(row.argmax())] > best[0]:
            best = (int(row[passage_end]), item_end, passage_end)
    return best


@dataclass(frozen=True)
class _MatchCriteria:
    """Match settings. ``every_item`` aligns a passage with all items in a class instead of stopping at the first match."""

    seed_words: int
    min_score: float
    every_item: bool


def _index_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate items and add ``item_no``, a hash shared by items with identical text."""
    return (
        benchmark.select("item_id", sanitize_text().alias("text"))
        .distinct()
        .withColumn("item_no", xxhash64("text"))
    )


def _find_leaked_passages(
    texts: DataFrame, benchmark: DataFrame, criteria: _MatchCriteria, block_bytes: int
) -> LeakedPassages:
    items = _index_items(benchmark)
    with ScratchTables(texts.sparkSession, "leaks") as scratch:
        alignments, seeds = _find_alignments(
            texts, items, criteria, block_bytes, scratch
        )
        item_id_lookup = JoinSide(
            items.groupBy("item_no").agg(F.min("item_id").alias("item_id")),
            keep=scratch.table,
        )
        doc_window = Window.partitionBy("doc_id").orderBy(
            "start", desc("end"), desc("score"), "item_id", "class_id"
        )
        max_previous_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        passages = item_id_lookup.joined_to(alignments, ["item_no"]).withColumn(
            "reached", coalesce(max_previous_end, lit(0))
        )
        passages = save_table(
            passages.filter(col("end") > col("reached")).select(
                "doc_id", *_PASSAGE_COLUMNS
            )
        )
        members = seeds.join(passages.select("class_id").distinct(), "class_id").join(
            items.drop("text"), "item_no"
        )
        return LeakedPassages(
            passages, save_table(members.select("class_id", "item_id").distinct())
        )


def _find_alignments(
    texts: DataFrame,
    items: DataFrame,
    criteria: _MatchCriteria,
    block_bytes: int,
    scratch: ScratchTables,
) -> tuple[DataFrame, DataFrame]:
    """Return the alignments that meet ``criteria`` and the seeds used to find them."""
    texts = ensure_parallelism(texts)
    item_texts = items.groupBy("item_no", "text").agg(count("*").alias("copies"))
    seeds = select_rare_seeds(item_texts, texts, criteria.seed_words, scratch)
    seeded_items = item_texts.join(
        seeds.groupBy("item_no").agg(
            collect_list(struct(*_SEED_COLUMNS)).alias("seeds")
        ),
        "item_no",
    )
    total_bytes = F.sum(octet_length("text") + _SEED_BYTES * size("seeds").cast("long"))
    seeded_items, metrics = materialize_with_metrics(
        scratch.table, seeded_items.drop("copies"), bytes=total_bytes
    )
    n_blocks = -(-(metrics["bytes"] or 0) // block_bytes)
    if n_blocks == 0:
        return texts.sparkSession.createDataFrame([], _MATCH_SCHEMA), seeds
    if n_blocks > 1:
        return (
            scratch.table(
                _find_alignments_by_join(
                    texts, seeded_items, seeds, n_blocks, criteria, scratch
                )
            ),
            seeds,
        )
    with worker.broadcast(
        texts.sparkSession, seeded_items.toArrow()
    ) as broadcast_items:
        alignments = map_slices(
            texts,
            lambda slices: _SeedIndexBlock(broadcast_items.value, criteria).search(
                slices
            ),
            _MATCH_SCHEMA,
        )
        return scratch.table(alignments), seeds


def _find_alignments_by_join(
    texts: DataFrame,
    seeded_items: DataFrame,
    seeds: DataFrame,
    n_blocks: int,
    criteria: _MatchCriteria,
    scratch: ScratchTables,
) -> DataFrame:
    """Align each document with the blocks whose seeds it contains. Hot blocks are salted and replicated to limit skew."""
    block = pmod("item_no", lit(n_blocks)).alias("block")
    doc_blocks = find_seed_matches(
        texts, seeds.select("gram", block).distinct(), criteria.seed_words, scratch
    )
    doc_blocks = scratch.table(doc_blocks.select("doc_id", "bytes", "block").distinct())
    n_partitions = ceil(F.sum("bytes") / _PART_BYTES).alias("parts")
    partition_counts = JoinSide(
        doc_blocks.groupBy("block").agg(n_partitions), keep=scratch.table
    )
    salt = pmod(xxhash64("doc_id"), col("parts")).alias("part")
    salted_docs = (
        partition_counts.joined_to(doc_blocks, ["block"])
        .select("block", salt, "doc_id")
        .join(texts, "doc_id")
    )
    replicated_items = partition_counts.joined_to(
        seeded_items.select("*", block), ["block"]
    ).select(
        "block",
        explode(sequence(lit(0), col("parts") - 1)).alias("part"),
        *seeded_items.columns,
    )
    schema = pa.schema(
        dict.fromkeys(_MATCH_COLUMNS, pa.int64()) | {"score": pa.float64()}
    )

    def search_group(docs: pa.Table, items: pa.Table) -> pa.Table:
        matches = (
            _SeedIndexBlock(items, criteria).search(slice_batches(docs.to_batches()))
            if len(docs)
            else ()
        )
        return pa.Table.from_batches(
            [pa.RecordBatch.from_pydict(columns, schema) for columns in matches], schema
        )

    cogrouped = salted_docs.groupBy("block", "part").cogroup(
        replicated_items.groupBy("block", "part")
    )
    return cogrouped.applyInArrow(search_group, _MATCH_SCHEMA)


class _HashLookup:
    """Sorted-array lookup with a bitmap prefilter on the low bits, for large inputs with few matches."""

    def __init__(self, table: np.ndarray):
        self._table = table
        self._maybe = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe[self._low_bits(table)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(self._maybe[self._low_bits(values)])
        matched, table_indices = lookup_sorted(self._table, values[candidates])
        return candidates[matched], table_indices

    @staticmethod
    def _low_bits(values: np.ndarray) -> np.ndarray:
        return values.view(np.int64) & ((1 << _FILTER_BITS) - 1)


class _SeedIndexBlock:
    """Inverted index from seeds to items for one benchmark block, sorted by seed and then by ascending item length."""

    def __init__(self, items: pa.Table, criteria: _MatchCriteria):
        items = items.sort_by("item_no").combine_chunks()
        words = Words.of_any_script(items["text"].to_pylist())
        self._rule = criteria
        self._numbers = items["item_no"].to_pylist()
        self._words = words.hashes
        self._first = words.first
        max_required_words = np.minimum(words.counts, SUFFICIENT_MATCHED_WORDS)
        self._needed = MATCH * np.minimum(
            np.maximum(criteria.min_score * words.counts, MIN_MATCHED_WORDS),
            max_required_words,
        )
        # A seed can occur anywhere in the item; an extra half item length on each side allows for insertions.
        self._reaches = words.counts * 3 // 2 + 1

        seeds = pc.list_flatten(items["seeds"])
        item_indices = pc.list_parent_indices(items["seeds"]).to_numpy()
        grams, class_ids, class_sizes = (
            pc.struct_field(seeds, name).to_numpy() for name in _SEED_COLUMNS
        )
        order = np.lexsort((item_indices, words.counts[item_indices], grams))
        self._grams = grams[order]
        self._holders = item_indices[order]
        self._classes = class_ids[order]
        self._class_sizes = class_sizes[order]
        self._holdings = np.sort(
            np.searchsorted(self._grams, self._grams) * len(items) + self._holders
        )

        self._seed_finder = _HashLookup(self._grams)
        self._word_finder = _HashLookup(
            distinct(_hash_with_item(words.hashes, words.owners))
        )
        self._aligned = lru_cache(maxsize=4096)(_aligned)

    def search(self, slices: Iterator[pa.RecordBatch]) -> Iterator[Mapping[str, Any]]:
        for batch in slices:
            words = Words.of_any_script(batch["text"].to_pylist())
            if matches := list(self._copies(words, batch["doc_id"].to_pylist())):
                yield dict(zip(_MATCH_COLUMNS, zip(*matches)))

    def _copies(self, words: Words, doc_ids: list[int]) -> Iterator[tuple]:
        """Yield ``_MATCH_COLUMNS`` rows, trying each seed's shortest item first, then the rest for unresolved hits."""
        positions, hashes = words.ngrams(self._rule.seed_words)
        matched, seeds = self._seed_finder.find(hashes.view(np.int64))
        hits = positions[matched]
        is_unresolved = np.ones(len(matched), bool)
        for leaders in (True, False):
            for doc_idx, item_idx, window_start, window_end in self._passages(
                words, hits[is_unresolved], seeds[is_unresolved], leaders
            ):
                window_hits = np.arange(
                    *np.searchsorted(hits, (window_start, window_end))
                )
                item_hits = window_hits[
                    lookup_sorted(
                        self._holdings,
                        seeds[window_hits] * len(self._numbers) + item_idx,
                    )[0]
                ]
                if not leaders and not is_unresolved[item_hits].any():
                    continue
                item_words = self._words[
                    self._first[item_idx] : self._first[item_idx + 1]
                ]
                passage = words.hashes[window_start:window_end]
                trim_offset, masked_passage = _mask_unshared_words(
                    passage, item_words, blank=0
                )
                raw_score, start, stop = self._aligned(
                    _mask_unshared_words(item_words, passage, blank=1)[1],
                    masked_passage,
                )
                if raw_score < self._needed[item_idx]:
                    continue
                start = window_start + trim_offset + start
                stop = window_start + trim_offset + stop
                aligned_hits = item_hits[
                    (hits[item_hits] >= start)
                    & (hits[item_hits] + self._rule.seed_words <= stop)
                ]
                if not self._rule.every_item:
                    is_unresolved[aligned_hits] = False
                supporting_seeds = seeds[
                    aligned_hits if len(aligned_hits) else item_hits
                ]
                n_items, class_id = min(
                    zip(
                        self._class_sizes[supporting_seeds].tolist(),
                        self._classes[supporting_seeds].tolist(),
                    )
                )
                span = (
                    np.array([words.starts[start], words.ends[stop - 1]])
                    - words.text_starts[doc_idx]
                )
                yield doc_ids[doc_idx], self._numbers[
                    item_idx
                ], *span, class_id, n_items, raw_score / (MATCH * len(item_words))

    def _passages(
        self, words: Words, positions: np.ndarray, seeds: np.ndarray, leaders: bool
    ) -> Iterator[list[int]]:
        """Yield the document index, item index and word range of each candidate passage around ``seeds``.

        If ``leaders`` is set, use only each seed's first (shortest) item; otherwise use all its remaining items.
        """
        positions = positions[np.argsort(seeds)]
        unique_seeds, counts = np.unique(seeds, return_counts=True)
        lows, highs = (
            (unique_seeds, unique_seeds + 1)
            if leaders
            else (
                unique_seeds + 1,
                np.searchsorted(self._grams, self._grams[unique_seeds], "right"),
            )
        )
        # Build one row per (matched seed, selected item) pair, with the seed's offset and count in ``positions``.
        candidate_items = self._holders[ranges(lows, highs - lows)]
        hit_ranges = np.repeat(
            np.column_stack([offsets(counts)[:-1], counts]), highs - lows, axis=0
        )[np.argsort(candidate_items)]
        candidate_items.sort()
        batch_ids = (
            offsets(2 * self._reaches[candidate_items] * hit_ranges[:, 1])[
                np.searchsorted(candidate_items, candidate_items)
            ]
            // _TURN_WORDS
        )
        for low, high in pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(candidate_items)]
        ):
            hits = positions[ranges(*hit_ranges[low:high].T)]
            items = np.repeat(candidate_items[low:high], hit_ranges[low:high, 1])
            order = np.lexsort((hits, items))
            hits, items = hits[order], items[order]
            doc_indices = words.owners[hits]
            starts = np.maximum(hits - self._reaches[items], words.first[doc_indices])
            ends = np.minimum(hits + self._reaches[items], words.first[doc_indices + 1])
            is_new_passage = np.ones(len(doc_indices), bool)
            is_new_passage[1:] = (items[1:] != items[:-1]) | (starts[1:] >= ends[:-1])
            passages = np.column_stack(
                [
                    doc_indices[is_new_passage],
                    items[is_new_passage],
                    starts[is_new_passage],
                    ends[np.roll(is_new_passage, -1)],
                ]
            )
            yield from passages[
                _score_upper_bounds(words, passages, self._word_finder)
                >= self._needed[items[is_new_passage]]
            ].tolist()


def _hash_with_item(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return a combined hash for each (word, item) pair."""
    return mix64(hashes + items.astype(np.uint64))


def _score_upper_bounds(
    words: Words, passages: np.ndarray, item_word_lookup: _HashLookup
) -> np.ndarray:
    """Bound each passage's alignment score by its maximum subarray sum, counting any word in the item as a match."""
    _, items, starts, ends = passages.T
    lengths = ends - starts
    word_scores = np.full(lengths.sum(), max(MISMATCH, GAP))
    word_scores[
        item_word_lookup.find(
            _hash_with_item(
                words.hashes[ranges(starts, lengths)], np.repeat(items, lengths)
            )
        )[0]
    ] = MATCH
    # Shift each passage below all earlier prefix sums so that the running minimum resets at passage boundaries.
    prefix_sums = np.cumsum(word_scores) - np.repeat(
        (MATCH - min(MISMATCH, GAP)) * offsets(lengths)[:-1], lengths
    )
    return np.maximum.reduceat(
        prefix_sums - np.minimum.accumulate(prefix_sums - word_scores),
        offsets(lengths)[:-1],
    )


def _mask_unshared_words(
    words: np.ndarray, other: np.ndarray, blank: int
) -> tuple[int, bytes]:
    """Mask words absent from ``other`` with ``blank``, trim the masked ends, and return the start offset and bytes."""
    shared_indices = lookup_sorted(np.sort(other), words)[0]
    masked = np.full(shared_indices[-1] + 1 - shared_indices[0], blank, np.uint64)
    masked[shared_indices - shared_indices[0]] = words[shared_indices]
    return shared_indices[0], masked.tobytes()


def _aligned(item_bytes: bytes, passage_bytes: bytes) -> tuple[int, int, int]:
    """Return the best alignment's raw score and its start and end word offsets in the passage."""
    item = np.frombuffer(item_bytes, np.uint64)
    passage = np.frombuffer(passage_bytes, np.uint64)
    raw_score, item_end, passage_end = smith_waterman(item, passage)
    return (
        raw_score,
        passage_end
        - smith_waterman(item[:item_end][::-1], passage[:passage_end][::-1])[2],
        passage_end,
    )
