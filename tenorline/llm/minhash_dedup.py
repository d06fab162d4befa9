"""Near-duplicate removal using MinHash LSH, with star-graph candidate pairs verified on full shingle sets.

Comparing all pairs in a bucket has quadratic cost. Instead, each bucket is treated as a star: every
member is compared with one centre, which is then removed. A bucket is resolved once all its members
are connected, so a million near-duplicates cost a million comparisons.

A member that does not match the centre may still match another member. Those edges are found as follows:

1. Count each unresolved member's *private* shingles, those found in no other unresolved component.
   Members with too many to match anything are pruned, which empties buckets caused by boilerplate.
2. Use the member with the fewest as the next centre. Repeat while this reduces the cost enough.
3. In the remaining buckets, use every member outside the largest component as a centre in turn, in
   bounded-size tasks that return only the edges that merge two components.

As a result, matching documents that share a bucket always end up connected.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tenorline.llm.documents import select_unique_texts, map_slices
from tenorline.llm.minhash import Banding
from tenorline.llm.words import (
    Words,
    distinct,
    lookup_sorted,
    lower_case,
    offsets,
    ranges,
)
from tenorline.operators.clusters import components
from tenorline.operators.frames import union_all
from tenorline.operators.joins import JoinSide, skew_join
from tenorline.runtime import (
    ScratchTables,
    materialize_with_metrics,
    save_table,
    ensure_parallelism,
)

# Each side of a task holds about this many documents or shingles, whichever limit is reached first.
BLOCK_DOCUMENTS = 128
BLOCK_SHINGLES = 200_000
# Star rounds repeat while the final step would shuffle over this share of all shingles and each round cuts that by 25%.
_AFFORDABLE_SHARE = 0.05
_MIN_PROGRESS = 0.25

_MEMBER_COLUMNS = ["bucket", "doc_id", "size"]


def dedup_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    max_miss: float = 1e-7,
) -> DataFrame:
    """Cluster near-duplicates and return each document's ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct
    runs of ``shingle_words`` words, or one shingle of all its words if it has fewer; shingles are
    compared by 64-bit hash. Two documents match if their Jaccard similarity is at least
    ``min_percent`` (inclusive). The smallest ``doc_id`` in each connected component is its id, and
    that document is kept. There are no false positives, and LSH misses a match with a probability
    of about ``max_miss`` or less.

    A null, empty or blank text has no shingles, matches nothing and is kept. Texts are never
    truncated. Rows without an id are dropped, rows with the same id are deduplicated by keeping the
    maximum text, and other columns are ignored. Empty input returns an empty result.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100 or not 0 < max_miss < 1:
        raise ValueError(
            "A shingle needs a word, a similarity lies from 1 to 100, and a chance between 0 and 1"
        )
    texts = ensure_parallelism(select_unique_texts(docs))
    banding = Banding.for_similarity(min_percent / 100, max_miss)
    with ScratchTables(docs.sparkSession, "minhash") as scratch:
        sketches, metrics = materialize_with_metrics(
            scratch.table,
            _build_sketches(texts, shingle_words, banding),
            shingles=F.sum("size"),
        )
        sketches = _with_canonical_ids(sketches, scratch)
        members = _find_bucket_collisions(
            sketches.filter(col("doc_id") == col("original")), scratch
        )
        candidates = JoinSide(members.select("doc_id").distinct(), keep=scratch.table)
        shingle_sets = scratch.table(
            _build_shingle_sets(
                candidates.joined_to(texts, ["doc_id"], "left_semi"), shingle_words
            )
        )

        groups = _BucketLinker(shingle_sets, min_percent, scratch).settle(
            members, _AFFORDABLE_SHARE * (metrics["shingles"] or 0)
        )
        labeled = groups.joined_to(
            sketches.drop("buckets"), ["original"], "left", doc_id="original"
        )
        result = labeled.select("doc_id", "size", coalesce("group", "original"))
        result = save_table(result.toDF("doc_id", "n_shingles", "component_id"))
    return result.withColumn("kept", col("doc_id") == col("component_id"))


class _BucketLinker:
    """Finds matches within LSH buckets. A member's ``group`` is the smallest id in its connected component so far."""

    def __init__(
        self, shingle_sets: DataFrame, min_percent: int, scratch: ScratchTables
    ):
        self._sets = shingle_sets
        self._percent = min_percent
        self._scratch = scratch
        self._links: list[DataFrame] = []
        self._groups = JoinSide(
            shingle_sets.select("doc_id", col("doc_id").alias("group")).limit(0),
            keep=scratch.table,
        )

    def settle(self, members: DataFrame, shuffle_budget: float) -> JoinSide:
        """Resolve all buckets and return the ``group`` of every ``doc_id`` connected to a smaller id."""
        members = members.withColumns({"group": col("doc_id"), "private": lit(0)})
        previous_cost = math.inf
        while True:
            members, cost = self._unsettled(self._link_to_centres(members))
            is_first_round = previous_cost == math.inf
            if (
                not cost
                or cost > (1 - _MIN_PROGRESS) * previous_cost
                or (cost <= shuffle_budget and not is_first_round)
            ):
                break
            members = self._with_private_counts(members)
            previous_cost = cost
        if cost:
            self._link_all_outsiders(members)
        return self._groups

    def _link_to_centres(self, members: DataFrame) -> DataFrame:
        """Compare each bucket's members with its centre, and return those that might still match another member."""
        fields = ["private", "doc_id", "size", "group"]
        stars = members.groupBy("bucket").agg(
            F.min(struct(*fields)).alias("centre"), count("*").alias("members")
        )
        centres = stars.select(
            "bucket",
            "members",
            *[col("centre")[name].alias(f"centre_{name}") for name in fields],
        )
        pairs = self._side(centres).joined_to(
            members.select("bucket", *fields), ["bucket"], size="members"
        )
        # Every member has at least as many private shingles as the centre, and they all count toward the union.
        may_match = self._reaches(
            col("size") - col("private"), col("size") + col("centre_private")
        )
        candidates = self._scratch.table(
            pairs.filter((col("doc_id") != col("centre_doc_id")) & may_match)
        )

        passes_length_filter = self._reaches(
            least("size", "centre_size"), greatest("size", "centre_size")
        )
        edges = candidates.filter(
            passes_length_filter & (col("group") != col("centre_group"))
        )
        edges = edges.select(
            "centre_doc_id", "centre_group", "doc_id", "group", "size"
        ).distinct()
        centre_key = ["centre_doc_id", "centre_group"]
        block_counts = self._side(
            edges.groupBy(centre_key).agg(
                _block_count(count("*"), F.sum("size")).alias("blocks")
            )
        )
        member_blocks = block_counts.joined_to(edges, centre_key).withColumn(
            "block", _assign_block("blocks")
        )
        replicated_centres = block_counts.rows.withColumn(
            "block", _explode_block_ids("blocks")
        )
        task_id = xxhash64("centre_doc_id", "block")
        self._compare(
            replicated_centres.select(task_id, *centre_key),
            member_blocks.select(task_id, "doc_id", "group"),
        )
        return candidates.select(_MEMBER_COLUMNS)

    def _unsettled(self, members: DataFrame) -> tuple[DataFrame, float]:
        """Return the members of multi-component buckets, and the number of shingles the final step would shuffle."""
        members = self._groups.joined_to(members, ["doc_id"], "left").withColumn(
            "group", coalesce("group", "doc_id")
        )
        groups = members.groupBy("bucket", "group").agg(
            count("*").alias("members"),
            F.sum("size").alias("shingles"),
            *_membership_fingerprint(),
        )
        largest_group = F.max(struct("shingles", "members", "group"))
        other_group_totals = [
            F.sum(name) - largest_group[name] for name in ("members", "shingles")
        ]
        buckets = groups.groupBy("bucket").agg(
            F.sum("members").alias("members"),
            F.min("first").alias("first"),
            bit_xor("mixture").alias("mixture"),
            largest_group["group"].alias("largest"),
            _block_count(F.sum("members"), F.sum("shingles")).alias("blocks"),
            _block_count(*other_group_totals).alias("centre_blocks"),
        )
        unresolved = self._side(
            _deduplicate_buckets(buckets.filter(col("centre_blocks") > 0))
        )
        shuffle_cost = F.sum(col("size").cast("double") * col("centre_blocks"))
        members = unresolved.joined_to(members, ["bucket"], size="members").drop(
            "members"
        )
        members, metrics = materialize_with_metrics(
            self._scratch.table, members, moved=shuffle_cost
        )
        return members, metrics["moved"] or 0

    def _with_private_counts(self, members: DataFrame) -> DataFrame:
        unresolved_sets = self._side(
            members.select("doc_id", "group").distinct()
        ).joined_to(self._sets, ["doc_id"])
        postings = unresolved_sets.select(
            "doc_id", "group", explode("shingles").alias("shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            count("*").alias("holders"),
            (F.min("group") < F.max("group")).alias("is_shared"),
        )
        shared = self._side(shingle_stats.filter("is_shared")).joined_to(
            postings, ["shingle"], "left_semi", size="holders"
        )
        with_shared_counts = self._side(shared.groupBy("doc_id").count()).joined_to(
            members, ["doc_id"]
        )
        return with_shared_counts.withColumn("private", col("size") - col("count"))

    def _link_all_outsiders(self, members: DataFrame) -> None:
        # Buckets with the same minimum id mostly overlap. Merge them to shuffle each set once, not once per band.
        members, _ = self._unsettled(
            members.withColumn("bucket", col("first"))
            .select(_MEMBER_COLUMNS)
            .distinct()
        )
        smaller_group_members = members.filter(col("group") != col("largest"))
        centres = smaller_group_members.withColumns(
            {
                "row": _assign_block("centre_blocks"),
                "column": _explode_block_ids("blocks"),
            }
        )
        candidates = members.withColumns(
            {
                "row": _explode_block_ids("centre_blocks"),
                "column": _assign_block("blocks"),
            }
        )
        task_id = xxhash64("bucket", "row", "column")
        self._compare(
            centres.select(task_id, "doc_id", "group"),
            candidates.select(task_id, "doc_id", "group"),
        )

    def _compare(self, centres: DataFrame, candidates: DataFrame) -> None:
        """Match each task's centres to its candidates and update the components. Rows are (task, doc_id, group)."""
        assignments = union_all(
            df.toDF("task", "doc_id", "group").withColumn(
                "is_centre", lit(df is centres)
            )
            for df in (centres, candidates)
        )
        min_percent = self._percent
        tasks = skew_join(
            self._scratch.table(assignments), self._sets, ["doc_id"]
        ).groupBy("task")
        verified = tasks.applyInArrow(
            lambda task: _verify_links(task, min_percent), "src long, dst long"
        )
        edges, metrics = materialize_with_metrics(
            self._scratch.table, verified, links=count("*")
        )
        if metrics["links"]:
            self._links.append(edges)
            labels = components(
                self._sets.select(col("doc_id").alias("node")), union_all(self._links)
            )
            non_root_nodes = labels.filter(col("group") != col("node"))
            self._groups = self._side(
                non_root_nodes.select(col("node").alias("doc_id"), "group")
            )

    def _reaches(self, intersection: Column, union: Column) -> Column:
        return 100 * intersection >= self._percent * union

    def _side(self, rows: DataFrame) -> JoinSide:
        return JoinSide(rows, keep=self._scratch.table)


def _verify_links(task: pa.Table, min_percent: int) -> pa.Table:
    """Return edges between each centre and the candidates in other components that match it by exact similarity."""
    ids, groups, is_centre = (
        task[name].to_numpy().copy() for name in ("doc_id", "group", "is_centre")
    )
    shingle_sets = task["shingles"].combine_chunks()
    shingles = shingle_sets.flatten().to_numpy()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    starts, sources, targets = offsets(sizes), [], []
    for centre in np.flatnonzero(is_centre):
        candidates = np.flatnonzero(~is_centre & (groups != groups[centre]))
        centre_shingles = shingles[starts[centre] : starts[centre + 1]]
        candidate_shingles = shingles[ranges(starts[candidates], sizes[candidates])]
        overlaps = np.diff(
            np.searchsorted(
                lookup_sorted(centre_shingles, candidate_shingles)[0],
                offsets(sizes[candidates]),
            )
        )
        matches = candidates[
            100 * overlaps
            >= min_percent * (sizes[centre] + sizes[candidates] - overlaps)
        ]
        groups[np.isin(groups, groups[matches])] = groups[centre]
        sources += ids[matches].tolist()
        targets += [ids[centre]] * len(matches)
    return pa.table(
        {"src": pa.array(sources, pa.int64()), "dst": pa.array(targets, pa.int64())}
    )


def _shingle_batch(batch: pa.RecordBatch, shingle_words: int) -> list[np.ndarray]:
    words = Words.between_spaces(batch["text"].to_pylist(), lower_case("[A-Z]"))
    positions, hashes = words.ngrams(shingle_words, short_as_one=True)
    return [
        distinct(doc_hashes)
        for doc_hashes in np.split(
            hashes.view(np.int64), np.searchsorted(positions, words.first[1:-1])
        )
    ]


def _build_sketches(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Return each shingle set's ``size`` and, if non-empty, a 128-bit ``digest`` of the set and its LSH ``buckets``."""

    def sketch_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Mapping[str, Any]]:
        for batch in batches:
            shingle_sets = _shingle_batch(batch, shingle_words)
            buckets = iter(
                banding.buckets(
                    [shingles for shingles in shingle_sets if len(shingles)]
                )
            )
            yield {
                "doc_id": batch["doc_id"],
                "size": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    (
                        hashlib.blake2b(shingles, digest_size=16).hexdigest()
                        if len(shingles)
                        else None
                    )
                    for shingles in shingle_sets
                ],
                "buckets": [
                    next(buckets) if len(shingles) else None
                    for shingles in shingle_sets
                ],
            }

    return map_slices(
        texts,
        sketch_batches,
        "doc_id long, size long, digest string, buckets array<long>",
    )


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Mapping[str, Any]]:
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "shingles": _shingle_batch(batch, shingle_words),
            }

    return map_slices(texts, shingle_batches, "doc_id long, shingles array<long>")


def _with_canonical_ids(sketches: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Add ``original``, the smallest id with an identical shingle set. Only these canonical documents are bucketed."""
    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("digest").alias("copies")
    )
    duplicate_groups = JoinSide(
        digest_groups.filter(col("copies") > 1), keep=scratch.table
    )
    labeled = duplicate_groups.joined_to(
        sketches.filter(col("size") > 0), ["digest"], "left", size="copies"
    )
    labeled = union_all([labeled, sketches.filter(col("size") == 0)])
    return labeled.withColumn("original", coalesce("original", "doc_id")).drop("digest")


def _find_bucket_collisions(sketches: DataFrame, scratch: ScratchTables) -> DataFrame:
    members = sketches.withColumn("bucket", explode("buckets")).select(_MEMBER_COLUMNS)
    buckets = members.groupBy("bucket").agg(
        count("*").alias("members"), *_membership_fingerprint()
    )
    shared_buckets = JoinSide(
        _deduplicate_buckets(buckets.filter(col("members") > 1)), keep=scratch.table
    )
    return scratch.table(
        shared_buckets.joined_to(members, ["bucket"], "left_semi", size="members")
    )


def _membership_fingerprint() -> list[Column]:
    """Return aggregate expressions that fingerprint a bucket's set of members."""
    return [
        F.min("doc_id").alias("first"),
        bit_xor(xxhash64("doc_id")).alias("mixture"),
    ]


def _deduplicate_buckets(buckets: DataFrame) -> DataFrame:
    """Keep one bucket per distinct set of members, since near-duplicates collide in most of their bands."""
    row = struct(*buckets.drop("mixture").columns)
    return (
        buckets.groupBy("first", "mixture").agg(F.min(row).alias("row")).select("row.*")
    )


def _block_count(documents: Column, shingles: Column) -> Column:
    return least(
        ceil(greatest(documents / BLOCK_DOCUMENTS, shingles / BLOCK_SHINGLES)),
        documents,
    )


def _assign_block(block_count_column: str) -> Column:
    return pmod(xxhash64("doc_id"), col(block_count_column))


def _explode_block_ids(block_count_column: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(block_count_column) - 1))
