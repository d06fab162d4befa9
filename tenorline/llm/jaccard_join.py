"""Exact Jaccard self-join on word shingles using a token-group matrix, returning connected components.

The matrix has a row for each group of similar documents and a column for each shingle (Li, Yu and
Koudas, "LES3: learning-based exact set similarity search", 2021). A document's overlap with a group's
union is an upper bound on its overlap with any member, so most groups can be pruned.

1. Count each document's private shingles (those in no other document). A document with too many
   cannot reach the similarity threshold and becomes a singleton component.
2. Partition the rest into bounded-size groups around central documents (pivots). Find the matches
   within each group and store its union. Groups connected to the same pivot form a family.
3. Probe the matrix with each document's rarest shingles to find candidate groups in other families,
   and compute its overlap with their unions from the matrix alone. Identical columns, such as those
   from a shared paragraph, are merged into one weighted column.
4. Verify only the remaining candidates against each group's members; no other sets are shuffled.

Only a spanning forest of the edges is kept, and a family is never compared with itself, so a
million duplicates cost a million comparisons. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tenorline.llm.documents import select_unique_texts, map_slices
from tenorline.llm.private_shingles import count_private_shingles
from tenorline.llm.words import (
    Words,
    distinct,
    lookup_sorted,
    lower_case,
    mix64,
    offsets,
    ranges,
    segment_sums,
)
from tenorline.operators.clusters import components
from tenorline.operators.joins import JoinSide, skew_join
from tenorline.runtime import ScratchTables, materialize_with_metrics, save_table

GROUP_MEMBERS = 256
GROUP_SHINGLES = 250_000
# A near-duplicate shares a bucket with its original unless all of these MinHash values differ.
_PIVOT_KEYS = 4
_COLUMNS_PER_PRODUCT = 8192

_PAYLOAD_COLUMNS = ("members", "sizes", "tokens", "cells")
_SUMMARY_COLUMNS = ("columns", "askers", "sizes", "lengths", "cells", "weights")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_shingles``, ``component_id`` and ``component_size`` per document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct
    n-grams of ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two documents
    match if their Jaccard similarity is at least ``min_percent`` percent (inclusive). Each connected
    component is identified by its smallest ``doc_id``.

    Null, empty or blank texts have no shingles and match nothing. Texts are never truncated. Rows with
    a null id are dropped, rows with the same id are deduplicated by keeping the maximum text, and
    other columns are ignored. Empty input returns an empty result.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be from 1 to 100 percent"
        )
    texts = select_unique_texts(docs)
    with ScratchTables(docs.sparkSession, "jaccard-join") as scratch:
        sketches, metrics = materialize_with_metrics(
            scratch.table, _build_sketches(texts, shingle_words), shingles=F.sum("size")
        )
        private_counts = count_private_shingles(
            texts,
            partial(_build_shingle_sets, shingle_words=shingle_words),
            metrics["shingles"] or 0,
        )
        eligible_docs = scratch.table(
            sketches.join(private_counts, "doc_id", "left")
            .fillna(0, ["private"])
            .filter(
                (col("size") > 0)
                & (100 * (col("size") - col("private")) >= min_percent * col("size"))
            )
        )
        groups = scratch.table(
            _groups(
                _partition_by_pivot(eligible_docs, scratch),
                texts,
                shingle_words,
                min_percent,
            )
        )
        intra_group_edges = groups.select(inline(arrays_zip("src", "dst")))
        candidate_pairs = scratch.table(
            _find_candidate_group_pairs(
                scratch.table(_summarize_groups(groups, min_percent, scratch)),
                min_percent,
            )
        )
        inter_group_edges = _open_groups(candidate_pairs, groups, min_percent)
        edges = intra_group_edges.unionByName(inter_group_edges)
        doc_components = components(
            eligible_docs.select(col("doc_id").alias("node")), edges
        )
        return save_table(
            sketches.join(doc_components, col("doc_id") == col("node"), "left").select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("group", "doc_id").alias("component_id"),
                coalesce("members", lit(1)).alias("component_size"),
            )
        )


@dataclass(frozen=True)
class _Group:
    """A group's shingle sets: ``tokens`` is their sorted union, and ``cells`` holds each member's indices into it."""

    members: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, members: np.ndarray, shingle_sets: Sequence[np.ndarray]) -> "_Group":
        all_shingles = np.concatenate(shingle_sets).view(np.int64)
        tokens = distinct(all_shingles)
        return cls(
            members,
            np.array([len(shingles) for shingles in shingle_sets]),
            tokens,
            np.searchsorted(tokens, all_shingles),
        )

    @classmethod
    def stored_in(cls, batch: pa.RecordBatch, row: int, prefix: str = "") -> "_Group":
        return cls(
            *(batch[prefix + name][row].values.to_numpy() for name in _PAYLOAD_COLUMNS)
        )

    def only(self, members: np.ndarray) -> "_Group":
        indices = np.flatnonzero(np.isin(self.members, members))
        bounds = offsets(self.sizes)
        return _Group.of(
            self.members[indices],
            [self.tokens[self.cells[bounds[i] : bounds[i + 1]]] for i in indices],
        )

    def per_member(self, token_values: np.ndarray) -> np.ndarray:
        return segment_sums(token_values[self.cells], offsets(self.sizes))

    def incidence(self, member_indices: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the binary incidence matrix of ``member_indices`` by ``tokens``, both given as indices."""
        token_to_column = np.full(len(self.tokens), len(tokens))
        token_to_column[tokens] = np.arange(len(tokens))
        sizes = self.sizes[member_indices]
        columns = token_to_column[
            self.cells[ranges(offsets(self.sizes)[member_indices], sizes)]
        ]
        matrix = np.zeros((len(member_indices), len(tokens) + 1), np.float32)
        matrix[np.repeat(np.arange(len(member_indices)), sizes), columns] = 1
        return matrix[:, :-1]

    def matches(self, target: "_Group", percent: int) -> np.ndarray:
        """Return the pairwise match matrix against ``target``, first pruning members by overlap with its union."""
        query_token_indices, target_token_indices = lookup_sorted(
            target.tokens, self.tokens
        )
        in_union = np.zeros(len(self.tokens), bool)
        in_union[query_token_indices] = True
        upper_bounds = np.minimum(self.per_member(in_union), target.sizes.max())
        queries = np.flatnonzero(
            100 * upper_bounds >= percent * np.maximum(self.sizes, target.sizes.min())
        )
        is_match = np.zeros((len(self.members), len(target.members)), bool)
        if len(queries):
            targets = np.arange(len(target.members))
            overlaps = np.zeros((len(queries), len(targets)), np.int64)
            for start in range(0, len(query_token_indices), _COLUMNS_PER_PRODUCT):
                block = slice(start, start + _COLUMNS_PER_PRODUCT)
                product = (
                    self.incidence(queries, query_token_indices[block])
                    @ target.incidence(targets, target_token_indices[block]).T
                )
                overlaps += product.astype(np.int64)
            is_match[queries] = 100 * overlaps >= percent * (
                self.sizes[queries, None] + target.sizes - overlaps
            )
        return is_match


def _build_shingle_sets(texts: list[str], shingle_words: int) -> list[np.ndarray]:
    words = Words.between_spaces(texts, lower_case("[A-Z]"))
    positions, hashes = words.ngrams(shingle_words, short_as_one=True)
    return [
        distinct(doc_hashes)
        for doc_hashes in np.split(
            hashes, np.searchsorted(positions, words.first[1:-1])
        )
    ]


def _build_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each shingle set's ``size`` and a few MinHash ``keys`` that similar sets are likely to share."""
    multipliers = mix64(np.arange(1, _PIVOT_KEYS + 1, dtype=np.uint64))[
        :, None
    ] | np.uint64(1)

    def sketch_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Mapping[str, Any]]:
        for batch in batches:
            shingle_sets = _build_shingle_sets(batch["text"].to_pylist(), shingle_words)
            keys = [
                (
                    (shingles * multipliers).min(axis=1).view(np.int64)
                    if len(shingles)
                    else None
                )
                for shingles in shingle_sets
            ]
            yield {
                "doc_id": batch["doc_id"],
                "size": [len(shingles) for shingles in shingle_sets],
                "keys": keys,
            }

    return map_slices(texts, sketch_batches, "doc_id long, size long, keys array<long>")


def _partition_by_pivot(eligible_docs: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Assign each document a ``pivot`` and a bounded-size ``chunk``, replicating the pivot to each of its chunks.

    The pivot is the most central of the documents that share a MinHash key with it: the one with the
    lowest fraction of private shingles, which among near-duplicates tends to be the original.
    """
    centrality = struct((col("private") / col("size")).alias("private_share"), "doc_id")
    doc_keys = eligible_docs.select(
        "doc_id", "size", centrality.alias("centrality"), explode("keys").alias("key")
    )
    buckets = doc_keys.groupBy("key").agg(F.min("centrality").alias("best"))
    assignments = scratch.table(
        skew_join(doc_keys.drop("centrality"), buckets, ["key"])
        .groupBy("doc_id", "size")
        .agg(F.min("best")["doc_id"].alias("pivot"))
    )
    load_factor = greatest(count("*") / GROUP_MEMBERS, F.sum("size") / GROUP_SHINGLES)
    chunk_counts = assignments.groupBy("pivot").agg(
        least(ceil(load_factor), count("*")).alias("chunks")
    )
    members = skew_join(assignments, chunk_counts, ["pivot"]).select(
        "doc_id",
        "pivot",
        pmod(xxhash64("doc_id"), col("chunks")).alias("chunk"),
        lit(True).alias("member"),
    )
    pivots = chunk_counts.select(
        col("pivot").alias("doc_id"),
        "pivot",
        explode(sequence(lit(0), col("chunks") - 1)),
        lit(False),
    )
    return members.union(pivots)


def _groups(
    partition: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Build one row per group with its shingle sets, its edges (``src``, ``dst``) and its ``family`` id.

    Each chunk produces up to two groups: the members connected to its pivot, and the rest.
    """
    list_type = pa.list_(pa.int64())
    schema = pa.schema(
        {"tied": pa.bool_(), "pivot": pa.int64()}
        | dict.fromkeys((*_PAYLOAD_COLUMNS, "src", "dst"), list_type)
    )

    def build_chunk_groups(chunk: pa.Table) -> pa.Table:
        ids = chunk["doc_id"].to_numpy()
        is_member = chunk["member"].to_numpy()
        shingle_sets = _build_shingle_sets(chunk["text"].to_pylist(), shingle_words)
        chunk_group = _Group.of(ids, shingle_sets)
        roots, _ = _find_component_roots(
            chunk_group.matches(chunk_group, percent), ids, ids
        )
        in_pivot_component = roots == roots[~is_member][0]
        rows = []
        for is_connected, mask in (
            (True, in_pivot_component),
            (False, ~in_pivot_component),
        ):
            if len(member_indices := np.flatnonzero(mask & is_member)):
                group = _Group.of(
                    ids[member_indices], [shingle_sets[i] for i in member_indices]
                )
                non_root_mask = mask & (roots != ids)
                edges = {"src": ids[non_root_mask], "dst": roots[non_root_mask]}
                rows.append(
                    {
                        "tied": is_connected,
                        "pivot": chunk["pivot"][0].as_py(),
                        **vars(group),
                        **edges,
                    }
                )
        return pa.Table.from_pylist(rows, schema)

    array_fields_ddl = ", ".join(
        f"{name} array<long>" for name in (*_PAYLOAD_COLUMNS, "src", "dst")
    )
    chunks = JoinSide(partition).joined_to(texts, ["doc_id"]).groupBy("pivot", "chunk")
    group_id = array_min("members")
    return chunks.applyInArrow(
        build_chunk_groups, f"tied boolean, pivot long, {array_fields_ddl}"
    ).withColumns(
        {
            "group_id": group_id,
            "family": xxhash64(
                "tied", when(col("tied"), col("pivot")).otherwise(group_id)
            ),
        }
    )


def _summarize_groups(
    groups: DataFrame, percent: int, scratch: ScratchTables
) -> DataFrame:
    """Build each group's matrix row with ``_summarize_group``, adding its min and max set size (``least``, ``most``).

    Only shingles in multiple families are included. Shingles in exactly the same groups share one column.
    """
    matrix = groups.select("group_id", "family", explode("tokens").alias("token"))
    token_stats = matrix.groupBy("token").agg(
        count("*").alias("holders"),
        bit_xor(xxhash64("group_id")).alias("column"),
        (F.min("family") != F.max("family")).alias("crosses"),
    )
    cross_family_entries = skew_join(
        matrix,
        scratch.table(token_stats.filter("crosses").drop("crosses")),
        ["token"],
        size="holders",
    )
    entry_fields = ("token", "holders", "column")
    group_entries = cross_family_entries.groupBy("group_id").agg(
        collect_list(struct(*entry_fields)).alias("entries")
    )
    passthrough_columns = ("group_id", "family", "least", "most")
    size_bounds = {"least": array_min("sizes"), "most": array_max("sizes")}
    enriched_groups = groups.join(group_entries, "group_id").withColumns(size_bounds)
    array_columns = (*_SUMMARY_COLUMNS, "probes")

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _summarize_group(
                    _Group.stored_in(batch, row),
                    *(batch[name][row].values.to_numpy() for name in entry_fields),
                    percent,
                )
                for row in range(len(batch))
            ]
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_columns}
                | _to_list_arrays(rows, array_columns)
            )

    schema = ", ".join(
        [
            *(f"{name} long" for name in passthrough_columns),
            *(f"{name} array<long>" for name in array_columns),
        ]
    )
    return enriched_groups.select(
        *passthrough_columns,
        *_PAYLOAD_COLUMNS,
        *[f"entries.{name}" for name in entry_fields],
    ).mapInArrow(summarize_batches, schema)


def _summarize_group(
    group: _Group,
    tokens: np.ndarray,
    group_counts: np.ndarray,
    token_columns: np.ndarray,
    percent: int,
) -> dict[str, np.ndarray]:
    """Return a group's sorted ``columns``, the members with enough shingles in them (``askers``) and their ``probes``.

    For each such member, ``cells`` holds its indices into ``columns``, ``lengths`` the number of indices, and
    ``weights`` its shingle count per column. Probes use prefix filtering: if ``k`` of these ``n`` shingles must
    occur in another group, at least one of any ``n - k + 1`` must. Those in the fewest groups are chosen.
    """
    columns, first_indices, column_indices = np.unique(
        token_columns, return_index=True, return_inverse=True
    )
    token_to_column = np.full(len(group.tokens), -1)
    token_to_column[np.searchsorted(group.tokens, tokens)] = column_indices
    min_overlap = -(-percent * group.sizes // 100)
    slack = group.per_member(token_to_column >= 0) - min_overlap
    is_candidate = slack >= 0
    member_indices = np.repeat(np.arange(len(is_candidate)), group.sizes)
    cells = token_to_column[group.cells]
    keys, weights = np.unique(
        (member_indices * len(columns) + cells)[
            is_candidate[member_indices] & (cells >= 0)
        ],
        return_counts=True,
    )
    member_indices, cells = np.divmod(keys, len(columns))
    frequency_order = np.lexsort(
        (-weights, group_counts[first_indices][cells], member_indices)
    )
    cells = cells[frequency_order]
    weights = weights[frequency_order]
    prefix_sums = offsets(weights)[:-1]
    is_probe = (
        prefix_sums - prefix_sums[np.searchsorted(member_indices, member_indices)]
        <= slack[member_indices]
    )
    return {
        "columns": columns,
        "askers": group.members[is_candidate],
        "sizes": group.sizes[is_candidate],
        "lengths": np.bincount(member_indices, minlength=len(is_candidate))[
            is_candidate
        ],
        "cells": cells,
        "weights": weights,
        "probes": columns[distinct(cells[is_probe])],
    }


def _to_list_arrays(
    rows: Sequence[Mapping[str, np.ndarray]], names: Sequence[str]
) -> dict[str, pa.Array]:
    return {
        name: pa.array([row[name] for row in rows], pa.list_(pa.int64()))
        for name in names
    }


def _find_candidate_group_pairs(summaries: DataFrame, percent: int) -> DataFrame:
    """Find cross-family (``query``, ``target``) group pairs and the members (``askers``) that pass the overlap bound."""
    inverted_index = summaries.select(
        col("group_id").alias("target"), "family", explode("columns").alias("column")
    )
    probes = summaries.select(
        col("group_id").alias("query"),
        col("family").alias("query_family"),
        explode("probes").alias("column"),
    )
    probe_hits = skew_join(inverted_index, probes, ["column"]).filter(
        col("query_family") < col("family")
    )
    queries = summaries.select(col("group_id").alias("query"), *_SUMMARY_COLUMNS)
    targets = summaries.select(
        col("group_id").alias("target"), col("columns").alias("union"), "least", "most"
    )

    def prune_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, (min_size, max_size) in enumerate(
                zip(batch["least"].to_pylist(), batch["most"].to_pylist())
            ):
                pair = {
                    name: batch[name][row].values.to_numpy()
                    for name in (*_SUMMARY_COLUMNS, "union")
                }
                in_union = np.zeros(len(pair["columns"]), bool)
                in_union[lookup_sorted(pair["union"], pair["columns"])[0]] = True
                upper_bounds = np.minimum(
                    segment_sums(
                        in_union[pair["cells"]] * pair["weights"],
                        offsets(pair["lengths"]),
                    ),
                    max_size,
                )
                rows.append(
                    {
                        "askers": pair["askers"][
                            100 * upper_bounds
                            >= percent * np.maximum(pair["sizes"], min_size)
                        ]
                    }
                )
            yield pa.record_batch(
                {"query": batch["query"], "target": batch["target"]}
                | _to_list_arrays(rows, ["askers"])
            )

    pairs = (
        probe_hits.select("query", "target")
        .distinct()
        .join(targets, "target")
        .join(queries, "query")
    )
    return pairs.mapInArrow(
        prune_candidates, "query long, target long, askers array<long>"
    ).filter(size("askers") > 0)


def _open_groups(qualified: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Verify candidates against their target groups and return a spanning forest of the matches (``src``, ``dst``)."""

    def prefix_columns(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(
            col("group_id").alias(side),
            *[col(c).alias(f"{side}_{c}") for c in _PAYLOAD_COLUMNS],
        )

    def filter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                vars(
                    _Group.stored_in(batch, row).only(
                        batch["askers"][row].values.to_numpy()
                    )
                )
                for row in range(len(batch))
            ]
            yield pa.record_batch(
                {"group_id": batch["group_id"]}
                | _to_list_arrays(rows, _PAYLOAD_COLUMNS)
            )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for row in range(len(batch)):
                query, target = (
                    _Group.stored_in(batch, row, prefix)
                    for prefix in ("query_", "target_")
                )
                roots = np.concatenate(
                    _find_component_roots(
                        query.matches(target, percent), query.members, target.members
                    )
                )
                members = np.concatenate([query.members, target.members])
                edges.append(np.stack([members, roots])[:, members != roots])
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["src", "dst"])

    def select_payloads(side: str) -> DataFrame:
        group_ids = JoinSide(qualified.select(col(side).alias("group_id")).distinct())
        return group_ids.joined_to(
            groups.select("group_id", *_PAYLOAD_COLUMNS), ["group_id"]
        )

    candidate_docs = qualified.select(
        col("query").alias("group_id"), explode("askers").alias("asker")
    )
    queries = select_payloads("query").join(
        candidate_docs.groupBy("group_id").agg(collect_set("asker").alias("askers")),
        "group_id",
    )
    queries = queries.mapInArrow(
        filter_members, groups.select("group_id", *_PAYLOAD_COLUMNS).schema
    )
    targets = select_payloads("target")
    pairs = (
        qualified.drop("askers")
        .join(prefix_columns(queries, "query"), "query")
        .join(prefix_columns(targets, "target"), "target")
    )
    return pairs.mapInArrow(verify_pairs, "src long, dst long").distinct()


def _find_component_roots(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest id in the connected component of each id in ``rows`` and ``columns``."""
    sentinel = np.iinfo(np.int64).max
    while True:
        next_rows = np.minimum(rows, np.where(adjacency, columns, sentinel).min(axis=1))
        next_columns = np.minimum(
            columns, np.where(adjacency, next_rows[:, None], sentinel).min(axis=0)
        )
        if np.array_equal(next_rows, rows) and np.array_equal(next_columns, columns):
            return rows, columns
        rows, columns = next_rows, next_columns
