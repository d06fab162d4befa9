"""Repair of chat transcripts so that user and assistant turns alternate after an optional system turn.

Spark orders the turns, detects faults and applies the edits. The search in ``edit_lattice``
receives only a role and fault code of up to two letters per turn, never the text.

A long conversation is split into segments. The shortest paths through each segment are collapsed into
one layer of a higher-level lattice, recursively if needed, and the path through that lattice determines
each segment's start and end states. The edits match those of a search over the whole conversation.
"""

from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    get,
    lag,
    left,
    length,
    lit,
    pandas_udf,
    posexplode,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tenorline.llm import edit_lattice
from tenorline.llm.conversations import index_turns, select_turns
from tenorline.llm.words import WHITE_SPACE
from tenorline.operators.joins import skew_join
from tenorline.runtime import (
    ScratchTables,
    materialize_with_metrics,
    save_table,
    distribute_package,
)

FAULTS = ("blank", "duplicate", "truncated")
SENTENCE_TERMINATORS = ".!?"
# Number of segments merged into one segment of the next level.
FAN_IN = 256

_SEGMENT_KEY = ["conv_id", "segment"]


@dataclass(frozen=True)
class RepairResult:
    """Materialized conversation ``segments``, each with its ``edits``. ``is_whole`` marks single-segment conversations.

    Each edit has an operation ``letter``, the original ``turn`` and ``fault`` (null for inserts), and the
    resulting ``role`` and ``text``.
    """

    segments: DataFrame

    def reports(self) -> DataFrame:
        """Return each conversation's fault counts, repair ``cost`` and ``audit`` string of all edits.

        ``gaps`` counts the missing turn numbers between the first and last turn, and
        ``illegal`` counts the invalid role transitions between adjacent rows.
        """
        segment_window = Window.partitionBy("conv_id").orderBy("segment")
        previous_initial = coalesce(
            lag(right("initials", lit(1))).over(segment_window), lit("")
        )
        initials = concat(previous_initial, "initials")
        shares_boundary_turn = (
            lag("last_turn").over(segment_window) == col("first_turn")
        ).eqNullSafe(True)
        segment_stats = self.segments.withColumns(
            {
                "illegal": length(initials)
                - 1
                - regexp_count(initials, lit("s(?=u)|u(?=a)|a(?=u)")),
                "distinct_turns": col("distinct_turns")
                - shares_boundary_turn.cast("int"),
            }
        )
        gaps = (
            F.max("last_turn").cast("decimal(20,0)")
            - F.min("first_turn")
            + 1
            - F.sum("distinct_turns")
        )
        return segment_stats.groupBy("conv_id").agg(
            coalesce(gaps, lit(0)).try_cast("long").alias("gaps"),
            *[F.sum(name).alias(name) for name in (*FAULTS, "illegal", "cost")],
            array_join(
                sort_array(collect_list(struct("segment", "audit")))["audit"], ""
            ).alias("audit"),
        )

    def turns(self) -> DataFrame:
        """Return the repaired conversations as ``conv_id``, zero-based ``turn``, ``role`` and ``text``."""
        preceding_window = (
            Window.partitionBy("conv_id")
            .orderBy("segment")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        segment_sizes = self.segments.where(~col("is_whole")).withColumn(
            "size", regexp_count("audit", lit("[^D]"))
        )
        offsets = segment_sizes.select(
            *_SEGMENT_KEY, F.sum("size").over(preceding_window).alias("first")
        )
        edits = self.segments.join(offsets, _SEGMENT_KEY, "left").select(
            "*", posexplode(retained_turn_edits()).alias("step", "edit")
        )
        turn = coalesce("first", lit(0)) + col("step")
        return edits.select("conv_id", turn.alias("turn"), "edit.role", "edit.text")


def repair_conversations(conversations: DataFrame) -> RepairResult:
    """Apply the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    Rows are ordered by ``turn`` (nulls first), then by role and text. A row's fault is the first that
    applies: ``blank`` (only ASCII whitespace), ``duplicate`` (same role and text as an earlier row) or
    ``truncated`` (does not end in one of ``SENTENCE_TERMINATORS``). The edit costs are 0 to Keep a row, 2 to
    Rerole it as user or assistant, 3 to Delete it and 2 to Insert an empty turn. Blank and duplicate rows
    must be deleted, and retaining a truncated row costs 1 extra. The audit string lists the edits' initials;
    cost ties are broken by choosing the lexicographically smallest audit.

    A null role or text is treated as empty, so a repeated row is a duplicate and a null text is blank. Texts
    and conversations are processed in full, whatever their length. Rows with a null ``conv_id`` are dropped,
    and extra columns are ignored. Empty input produces empty results.
    """
    distribute_package(conversations.sparkSession)
    with ScratchTables(conversations.sparkSession, "repair") as scratch:

        def segment_short_conversations(turns: DataFrame) -> DataFrame:
            first_position = F.min("place").over(
                Window.partitionBy("conv_id", "role", "text")
            )
            return _whole(
                _build_segments(turns.withColumn("first_place", first_position))
            )

        def segment_long_conversations(turns: DataFrame) -> DataFrame:
            turns = turns.withColumn("digest", sha2("text", 256))
            dedup_keys = ["conv_id", "role", "digest"]
            first_occurrences = turns.groupBy(dedup_keys).agg(
                F.min("place").alias("first_place"), count("*").alias("copies")
            )
            return _with_boundary_states(
                scratch.table(
                    _build_segments(
                        skew_join(turns, first_occurrences, dedup_keys, size="copies")
                    )
                ),
                scratch,
            )

        indexed_turns = index_turns(
            select_turns(conversations), ["turn", "role", "text"], scratch
        )
        with_paths = indexed_turns.union(
            segment_short_conversations, segment_long_conversations
        ).withColumn("path", _shortest_path_column())
        with_edits = with_paths.withColumns(
            {
                "cost": col("path.cost"),
                "audit": col("path.audit"),
                "edits": _edits_from_path(),
            }
        )
        return RepairResult(
            save_table(
                with_edits.drop(
                    "turns", "layers", "is_last", "first_state", "last_state", "path"
                )
            )
        )


def retained_turn_edits() -> Column:
    """Return a segment's ``edits``, excluding deletes."""
    return F.filter("edits", lambda edit: edit["letter"] != "D")


def _build_segments(turns: DataFrame) -> DataFrame:
    last_char = right(rtrim("text", lit(WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("first_place") < col("place"), "duplicate")
        .when(~last_char.isin(*SENTENCE_TERMINATORS), "truncated")
    )
    grouped = turns.withColumn("fault", fault).groupBy(_SEGMENT_KEY)
    segments = grouped.agg(
        sort_array(
            collect_list(struct("place", "turn", "role", "text", "fault"))
        ).alias("turns"),
        bool_or(col("place") == col("n_turns") - 1).alias("is_last"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        *[count_if(col("fault") == name).alias(name) for name in FAULTS],
    )

    def get_role_initial(turn: Column) -> Column:
        letter = left(turn["role"], lit(1))
        return when(letter.isin(*"sua"), letter).otherwise("?")

    layers = transform(
        "turns",
        lambda turn: concat_ws("", get_role_initial(turn), left(turn["fault"], lit(1))),
    )
    return segments.withColumns(
        {
            "is_whole": _is_single_segment(),
            "distinct_turns": size(array_distinct(array_compact("turns.turn"))),
            "initials": array_join(transform("turns", get_role_initial), ""),
            "layers": when(
                col("is_last"), array_append(layers, edit_lattice.END)
            ).otherwise(layers),
        }
    )


def _is_single_segment() -> Column:
    return col("is_last") & (col("segment") == 0)


def _whole(segments: DataFrame) -> DataFrame:
    return segments.withColumns(
        {"first_state": lit(edit_lattice.START), "last_state": lit(edit_lattice.DONE)}
    )


def _with_boundary_states(segments: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Add ``first_state`` and ``last_state`` to each segment of a long conversation from its overall shortest path."""

    @pandas_udf("string")
    def collapse_layers_udf(layers: pd.Series) -> pd.Series:
        return layers.map(
            lambda segment_layers: edit_lattice.collapse_layers(list(segment_layers))
        )

    collapsed = segments.select(
        *_SEGMENT_KEY, "is_last", collapse_layers_udf("layers").alias("layer")
    )
    parent_segments = collapsed.groupBy(
        "conv_id", floor(col("segment") / FAN_IN).alias("parent")
    ).agg(
        sort_array(collect_list(struct("segment", "layer")))["layer"].alias("layers"),
        bool_or("is_last").alias("is_last"),
    )
    parent_segments, metrics = materialize_with_metrics(
        scratch.table,
        parent_segments.withColumnRenamed("parent", "segment"),
        parts=count_if(~_is_single_segment()),
    )
    parents_with_states = _whole(parent_segments.where(_is_single_segment()))
    if metrics["parts"]:
        parents_with_states = parents_with_states.unionByName(
            _with_boundary_states(parent_segments.where(~_is_single_segment()), scratch)
        )

    states = array_prepend(_shortest_path_column()["states"], col("first_state"))
    steps = parents_with_states.select(
        *_SEGMENT_KEY, states.alias("states"), size("layers").alias("size")
    )
    steps = steps.withColumn("step", explode(sequence(lit(0), col("size") - 1)))
    boundary_states = steps.select(
        "conv_id",
        (col("segment") * FAN_IN + col("step")).alias("segment"),
        get("states", col("step")).alias("first_state"),
        get("states", col("step") + 1).alias("last_state"),
    )
    return segments.join(scratch.table(boundary_states), _SEGMENT_KEY)


def _shortest_path_column() -> Column:
    """Return the shortest path through ``layers``, with the layer index and resulting state of each edit in its audit."""

    @pandas_udf("cost long, audit string, places array<int>, states array<int>")
    def shortest_path_udf(
        layers: pd.Series, first_states: pd.Series, last_states: pd.Series
    ) -> pd.DataFrame:
        # Memoize the search, since most conversations in a batch share a few layer patterns.
        @cache
        def solve_segment(
            segment_layers: tuple[str, ...], first_state: int, last_state: int
        ) -> tuple:
            path = edit_lattice.find_shortest_path(
                segment_layers, first_state, last_state
            )
            return *path, *map(
                list,
                zip(
                    *edit_lattice.replay_audit(segment_layers, first_state, path.audit)
                ),
            )

        rows = map(solve_segment, map(tuple, layers), first_states, last_states)
        return pd.DataFrame(rows, columns=["cost", "audit", "places", "states"])

    return shortest_path_udf("layers", "first_state", "last_state")


def _edits_from_path() -> Column:
    def build_edit(edit_code: Column, step: Column) -> Column:
        source_turn = when(edit_code != "I", get("turns", col("path.places")[step]))
        expected_role = when(
            col("path.states")[step] == edit_lattice.ASKED, "user"
        ).otherwise("assistant")
        return struct(
            edit_code.alias("letter"),
            source_turn["turn"].alias("turn"),
            source_turn["fault"].alias("fault"),
            when(edit_code.isin("I", "R"), expected_role)
            .otherwise(source_turn["role"])
            .alias("role"),
            coalesce(source_turn["text"], lit("")).alias("text"),
        )

    return transform(regexp_extract_all("path.audit", lit("."), 0), build_edit)
