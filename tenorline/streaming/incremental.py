"""Incrementally maintained rankings and sorted lists whose update cost scales with the batch size.

A change is a row with a ``sign``: 1 for an insertion and -1 for a retraction. Each structure stores
its rows as snapshots and returns a small *state* that references them. An update takes effect only
once the caller has saved that state, so a failure before then leaves the previous result intact.
"""

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    lit,
    try_divide,
    when,
)

from tenorline import schemas
from tenorline.operators.paging import Cursor
from tenorline.operators.panels import TIE_BREAKERS, result_order
from tenorline.operators.ranking import prefilter_top_k, top_k, top_per_group
from tenorline.runtime import materialize_with_metrics
from tenorline.sources.snapshots import SnapshotMetadata, Snapshots
from tenorline.streaming.job import COMPACT_EVERY

# Number of extra entries kept beyond those shown, to replace any that drop in rank or are removed.
RESERVE = 500

_SUM_COLUMNS = ("hits", "scored", "total")
_TOTALS_SCHEMA = schemas.struct(
    facet=schemas.STRING,
    label=schemas.STRING,
    hits=schemas.LONG,
    scored=schemas.LONG,
    total=schemas.DOUBLE,
)


class RunningTotals:
    """Tracks the most frequent values of selected tag columns (facets), with hit counts and mean sentiment.

    Each batch appends its deltas per value to a log and updates exact totals for the top values only.
    All other values share an upper bound, the *ceiling*, which rises by the largest gain among them.
    The ranking is guaranteed correct while the last value shown exceeds that bound. Otherwise, or
    when the log grows too long, the log is aggregated and the ranking is recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str, shown: Mapping[str, int]):
        self._shown = dict(shown)
        self._log = Snapshots(spark, f"{folder}/log", _TOTALS_SCHEMA)
        self._leaders = Snapshots(
            spark,
            f"{folder}/leaders",
            schemas.extend(_TOTALS_SCHEMA, leads=schemas.BOOLEAN),
        )

    def start(self, changes: DataFrame) -> SnapshotMetadata:
        """Build the initial state from ``changes`` alone."""
        return self._from_totals(self._sums(changes))

    def update(self, state: SnapshotMetadata, changes: DataFrame) -> SnapshotMetadata:
        parts = [*state["parts"], self._log.publish(self._sums(changes))]
        if len(parts) <= COMPACT_EVERY:
            deltas = self._log.read(parts[-1]).withColumn("leads", lit(False))
            combined = _sum_by_facet_value(
                self._leaders_of(state).unionByName(deltas),
                F.max("leads").alias("leads"),
            )
            new_state, is_valid = self._ranked(combined, state["ceilings"], parts)
            if is_valid:
                return new_state
        return self._from_totals(
            _sum_by_facet_value(self._log.read_all(parts)).filter(col("hits") > 0)
        )

    def read(self, state: SnapshotMetadata) -> DataFrame:
        """Return the top values, each in its facet's column, with ``hits`` and ``mean_sentiment``."""
        facet_cols = [
            when(col("facet") == facet, col("label")).alias(facet)
            for facet in self._shown
        ]
        return self._leaders_of(state).select(
            *facet_cols, "hits", try_divide("total", "scored").alias("mean_sentiment")
        )

    def release(self, state: SnapshotMetadata) -> None:
        """Delete this run's snapshots that the saved ``state`` supersedes."""
        self._log.discard_before(state["parts"][0])
        self._leaders.discard_before(state["leaders"])

    def _sums(self, changes: DataFrame) -> DataFrame:
        facet_map = create_map(
            *chain.from_iterable((lit(facet), col(facet)) for facet in self._shown)
        )
        sign = col("sign")
        sentiment = col("sentiment").cast("double")
        rows = changes.select(
            explode(facet_map).alias("facet", "label"),
            sign.alias("hits"),
            when(sentiment.isNull(), 0).otherwise(sign).alias("scored"),
            coalesce(sign * sentiment, lit(0.0)).alias("total"),
        )
        return _sum_by_facet_value(rows.filter(col("label").isNotNull()))

    def _leaders_of(self, state: SnapshotMetadata) -> DataFrame:
        return self._leaders.read(state["leaders"]).filter("leads")

    def _from_totals(self, totals: DataFrame) -> SnapshotMetadata:
        snapshot_id = self._log.publish(totals)
        all_totals = self._log.read(snapshot_id).withColumn("leads", lit(True))
        return self._ranked(all_totals, dict.fromkeys(self._shown, 0), [snapshot_id])[0]

    def _ranked(
        self, rows: DataFrame, ceilings: Mapping[str, int], parts: list[int]
    ) -> tuple[SnapshotMetadata, bool]:
        """Return the new state and whether its ranking is guaranteed correct.

        ``rows`` holds totals where ``leads`` is true and deltas otherwise.
        """
        ceiling = create_map(*map(lit, chain.from_iterable(ceilings.items())))[
            col("facet")
        ]
        # With a ceiling of 0, an untracked value had no previous rows, so its delta equals its total.
        is_exact = col("leads") | (ceiling == 0)
        bounded = rows.withColumns(
            {
                "exact": is_exact,
                "most": col("hits") + when(is_exact, 0).otherwise(ceiling),
            }
        )
        capacity = max(self._shown.values()) + RESERVE
        ranked = top_per_group(
            bounded.filter(col("hits") > 0),
            ["facet", "exact"],
            [desc("most"), "label"],
            capacity + 1,
        )
        ranked = ranked.withColumn("leads", col("exact") & (col("rank_no") <= capacity))

        def max_hits(facet: str, condition: Column) -> Column:
            return coalesce(
                F.max(when((col("facet") == facet) & condition, col("most"))), lit(0)
            )

        bound_exprs = {
            facet: array(
                max_hits(facet, col("leads") & (col("rank_no") == k)),
                max_hits(facet, ~col("leads")),
            )
            for facet, k in self._shown.items()
        }
        snapshot_id, metrics = materialize_with_metrics(
            self._leaders.publish, ranked, **bound_exprs
        )
        new_ceilings = {
            facet: max(ceilings[facet], metrics[facet][1]) for facet in self._shown
        }
        is_valid = all(
            not new_ceilings[facet] or metrics[facet][0] > new_ceilings[facet]
            for facet in self._shown
        )
        return {
            "parts": parts,
            "leaders": snapshot_id,
            "ceilings": new_ceilings,
        }, is_valid


class TopNRows:
    """Tracks the oldest or newest ``size`` tag rows.

    The list holds every row up to a cutoff in the sort order (``edge``), or all rows if there is no
    cutoff. Changes past the cutoff are ignored. The list is refilled from the table only when
    retractions leave fewer than ``size`` rows.
    """

    def __init__(self, spark: SparkSession, folder: str, size: int, descending: bool):
        self.size, self.descending = size, descending
        self.capacity = size + RESERVE
        self._lists = Snapshots(
            spark, folder, schemas.extend(schemas.TAGS, row_no=schemas.INT)
        )

    def start(self, rows: DataFrame, count: int) -> SnapshotMetadata:
        """Build the initial state from ``count`` rows, which must be all rows or include the first ``capacity``."""
        return self._stored(rows, count, None)[0]

    def update(
        self,
        state: SnapshotMetadata,
        changes: DataFrame,
        count: int,
        refill: Callable[[], SnapshotMetadata],
    ) -> SnapshotMetadata:
        """Apply ``changes``, which has at most ``count`` rows, and return the new state."""
        if state["edge"]:
            changes = changes.filter(~Cursor(*state["edge"]).is_passed(self.descending))
        current_rows = self._lists.read(state["list"]).select(
            *schemas.TAGS.names, lit(1).alias("sign")
        )
        net_rows = (
            current_rows.unionByName(changes)
            .groupBy(schemas.TAGS.names)
            .agg(F.sum("sign").alias("sign"))
        )
        state, length = self._stored(
            net_rows.filter(col("sign") > 0), self.capacity + count, state["edge"]
        )
        return refill() if state["edge"] and length < self.size else state

    def read(self, state: SnapshotMetadata) -> DataFrame:
        """Return the first ``size`` rows with their ``row_no``."""
        return self._lists.read(state["list"]).filter(col("row_no") <= self.size)

    def release(self, state: SnapshotMetadata) -> None:
        """Delete this run's snapshots that the saved ``state`` supersedes."""
        self._lists.discard_before(state["list"])

    def _stored(
        self, rows: DataFrame, count: int, edge: list | None
    ) -> tuple[SnapshotMetadata, int]:
        if not self.descending:
            rows = prefilter_top_k(
                rows, ["datetime", *TIE_BREAKERS], self.capacity, count
            )
        top_rows = top_k(
            rows, result_order(descending=self.descending), self.capacity, "row_no"
        )
        snapshot_id, metrics = materialize_with_metrics(
            self._lists.publish, top_rows, last=Cursor.of_last(), length=F.count("*")
        )
        if metrics["length"] == self.capacity:
            edge = list(metrics["last"])
        return {"list": snapshot_id, "edge": edge}, metrics["length"]


def _sum_by_facet_value(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    return rows.groupBy("facet", "label").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS], *extra_aggs
    )
