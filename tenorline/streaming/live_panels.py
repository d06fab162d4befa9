"""The seven dashboard panels for a search over a sliding time range, updated incrementally per batch."""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_seconds,
)

from tenorline import schemas
from tenorline.functions import search
from tenorline.functions.times import DAY, Span, TimeRange, floor_time
from tenorline.operators import panels
from tenorline.operators.frames import union_all
from tenorline.runtime import materialize_with_metrics, run_concurrently, staged
from tenorline.sources.snapshots import SnapshotMetadata, Snapshots
from tenorline.sources.store import Store
from tenorline.streaming.incremental import TopNRows, RunningTotals
from tenorline.streaming.job import RETAINED_SNAPSHOTS
from tenorline.streaming.store_view import Batch, StoreView

_EPOCH = datetime.fromtimestamp(0, UTC)
_ONE_MICROSECOND = timedelta(microseconds=1)
_SIDES = {"before": -1, "after": 1}
_MAX_RETRACTED_SCORE = 1_000


class LivePanels(StoreView):
    """Publishes all seven panels after every batch. ``now`` is the latest arrival time seen so far.

    Updates are incremental. A batch retracts the hits it overwrites and adds their replacements.
    When the range advances, hits that leave it are retracted and hits that enter it are added.
    These signed deltas update the hit counts per time slot, the totals per tag and location, and
    the lists of oldest and newest hits. That state is committed atomically with the panels.

    A full recompute runs only when the state cannot be trusted: on the first batch, when the search
    or span changes, when the range jumps past its previous end, or when the tag table was written
    without this view, e.g. by a repair or an interrupted batch. The last ``keep`` snapshots of a run
    are retained.
    """

    def __init__(
        self,
        store: Store,
        span: str = "24h",
        search_text: str = search.MATCH_ALL,
        name: str = "panels",
        keep: int | None = RETAINED_SNAPSHOTS,
    ):
        spark = store.spark
        state_path = f"{store.path}/{name}_state"
        self._spark, self._tags = spark, store.tags
        self._span = str(Span.of(span))
        self._search_text = search_text
        self.panels = Snapshots(
            spark, f"{store.path}/{name}", schemas.PANELS, keep=keep
        )
        display_limits = {"location": panels.FACET_SIZE, "tag": panels.TAG_LIST_SIZE}
        self._totals = RunningTotals(spark, f"{state_path}/totals", display_limits)
        self._oldest = TopNRows(
            spark, f"{state_path}/oldest", panels.SERIES_POINTS, descending=False
        )
        self._newest = TopNRows(
            spark,
            f"{state_path}/newest",
            panels.PAGES * panels.PAGE_SIZE,
            descending=True,
        )

    @contextmanager
    def merging(self, batch: Batch) -> Iterator[None]:
        state = self.panels.note()
        now = max(
            (
                time
                for time in (state.get("now"), batch.counts.last_arrival)
                if time is not None
            ),
            default=None,
        )
        changes = self._changes(batch, state, now) if self._is_current(state) else None
        yield
        if changes:
            self._publish(self._updated(state, now, *changes), now, batch.number)
        elif now is not None:
            self._publish(self._recounted(now), now, batch.number)

    def settle(self) -> None:
        state = self.panels.note()
        if state and not self._is_current(state):
            self._publish(self._recounted(state["now"]), state["now"], state["batch"])

    def read(self) -> DataFrame:
        return self.panels.read()

    def history(self) -> DataFrame:
        """Return the latest retained snapshot for each batch, with a ``batch_no`` column."""
        latest = {
            self.panels.note(snapshot_id)["batch"]: snapshot_id
            for snapshot_id in self.panels.numbers()
        } or {0: None}
        return union_all(
            self.panels.read(n).select(lit(batch_id).alias("batch_no"), "*")
            for batch_id, n in latest.items()
        )

    def _is_current(self, state: SnapshotMetadata) -> bool:
        return state.get("of") == self._subject()

    def _subject(self) -> list:
        return [self._search_text, self._span, self._tags.revision()]

    def _period(self, now: int) -> TimeRange:
        return TimeRange.relative(_EPOCH + timedelta(microseconds=now), self._span)

    def _hits(self, period: TimeRange, sign: int = 1) -> DataFrame:
        return (
            self._tags.read(period)
            .filter(search.build_search_predicate(self._search_text))
            .withColumn("sign", lit(sign))
        )

    def _changes(
        self, batch: Batch, state: SnapshotMetadata, now: int
    ) -> tuple[DataFrame, int] | None:
        """Return the signed deltas to apply to the state and their count, or None if a full recompute is needed."""
        old_period = self._period(state["now"])
        new_period = self._period(now)
        if new_period.start > old_period.end or self._slot_seconds(
            now
        ) != self._slot_seconds(state["now"]):
            return None
        row_images = array(
            *[
                struct(lit(sign), col(side).alias("row"))
                for side, sign in _SIDES.items()
            ]
        )
        is_hit = new_period.holds(col("datetime")) & search.build_search_predicate(
            self._search_text
        )
        # An overwrite can move a row into or out of a location filter, so such searches need the changes for all keys.
        is_key_filter = search.filters_only_on(self._search_text, schemas.TAG_KEY)
        changes = (
            batch.tag_changes_among(is_hit) if is_key_filter else batch.tag_changes
        )
        batch_deltas = (
            changes.select(*schemas.TAG_KEY, inline(row_images).alias("sign", "row"))
            .filter(col("row").isNotNull())
            .select(*schemas.TAG_KEY, "row.location", "row.sentiment", "sign")
        )
        delta_dfs = [batch_deltas.filter(is_hit)]
        if new_period != old_period:
            delta_dfs.append(
                self._hits(
                    TimeRange(old_period.start, new_period.start - _ONE_MICROSECOND),
                    sign=-1,
                )
            )
            delta_dfs.append(
                self._hits(TimeRange(old_period.end + _ONE_MICROSECOND, new_period.end))
            )
        # An extreme score causes floating-point precision loss in its sum, so it cannot be retracted accurately.
        is_retracted_outlier = (col("sign") < 0) & (
            F.abs("sentiment") > _MAX_RETRACTED_SCORE
        )
        deltas, metrics = materialize_with_metrics(
            batch.scratch.table,
            union_all(delta_dfs),
            count=count("*"),
            wild=count_if(is_retracted_outlier),
        )
        return None if metrics["wild"] else (deltas, metrics["count"])

    def _updated(
        self, state: SnapshotMetadata, now: int, deltas: DataFrame, delta_count: int
    ) -> SnapshotMetadata:
        if not delta_count:
            return state
        slot_counts = Counter(dict(state["slots"]))
        slot_counts.update(self._per_slot(deltas, now))

        def update_top_n(top_n: TopNRows, name: str) -> SnapshotMetadata:
            return top_n.update(
                state[name],
                deltas,
                delta_count,
                lambda: self._filled(top_n, +slot_counts, now, self._hits),
            )

        totals, oldest, newest = run_concurrently(
            self._spark,
            lambda: self._totals.update(state["totals"], deltas),
            lambda: update_top_n(self._oldest, "oldest"),
            lambda: update_top_n(self._newest, "newest"),
        )
        return {
            "slots": sorted((+slot_counts).items()),
            "totals": totals,
            "oldest": oldest,
            "newest": newest,
        }

    def _recounted(self, now: int) -> SnapshotMetadata:
        with staged(self._hits(self._period(now))) as hits:

            def get_hits(period: TimeRange) -> DataFrame:
                return hits.filter(period.holds(col("datetime")))

            slot_counts = self._per_slot(hits, now)
            totals, oldest, newest = run_concurrently(
                self._spark,
                lambda: self._totals.start(hits),
                lambda: self._filled(self._oldest, slot_counts, now, get_hits),
                lambda: self._filled(self._newest, slot_counts, now, get_hits),
            )
        return {
            "slots": sorted(slot_counts.items()),
            "totals": totals,
            "oldest": oldest,
            "newest": newest,
        }

    def _slot_seconds(self, now: int) -> int:
        """Return the largest slot width that stays aligned with bucket and range boundaries as the range slides."""
        return math.gcd(
            self._period(now).auto_gap().seconds,
            Span(1, Span.of(self._span).unit).seconds,
            DAY,
        )

    def _per_slot(self, deltas: DataFrame, now: int) -> dict[int, int]:
        """Sum the signs by slot start, in epoch seconds. The span bounds the number of slots collected."""
        slot_start = unix_seconds(floor_time(col("datetime"), self._slot_seconds(now)))
        return dict(deltas.groupBy(slot_start).agg(F.sum("sign")).collect())

    def _filled(
        self,
        top_n: TopNRows,
        slot_counts: dict[int, int],
        now: int,
        get_hits: Callable[[TimeRange], DataFrame],
    ) -> SnapshotMetadata:
        """Initialize a top-N list, reading only the slots that contain its rows."""
        period, total_hits = self._period(now), 0
        for slot_start, hit_count in sorted(
            slot_counts.items(), reverse=top_n.descending
        ):
            total_hits += hit_count
            if total_hits >= top_n.capacity:
                start = _EPOCH + timedelta(seconds=slot_start)
                end = min(
                    start
                    + timedelta(seconds=self._slot_seconds(now))
                    - _ONE_MICROSECOND,
                    period.end,
                )
                period = (
                    TimeRange(start, period.end)
                    if top_n.descending
                    else TimeRange(period.start, end)
                )
                break
        return top_n.start(get_hits(period), total_hits)

    def _publish(self, state: SnapshotMetadata, now: int, batch_id: int) -> None:
        period = self._period(now)
        gap = period.auto_gap()
        bucket_starts = [
            gap.after(period.start, i) for i in range(panels.bucket_count(period, gap))
        ]
        bounds = [boundary.timestamp() for boundary in (*bucket_starts, period.end)]
        bucket_counts = [0] * len(bounds)
        for slot_start, hit_count in state["slots"]:
            bucket_counts[bisect_right(bounds, slot_start) - 1] += hit_count
        series = self._oldest.read(state["oldest"]).withColumnRenamed(
            "row_no", "point_no"
        )
        totals = self._totals.read(state["totals"])
        pages = self._newest.read(state["newest"])
        metadata = state | {"of": self._subject(), "now": now, "batch": batch_id}
        self.panels.publish(
            panels.assemble_panels(totals, bucket_counts, series, pages, period, gap),
            note=metadata,
        )
        for component, name in (
            (self._totals, "totals"),
            (self._oldest, "oldest"),
            (self._newest, "newest"),
        ):
            component.release(state[name])
