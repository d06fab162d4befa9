"""Primary-key tables stored as plain Parquet.

Upserts are append-only, and reads deduplicate by key (merge-on-read). Precedence is determined by
column values, never by write time, so replayed, partially written or out-of-order batches converge
to the same table state.

Only partitions with pending upserts are deduplicated and, while the upserts are small, only the
affected keys. All other rows are scanned directly. ``compact`` merges pending upserts into a new
snapshot; in a bucketed table, this shuffles only the upserts, not the stored rows.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tenorline.functions.times import TimeRange
from tenorline.operators.frames import union_all
from tenorline.operators.joins import JoinSide
from tenorline.runtime import (
    TIMESTAMP_PUSHDOWN_SETTINGS,
    ScratchTables,
    bounded_tasks,
    session_settings,
    shuffle_partitions,
)
from tenorline.sources import files, probing
from tenorline.sources.buckets import (
    BucketedSnapshots,
    bucket_id,
    default_buckets,
    scale_bucket_count,
)
from tenorline.sources.snapshots import PARQUET_OPTIONS, partition_folders, read_folders
from tenorline.sources.table_spec import TableSpec

# Maximum number of pending rows whose keys are broadcast as 8-byte hashes.
MAX_BROADCAST_KEYS = 1_000_000

# Version number that marks a key as deleted.
TOMBSTONE_VERSION = 2**63 - 1

_REVISION_PREFIX = "revision="


class KeyedTable:
    """A primary-key table in one directory, supporting a single writer and concurrent readers.

    By default, directories superseded by a rewrite stay on disk. With ``keep_retired``, those
    written by this instance are deleted after that many further rewrites: use 0 when there are no
    concurrent readers, or 1 to give running queries until the next compaction to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        keep_retired: int | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self._options = PARQUET_OPTIONS | (
            probing.bloom_filter_options(spec.probe) if spec.probe else {}
        )
        self._settled = BucketedSnapshots(
            spark,
            f"{self.path}/settled",
            spec.stored_schema,
            spec.partition,
            spec.key,
            self._options,
        )
        self._keep_retired = keep_retired
        self._own_folders: set[str] = set()
        self._expiring: list[list[str]] = []

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        files.make_dir(self.spark, self.path)

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return self._settled.newest() is None and not self._pending_partitions(None)

    def revision(self) -> int:
        """Return a counter incremented before every write that can change a row. Compaction does not increment it."""
        names = files.list_dir(self.spark, self.path, _REVISION_PREFIX)
        return max(
            (int(name.removeprefix(_REVISION_PREFIX)) for name in names), default=0
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows, replacing any with the same key and a lower precedence.

        Only the first write to a bucketed table shuffles, because it is written directly as a snapshot.
        """
        incoming_df = rows.select(self.spec.stored_columns(rows.columns))
        self._advance()
        if self.spec.bucketed and self.is_new():
            buckets = default_buckets(self.spark)
            self._settle(
                self._live(self.spec.winners_in_buckets(incoming_df, buckets)),
                regroup=False,
                buckets=buckets,
            )
            return
        folder = self._pending_folder(self._settled.newest())
        if not files.exists(self.spark, folder):
            self._own_folders.add(folder)
        writer = self._sorted(incoming_df).write.mode("append").options(**self._options)
        with session_settings(rows.sparkSession, TIMESTAMP_PUSHDOWN_SETTINGS):
            writer.partitionBy(self.spec.partition).parquet(folder)
        self._show_to_sql()

    def delete(self, keys: DataFrame) -> None:
        """Write tombstones for these keys without a shuffle. The first precedence column must be ``version``.

        The next compaction removes the rows permanently; until then, no upsert can restore them.
        """
        self.upsert(
            keys.select(*self.spec.key, lit(TOMBSTONE_VERSION).alias("version"))
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must be unique by key. The bucket count is recomputed."""
        self._advance()
        self._settle(rows.select(self.spec.stored_columns(rows.columns)))

    def replace_partitions(self, rows: DataFrame, partitions: Iterable[str]) -> None:
        """Overwrite only the given partitions with ``rows``, which must be unique by key."""
        self.compact()
        self._advance()
        self._settle(
            rows.select(self.spec.stored_columns(rows.columns)),
            partitions,
            regroup=self.spec.bucketed,
        )

    def compact(self, min_growth: float = 0.0) -> None:
        """Rewrite the partitions with pending upserts so they can be read without a shuffle.

        With ``min_growth``, skip compaction until the upserts reach that fraction of those partitions'
        size. This limits write amplification regardless of how much history the table holds.
        """
        pending = self._pending_partitions(self._settled.newest())
        if not pending:
            return
        affected_folders = [
            folder
            for value, folder in self.settled_folders().items()
            if value in pending
        ]
        if min_growth:
            pending_size, base_size = (
                sum(files.get_dir_size(self.spark, f) for f in folders)
                for folders in (pending.values(), affected_folders)
            )
            if pending_size < min_growth * base_size:
                return
        buckets = self._settled.buckets() if affected_folders else None
        merged_df = self._read(pending.__contains__, in_buckets=bool(buckets))
        # Late data creates many small files, which would cause Spark to pack all the large ones into a few tasks.
        with bounded_tasks(merged_df, pieces=buckets):
            self._settle(merged_df, pending, regroup=not buckets)

    def rebucket(self, buckets: int | None = None) -> int:
        """Compact a bucketed table into ``buckets`` buckets, by default sized for its largest partition.

        A merge runs one task per bucket, so more buckets are needed as daily volume grows. All
        partitions are rewritten only if the count changes. Rows, hidden columns and the revision
        are preserved, so views need no recomputation. Returns the bucket count.
        """
        if not self.spec.bucketed or (buckets is not None and buckets < 1):
            raise ValueError(
                "Only a bucketed table can be given buckets, and it needs at least one"
            )
        latest_snapshot = self._settled.newest()
        current_buckets = self._settled.buckets()
        if buckets is None:
            partition_sizes = Counter()
            for value, folder in [
                *self.settled_folders().items(),
                *self._pending_partitions(latest_snapshot).items(),
            ]:
                partition_sizes[value] += files.get_dir_size(self.spark, folder)
            buckets = scale_bucket_count(
                current_buckets or default_buckets(self.spark),
                max(partition_sizes.values(), default=0),
            )
        if buckets == current_buckets:
            self.compact()
        else:
            self._settle(self._read(lambda value: True), buckets=buckets)
        return buckets

    def read(self, period: TimeRange | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``period`` with partition pruning."""
        if period is None:
            return self._read(lambda value: True).select(self.spec.columns)
        start_date, end_date = period.start.date(), period.end.date()
        if self.spec.partition == "month":
            start_date = start_date.replace(day=1)
        df = self._read(
            lambda value: start_date.isoformat() <= value <= end_date.isoformat()
        )
        return df.filter(period.holds(col(self.spec.time))).select(self.spec.columns)

    def read_stored(self, partitions: Iterable[str] = ()) -> DataFrame:
        """Read the current rows of the given partitions (all by default), including hidden columns."""
        selected = set(partitions)
        return self._read(lambda value: not selected or value in selected).select(
            self.spec.schema.names
        )

    def read_written(self, partitions: Iterable[str] = ()) -> DataFrame:
        """Like ``read_stored`` but without a shuffle, for searches. May include superseded and deleted rows."""
        selected = set(partitions)
        return self._read(
            lambda value: not selected or value in selected, resolved=False
        ).select(self.spec.schema.names)

    def read_pending(self, partition: str) -> DataFrame | None:
        """Return a partition's uncompacted upserts, or ``None`` if there are none."""
        latest_snapshot = self._settled.newest()
        folder = self._pending_partitions(latest_snapshot).get(partition)
        return folder and self._read_upserts(latest_snapshot, [folder]).select(
            self.spec.schema.names
        )

    def lookup(self, keys: JoinSide) -> DataFrame:
        """Return the current rows for these keys, including hidden columns. Requires a ``probe`` column.

        The amount of data scanned depends on the keys' time slots, not on the length of the table's history.
        """
        candidates_df = self._written_near(keys.rows)
        return self._live(
            self.spec.winners(
                keys.joined_to(candidates_df, list(self.spec.key), "left_semi")
            )
        )

    def changes(
        self, rows: DataFrame, scratch: ScratchTables, key_filter: Column | None = None
    ) -> DataFrame:
        """Preview an upsert of ``rows``, returning each key with its ``before`` and ``after`` values.

        ``before`` is null for keys not in the table. The result is materialized in ``scratch``.
        ``key_filter`` is an optional predicate on key columns, applied before the lookup.
        """
        key_columns = list(self.spec.key)
        value_struct = struct(*self.spec.values)
        incoming_df = rows.select(self.spec.stored_columns(rows.columns))
        if key_filter is not None:
            incoming_df = scratch.table(incoming_df.filter(key_filter))
        if self.is_new():
            null_struct = when(lit(False), value_struct)
            deduplicated_df = self.spec.winners(incoming_df)
            return scratch.table(
                deduplicated_df.select(
                    *key_columns,
                    null_struct.alias("before"),
                    value_struct.alias("after"),
                )
            )
        probe_keys = JoinSide(
            incoming_df.select(self.spec.time, self.spec.probe).distinct(),
            keep=scratch.table,
        )
        candidates_df = self._written_near(probe_keys.rows).dropna(subset=key_columns)
        if key_filter is not None:
            candidates_df = candidates_df.filter(key_filter)
        if probe_keys.is_small:
            candidates_df = probe_keys.joined_to(
                candidates_df, probe_keys.rows.columns, "left_semi"
            )
        paired_df = self.spec.contests(candidates_df, incoming_df)
        if self.spec.precedence[0] == "version":
            paired_df = paired_df.withColumn(
                "before",
                when(
                    ~col("before.version").eqNullSafe(TOMBSTONE_VERSION), col("before")
                ),
            )
        after = struct(*self.spec.outcome(col("before"), col("offer")))
        return scratch.table(
            paired_df.select(*key_columns, "before", after.alias("after"))
        )

    def declare(self, name: str) -> None:
        """Register the table as the temp view ``name``, refreshed after every write in this session.

        The view includes the partition column; filtering on it avoids even listing other partitions.
        Any table previously registered under this name is unregistered.
        """
        owner_setting = f"spark.tenorline.sqlOwner.{name.lower()}"
        if previous_setting := self.spark.conf.get(owner_setting, None):
            self.spark.conf.unset(previous_setting)
        self.spark.conf.set(owner_setting, self._name_setting)
        self.spark.conf.set(self._name_setting, name)
        self._show_to_sql()

    def settled_folders(self) -> dict[str, str]:
        """Map each compacted partition to its directory, whose files are immutable."""
        return self._settled.partition_folders()

    def retired_folders(self) -> list[str]:
        """Return the directories that the table no longer references.

        The library never deletes directories from other runs. Delete them once all queries that
        started before the last compaction have finished.
        """
        active_folder = self._pending_folder(self._settled.newest())
        pending_root = f"{self.path}/pending"
        upsert_folders = [
            f"{pending_root}/{name}"
            for name in files.list_dir(self.spark, pending_root)
        ]
        return self._settled.retired_folders() + [
            folder for folder in upsert_folders if folder != active_folder
        ]

    def _read(
        self,
        partition_filter: Callable[[str], bool],
        resolved: bool = True,
        in_buckets: bool = False,
        unlisted: bool = False,
    ) -> DataFrame:
        """Read the partitions matching ``partition_filter``, including pending upserts.

        ``in_buckets`` merges by bucket even for small upserts; ``unlisted`` defers file listing to query time.
        """
        latest_snapshot = self._settled.newest()
        base_folders = (
            {}
            if latest_snapshot is None
            else self._settled.partition_folders(latest_snapshot)
        )
        buckets = (
            self.spec.bucketed
            and latest_snapshot is not None
            and self._settled.buckets(latest_snapshot)
        )
        pending = {
            v: folder
            for v, folder in self._pending_partitions(latest_snapshot).items()
            if partition_filter(v)
        }
        unaffected_folders = [
            folder
            for v, folder in base_folders.items()
            if partition_filter(v) and v not in pending
        ]
        is_affected = (
            col(self.spec.partition).cast("string").isin(list(pending)).eqNullSafe(True)
        )
        if unlisted and buckets:
            unaffected_df = self._settled.as_table(latest_snapshot).filter(~is_affected)
        else:
            unaffected_df = self._settled.read_partitions(unaffected_folders)
        if not pending:
            return unaffected_df

        upserts_df = self._read_upserts(latest_snapshot, pending.values())
        affected_folders = [
            base_folders[value] for value in pending if value in base_folders
        ]
        if not resolved:
            return union_all(
                [
                    unaffected_df,
                    self._settled.read_partitions(affected_folders),
                    upserts_df,
                ]
            )
        if not affected_folders:
            merged_df = self.spec.winners(upserts_df)
        elif not in_buckets and upserts_df.count() <= MAX_BROADCAST_KEYS:
            merged_df = self.spec.merged_by_broadcast(
                self._settled.read_partitions(affected_folders), upserts_df
            )
        elif buckets:
            merged_df = self.spec.merged_in_buckets(
                self._settled.as_table(latest_snapshot).filter(is_affected),
                upserts_df,
                buckets,
            )
        else:
            merged_df = self.spec.winners(
                upserts_df.unionByName(self._settled.read_partitions(affected_folders))
            )
        return (
            unaffected_df.unionByName(self._live(merged_df))
            if unaffected_folders
            else self._live(merged_df)
        )

    def _written_near(self, keys: DataFrame) -> DataFrame:
        """Return all row versions matching ``keys`` on the time and probe columns. May include false positives."""
        scans = probing.plan_scans(keys, self.spec.time, self.spec.probe)
        candidate_dfs = [
            self.read_written(scan.days).filter(scan.holds) for scan in scans
        ]
        return (
            union_all(candidate_dfs)
            if candidate_dfs
            else self._settled.read_partitions([]).select(self.spec.schema.names)
        )

    def _read_upserts(self, snapshot: int | None, folders: Iterable[str]) -> DataFrame:
        return read_folders(
            self.spark,
            self._pending_folder(snapshot),
            list(folders),
            self.spec.stored_schema,
        )

    def _live(self, deduplicated_df: DataFrame) -> DataFrame:
        supports_deletes = self.spec.precedence[0] == "version"
        return (
            deduplicated_df.filter(~col("version").eqNullSafe(TOMBSTONE_VERSION))
            if supports_deletes
            else deduplicated_df
        )

    def _settle(
        self,
        rows: DataFrame,
        partitions: Iterable[str] | None = None,
        regroup: bool = True,
        buckets: int | None = None,
    ) -> None:
        """Write the next snapshot. ``regroup`` first shuffles each partition or bucket into a few evenly sized files."""
        if self.spec.bucketed and buckets is None:
            is_full_snapshot = partitions is None or self._settled.newest() is None
            buckets = (
                default_buckets(self.spark)
                if is_full_snapshot
                else self._settled.buckets()
            )
        with session_settings(rows.sparkSession, TIMESTAMP_PUSHDOWN_SETTINGS):
            if buckets:
                if regroup:
                    num_tasks = max(buckets, shuffle_partitions(self.spark))
                    rows = rows.repartition(
                        num_tasks,
                        self.spec.partition,
                        bucket_id(self.spec.key, buckets),
                    )
                snapshot = self._settled.replace_in_buckets(
                    self._sorted(rows, buckets), buckets, partitions
                )
            else:
                # Unlike repartition, a rebalance splits skewed partitions.
                rows = rows.hint("rebalance", self.spec.partition) if regroup else rows
                snapshot = self._settled.replace(self._sorted(rows), partitions)
        self._own_folders.add(self._settled.folder(snapshot))
        self._show_to_sql()
        if self._keep_retired is not None:
            self._expire(self._keep_retired)

    def _expire(self, keep: int) -> None:
        def is_owned(folder: str) -> bool:
            return (
                folder in self._own_folders
                or folder.rpartition("/")[0] in self._own_folders
            )

        self._expiring.append(list(filter(is_owned, self.retired_folders())))
        while len(self._expiring) > keep:
            for folder in self._expiring.pop(0):
                files.remove_dir(self.spark, folder)
                self._own_folders.discard(folder)

    def _show_to_sql(self) -> None:
        """Atomically refresh the temp view, if registered, so queries never see a partial write."""
        if view_name := self.spark.conf.get(self._name_setting, None):
            columns = dict.fromkeys([*self.spec.columns, self.spec.partition])
            self._read(lambda value: True, unlisted=True).select(
                *columns
            ).createOrReplaceTempView(view_name)

    @cached_property
    def _name_setting(self) -> str:
        """Session config key for the view name, shared by every writer of this path."""
        path_hash = hashlib.sha256(
            files.qualify_path(self.spark, self.path).encode()
        ).hexdigest()[:32]
        return f"spark.tenorline.sqlName.{path_hash}"

    def _advance(self) -> None:
        marker_prefix = f"{self.path}/{_REVISION_PREFIX}"
        if revision := self.revision():
            files.rename(
                self.spark,
                f"{marker_prefix}{revision}",
                f"{marker_prefix}{revision + 1}",
            )
        else:
            files.make_dir(self.spark, f"{marker_prefix}1")

    def _pending_folder(self, snapshot: int | None) -> str:
        """Return the directory for upserts written after ``snapshot``. The next snapshot supersedes it."""
        return (
            f"{self.path}/pending/after-{'nothing' if snapshot is None else snapshot}"
        )

    def _pending_partitions(self, snapshot: int | None) -> dict[str, str]:
        return partition_folders(
            self.spark, self._pending_folder(snapshot), self.spec.partition
        )

    def _sorted(self, rows: DataFrame, buckets: int | None = None) -> DataFrame:
        bucket_columns = [bucket_id(self.spec.key, buckets)] if buckets else []
        slot_columns = [probing.time_slot(self.spec.time)] if self.spec.probe else []
        return rows.sortWithinPartitions(
            self.spec.partition, *bucket_columns, *slot_columns, *self.spec.file_order
        )
