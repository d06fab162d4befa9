"""An audit log of each consumer batch's changes to the sentence and tag tables."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tenorline import schemas
from tenorline.operators.frames import conform_to_schema, union_all
from tenorline.runtime import run_concurrently
from tenorline.sources.snapshots import Snapshots
from tenorline.sources.store import Store
from tenorline.sources.table_spec import TableSpec
from tenorline.streaming.store_view import Batch, StoreView

_COUNT_COLUMNS = ("line_count", "rejected", "inserted", "replaced", "row_count")
_AUDIT_TABLE = TableSpec(
    schemas.struct(
        batch_no=schemas.INT,
        table_name=schemas.STRING,
        **dict.fromkeys(_COUNT_COLUMNS, schemas.LONG),
    ),
    key=("batch_no", "table_name"),
    precedence=_COUNT_COLUMNS,
    partition="table_name",
    file_order=("batch_no",),
)


class BatchAuditLog(StoreView):
    """Records counts per batch and table: lines, rejects, ``inserted`` and ``replaced`` keys, and total rows.

    After a partial write, a batch's new keys are indistinguishable from existing ones. Audit rows are
    therefore staged before the merge and committed after it, and a replay commits the same staged rows.

    ``names`` maps the tables to their SQL names, which are used for a full count on the first batch of a
    run and after any write the audit log did not see. Otherwise the row count is derived from the inserts.
    """

    def __init__(
        self, store: Store, names: Mapping[str, str] | None = None, name: str = "ledger"
    ):
        self._spark = store.spark
        self._names = names or store.register_views()
        self._tables = {"sentences": store.sentences, "tags": store.tags}
        self._entries = store.table(name, _AUDIT_TABLE)
        self._drafts = Snapshots(
            store.spark, f"{self._entries.path}/drafts", _AUDIT_TABLE.schema, keep=1
        )
        self._sizes: dict[tuple[str, int], int] = {}

    @contextmanager
    def merging(self, batch: Batch) -> Iterator[None]:
        is_replay = self._drafts.has(batch.number)
        if not is_replay:
            pending_entries = run_concurrently(
                self._spark,
                lambda: self._draft(batch, "sentences", batch.sentence_changes),
                lambda: self._draft(batch, "tags", batch.tag_changes),
            )
            self._drafts.publish(
                conform_to_schema(union_all(pending_entries), _AUDIT_TABLE.schema),
                batch.number,
            )
        yield
        entries = self._drafts.read(batch.number)
        self._entries.upsert(entries)
        row_counts = (
            [] if is_replay else entries.select("table_name", "row_count").collect()
        )
        self._sizes = {
            (name, self._tables[name].revision()): row_count
            for name, row_count in row_counts
        }

    def read(self) -> DataFrame:
        return self._entries.read()

    def settle(self) -> None:
        self._entries.compact()

    def _draft(self, batch: Batch, name: str, changes: DataFrame) -> DataFrame:
        previous_count = self._sizes.get((name, self._tables[name].revision()))
        if previous_count is None:
            previous_count = self._spark.table(self._names[name]).count()
        inserted = count_if(col("before").isNull())
        return changes.agg(
            lit(batch.number).alias("batch_no"),
            lit(name).alias("table_name"),
            lit(batch.counts.posts + batch.counts.rejected).alias("line_count"),
            lit(batch.counts.rejected).alias("rejected"),
            inserted.alias("inserted"),
            count("before").alias("replaced"),
            (inserted + previous_count).alias("row_count"),
        )
