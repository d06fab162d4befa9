"""The sentence, tag and quarantine tables of a store namespace."""

import re

from pyspark.sql import DataFrame, SparkSession

from tenorline import schemas
from tenorline.runtime import run_concurrently
from tenorline.sources import files
from tenorline.sources.keyed import KeyedTable
from tenorline.sources.table_spec import TableSpec

DEFAULT_NAMESPACE = "main"

# ``version`` orders the writes to a key, using the line number or the raw post's arrival time.
# Bulk-loaded rows have a null version, so any upsert takes precedence over them.
SENTENCE_TABLE = TableSpec(
    schemas.extend(schemas.SENTENCES, version=schemas.LONG),
    key=schemas.SENTENCE_KEY,
    precedence=(
        "version",
        "sentence",
        "location",
        "reply_to",
        "mentions",
        "retweet",
        "sentiment",
    ),
    partition="day",
    time="datetime",
    file_order=("user_id",),
    bucketed=True,
    probe="tweet_id",
)
# ``first_seen`` is the key's earliest arrival time, regardless of which row deduplication retains.
TAG_TABLE = TableSpec(
    schemas.extend(schemas.TAGS, version=schemas.LONG, first_seen=schemas.TIMESTAMP),
    key=schemas.TAG_KEY,
    precedence=("version", "location", "sentiment"),
    partition="day",
    time="datetime",
    file_order=("tag",),
    hidden=("version", "first_seen"),
    earliest=("first_seen",),
    bucketed=True,
    probe="tweetid",
)
QUARANTINE_TABLE = TableSpec(
    schemas.extend(schemas.SCORED_LINES, reason=schemas.STRING),
    key=("line_no", "received_at"),
    precedence=("reason", "value"),
    partition="day",
    time="received_at",
)


def validate_name(name: str) -> str:
    """Return ``name`` if it is valid as a directory name and in a SQL identifier; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must be a letter followed by letters, digits or underscores"
        )
    return name


class Store:
    """The tables of one namespace. Namespaces share a root directory but are otherwise isolated.

    With ``keep_retired``, each table deletes its own superseded directories; see ``KeyedTable``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = DEFAULT_NAMESPACE,
        keep_retired: int | None = None,
    ):
        self.spark = spark
        self._keep_retired = keep_retired
        self.namespace = validate_name(namespace)
        self.path = f"{str(root).rstrip('/')}/{namespace}"
        self.sentences = self.table("sentences", SENTENCE_TABLE)
        self.tags = self.table("tags", TAG_TABLE)
        self.quarantine = self.table("quarantine", QUARANTINE_TABLE)

    def table(self, name: str, spec: TableSpec) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{name}", spec, self._keep_retired)

    def progress_folder(self, job_name: str) -> str:
        """Return the checkpoint directory for a streaming job in this namespace."""
        return f"{self.path}/progress/{job_name}"

    def create(self) -> "Store":
        for table in (self.sentences, self.tags, self.quarantine):
            table.create()
        return self

    def load(self, sentences_df: DataFrame, tags_df: DataFrame) -> "Store":
        """Overwrite the sentence and tag tables. Both inputs must be unique by key."""
        run_concurrently(
            self.spark,
            lambda: self.sentences.replace(sentences_df),
            lambda: self.tags.replace(tags_df),
        )
        return self

    def load_once(self, sentences_df: DataFrame | None, tags_df: DataFrame) -> "Store":
        """Bootstrap the store from existing tables, unless an initial load has already completed."""
        marker_path = f"{self.path}/loaded"
        if not files.exists(self.spark, marker_path):
            if sentences_df is None:
                self.tags.replace(tags_df)
            else:
                self.load(sentences_df, tags_df)
            files.make_dir(self.spark, marker_path)
        return self

    def compact(self, min_growth: float = 0.0) -> None:
        tables = (self.sentences, self.tags, self.quarantine)
        run_concurrently(
            self.spark,
            *[lambda table=table: table.compact(min_growth) for table in tables],
        )

    def rebucket(self, buckets: int | None = None) -> None:
        """Rebucket the sentence and tag tables into ``buckets`` buckets per day, by default sized for each table."""
        run_concurrently(
            self.spark,
            lambda: self.sentences.rebucket(buckets),
            lambda: self.tags.rebucket(buckets),
        )

    def register_views(self) -> dict[str, str]:
        """Register the temp views ``<namespace>_sentences`` and ``<namespace>_tags``, each with a UTC ``day`` column.

        The views refresh after every write in this session. Call again to pick up writes from other sessions.
        """
        views = {}
        for name, table in (("sentences", self.sentences), ("tags", self.tags)):
            views[name] = f"{self.namespace}_{name}"
            table.declare(views[name])
        return views
