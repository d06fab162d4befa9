"""Views that the line consumer maintains incrementally from each batch's changes to its store."""

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col

from tenorline.operators.lines import get_valid_posts
from tenorline.operators.rows import sentence_rows, tag_rows
from tenorline.runtime import ScratchTables
from tenorline.sources.store import Store


def extract_incoming_tags(posts: DataFrame) -> DataFrame:
    """Return the tag rows of scored posts, with ``first_seen`` set from ``received_at`` if that column exists."""
    if "received_at" not in posts.columns:
        return tag_rows(sentence_rows(posts))
    return tag_rows(
        sentence_rows(posts, col("received_at").alias("first_seen")), "first_seen"
    )


@dataclass
class Batch:
    """A non-empty batch of parsed lines to merge into a store. ``scratch`` is valid until the merge completes.

    Change sets come from ``KeyedTable.changes``. They are computed once and shared by all views, and
    the first access must happen before the merge.
    """

    store: Store
    number: int
    lines: DataFrame
    counts: Row
    scratch: ScratchTables

    @property
    def posts(self) -> DataFrame:
        return get_valid_posts(self.lines)

    @cached_property
    def sentence_changes(self) -> DataFrame:
        return self.store.sentences.changes(sentence_rows(self.posts), self.scratch)

    @cached_property
    def tag_changes(self) -> DataFrame:
        return self.store.tags.changes(extract_incoming_tags(self.posts), self.scratch)

    def tag_changes_among(self, key_predicate: Column) -> DataFrame:
        """Return the ``tag_changes`` matching a predicate on key columns, without looking up other keys."""
        if "tag_changes" in vars(self):
            return self.tag_changes.filter(key_predicate)
        return self.store.tags.changes(
            extract_incoming_tags(self.posts), self.scratch, key_predicate
        )


class StoreView(ABC):
    """A materialized view updated from a store's batches. It needs no separate stream or copy of past keys."""

    @abstractmethod
    def merging(self, batch: Batch) -> AbstractContextManager[None]:
        """Return a context manager that wraps the consumer's write of the batch to the store.

        After an interruption the batch is replayed with the same number, and the store may already
        contain none, some or all of it.
        """

    @abstractmethod
    def read(self) -> DataFrame: ...

    def settle(self) -> None:
        """Optimize the view for reads. Call only when no batch is running."""
