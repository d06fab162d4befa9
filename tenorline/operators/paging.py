"""Keyset pagination of search hits: stable under concurrent inserts, with no extra cost for later pages."""

import base64
import json
from dataclasses import astuple, dataclass
from datetime import UTC, datetime, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros

from tenorline.functions import search
from tenorline.functions.times import TimeRange
from tenorline.operators.panels import PAGE_SIZE, TIE_BREAKERS, result_order
from tenorline.operators.ranking import numbered, top_k
from tenorline.runtime import ScratchTables, materialize_with_metrics, save_table

# Pages up to this size merge each partition's top rows in a single task. Larger pages use a distributed sort.
MAX_MERGED_PAGE = 10_000

_EPOCH = datetime.fromtimestamp(0, UTC)


class TagTable(Protocol):
    def read(self, period: TimeRange | None = None) -> DataFrame: ...


@dataclass(frozen=True)
class Cursor:
    """A position in the sorted hits: a row number and its sort key, with the timestamp in microseconds."""

    row_no: int
    micros: int
    tag: str
    userid: str
    tweetid: str
    sentence_line: int

    @staticmethod
    def of_last() -> Column:
        """Return an aggregate expression for the cursor fields of the row with the highest ``row_no``."""
        return F.max(struct("row_no", unix_micros("datetime"), *TIE_BREAKERS))

    @classmethod
    def from_token(cls, token: str) -> "Cursor":
        try:
            return cls(*json.loads(base64.urlsafe_b64decode(token)))
        except (TypeError, ValueError) as error:
            raise ValueError(f"{token!r} is no cursor") from error

    def token(self) -> str:
        """Serialize the cursor to a URL-safe token that a client can send with its next request."""
        return base64.urlsafe_b64encode(json.dumps(astuple(self)).encode()).decode()

    @property
    def time(self) -> datetime:
        return _EPOCH + timedelta(microseconds=self.micros)

    def is_passed(self, descending: bool = True) -> Column:
        """Return a predicate for hits that sort strictly after this cursor; ``descending`` means newest first."""
        time = col("datetime")
        cursor_time = lit(self.time)
        cursor_tie_breakers = struct(
            *[lit(getattr(self, name)).alias(name) for name in TIE_BREAKERS]
        )
        is_past_cursor_time = time < cursor_time if descending else time > cursor_time
        return is_past_cursor_time | (
            (time == cursor_time) & (struct(*TIE_BREAKERS) > cursor_tie_breakers)
        )


@dataclass(frozen=True)
class Page:
    """A snapshot of a page's ``rows``, including ``row_no``, and the next cursor (None if the page is empty)."""

    rows: DataFrame
    next_cursor: Cursor | None


def fetch_page(
    tags: TagTable,
    search_text: str,
    period: TimeRange,
    size: int = PAGE_SIZE,
    cursor: Cursor | None = None,
) -> Page:
    """Fetch the next ``size`` hits after ``cursor``, newest first, from the current state of the table.

    The cursor's timestamp is used for partition pruning, so earlier pages are not rescanned. Rows
    inserted between fetches do not shift the pages, and are returned if they sort after the cursor.
    """
    if size < 1:
        raise ValueError("A page needs room for at least one row")
    remaining_period = (
        TimeRange(period.start, min(period.end, cursor.time)) if cursor else period
    )
    hits = tags.read(remaining_period).filter(
        search.build_search_predicate(search_text)
    )
    hits = hits.filter(cursor.is_passed()) if cursor else hits
    with ScratchTables(hits.sparkSession, "page") as scratch:
        if size <= MAX_MERGED_PAGE:
            top_hits = top_k(hits, result_order(), size, "row_no")
        else:
            top_hits = numbered(hits, result_order(), "row_no", scratch.table).filter(
                col("row_no") <= size
            )
        page_rows = top_hits.withColumn(
            "row_no", col("row_no").cast("long") + (cursor.row_no if cursor else 0)
        )
        page_rows, metrics = materialize_with_metrics(
            save_table, page_rows, last=Cursor.of_last()
        )
    return Page(page_rows, Cursor(*metrics["last"]) if metrics["last"] else None)
