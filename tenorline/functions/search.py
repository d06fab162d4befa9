"""Search predicates for tag rows. Matching is case-sensitive and applies to the whole value."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, like, lit, regexp_replace, replace

SEARCH_FIELDS = ("tag", "location", "userid")
MATCH_ALL = "*:*"


def term(field: str, value: str) -> Column:
    return col(field) == lit(value)


def match_any_term(field: str, values: Iterable[str]) -> Column:
    return col(field).isin(sorted(set(values)))


def exists(field: str | None = None) -> Column:
    """Match non-null values, including empty strings and zero. Match all rows if no field is given."""
    return lit(True) if field is None else col(field).isNotNull()


def match_wildcard(field: str, pattern: str) -> Column:
    """Match a pattern in which ``*`` is any sequence of characters and everything else is literal.

    Prefix, suffix and substring patterns use predicates that can be pushed down to Parquet.
    """
    column = col(field)
    match pattern.split("*"):
        case [literal]:
            return term(field, literal)
        case ["", ""]:
            return exists(field)
        case [prefix, ""]:
            return column.startswith(prefix)
        case ["", suffix]:
            return column.endswith(suffix)
        case ["", substring, ""]:
            return column.contains(substring)
    return like(column, to_like_pattern(lit(pattern)))


def to_like_pattern(pattern: Column) -> Column:
    """Convert a wildcard pattern to a SQL ``LIKE`` pattern."""
    return replace(regexp_replace(pattern, r"([\\%_])", r"\\$1"), lit("*"), lit("%"))


def any_of(predicates: Iterable[Column]) -> Column:
    predicates = list(predicates)
    return reduce(operator.or_, predicates) if predicates else lit(False)


def parse_clauses(search_text: str | None) -> set[tuple[str, str]]:
    """Parse ``field:pattern OR field:pattern ...`` into a set of ``(field, pattern)`` pairs.

    Clauses on fields other than tag, location or userid match nothing and are dropped.
    """
    # Every row has a tag, so the match-all query is equivalent to ``tag:*``.
    clauses = [
        "tag:*" if c == MATCH_ALL else c for c in (search_text or "").split(" OR ")
    ]
    parts = (clause.partition(":") for clause in clauses)
    return {
        (field, pattern)
        for field, colon, pattern in parts
        if colon and field in SEARCH_FIELDS
    }


def build_search_predicate(search_text: str | None) -> Column:
    """Build a filter predicate from a dashboard search string."""
    clauses = sorted(parse_clauses(search_text))
    predicates = [
        match_wildcard(field, pattern) for field, pattern in clauses if "*" in pattern
    ]
    for field in SEARCH_FIELDS:
        if terms := [
            pattern for name, pattern in clauses if name == field and "*" not in pattern
        ]:
            predicates.append(match_any_term(field, terms))
    return any_of(predicates)


def filters_only_on(search_text: str | None, fields: Iterable[str]) -> bool:
    """Check whether a search references only ``fields`` and has no match-all patterns."""
    fields = set(fields)
    return all(
        field in fields and set(pattern) != {"*"}
        for field, pattern in parse_clauses(search_text)
    )
