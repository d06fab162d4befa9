"""Expected results of the ``dashboard`` jobs, as DuckDB SQL queries."""

from tenorline.plans.shared_sql import (
    IN_RANGE,
    LINE_CTES,
    MERGED_TAGS,
    RANGE_END,
    RANGE_START,
    STORED_TAGS,
    WATCHED_TAGS_FILTER,
    normalize_text_sql,
    top_k_sql,
)

_TAGS = f"tags AS ({STORED_TAGS})"
_PERIOD = f"period AS (SELECT {RANGE_START} AS range_start, {RANGE_END} AS range_end)"
_HITS = f"{_TAGS}, {_PERIOD}, hits AS (FROM tags WHERE {IN_RANGE})"

# Panel queries; these depend on the ``hits`` and ``period`` CTEs.
_KEY = "tag, userid, tweetid, sentence_line"
_LOCATION_COUNTS = "SELECT location, count(*) AS hits FROM hits WHERE location IS NOT NULL GROUP BY location"
_TAG_MEANS = "SELECT tag, count(*) AS hits, avg(sentiment::DOUBLE) AS mean_sentiment FROM hits GROUP BY tag"
_TOP_LOCATIONS = top_k_sql(_LOCATION_COUNTS, "hits DESC, location", 10)
_TOP_TAGS = top_k_sql(_TAG_MEANS, "hits DESC, tag", 20)
_FETCHED_ROWS = top_k_sql("FROM hits", f"datetime DESC, {_KEY}", 125, rank="row_no")
_SERIES_POINTS = top_k_sql("FROM hits", f"datetime, {_KEY}", 100_000, rank="point_no")


def _histogram_sql(bucket_width: str) -> str:
    return f"""
    SELECT bucket_start, count(datetime) AS hits
    FROM (SELECT unnest(range(range_start, range_end, INTERVAL {bucket_width})) AS bucket_start FROM period)
    LEFT JOIN hits ON datetime >= bucket_start AND datetime < bucket_start + INTERVAL {bucket_width}
    GROUP BY bucket_start"""


def panels_sql(bucket_width: str = "10 MINUTE") -> str:
    return f"""
    SELECT 'total_hits' AS panel, 1 AS rank_no, NULL::VARCHAR AS label, NULL::TIMESTAMP AS datetime,
           (SELECT count(*) FROM hits) AS hits, NULL::DOUBLE AS sentiment FROM period
    UNION ALL SELECT 'time_histogram', row_number() OVER (ORDER BY bucket_start)::INT, NULL, bucket_start, hits, NULL
        FROM ({_histogram_sql(bucket_width)})
    UNION ALL SELECT 'location_facet', rank_no, location, NULL, hits, NULL FROM ({_TOP_LOCATIONS})
    UNION ALL SELECT 'value_series', point_no, NULL, datetime, NULL, sentiment FROM ({_SERIES_POINTS})
    UNION ALL SELECT 'mean_sentiment_by_tag', rank_no, tag, NULL, hits, mean_sentiment FROM ({_TOP_TAGS})
    UNION ALL SELECT 'tag_cloud', rank_no, tag, NULL, hits, NULL FROM ({_TOP_TAGS})
    UNION ALL SELECT 'result_pages', row_no, tag, datetime, NULL, sentiment FROM ({_FETCHED_ROWS})"""


WATCHED_PANELS = f"WITH {_TAGS}, {_PERIOD}, hits AS (FROM tags WHERE {IN_RANGE} AND {WATCHED_TAGS_FILTER}) {panels_sql()}"

TOTAL_HITS = f"WITH {_HITS} SELECT *, (SELECT count(*) FROM hits) AS hits FROM period"

TIME_HISTOGRAM = f"WITH {_HITS} {_histogram_sql('10 MINUTE')}"

LOCATION_FACET = f"WITH {_HITS} {_TOP_LOCATIONS}"

LOCATION_BUCKETS = f"""WITH {_HITS},
counts AS (FROM ({_LOCATION_COUNTS}) WHERE location NOT IN ('none', '')),
listed AS ({top_k_sql("FROM counts", "hits DESC, location", 10)})
SELECT rank_no, 'value' AS bucket, location, hits FROM listed
UNION ALL SELECT 11, 'missing', NULL, count(*) FROM hits WHERE location IS NULL
UNION ALL SELECT 12, 'other', NULL, coalesce(sum(hits), 0)::BIGINT FROM counts ANTI JOIN listed USING (location)"""

VALUE_SERIES = (
    f"WITH {_HITS} SELECT point_no, datetime, sentiment FROM ({_SERIES_POINTS})"
)

TAG_MEANS = f"WITH {_HITS} SELECT *, floor(100 * mean_sentiment + 0.5) / 100 AS shown_mean FROM ({_TOP_TAGS})"

_SCORED_MEANS = f"FROM ({_TAG_MEANS}) WHERE mean_sentiment IS NOT NULL"
TOP_AND_BOTTOM_TAGS = f"""WITH {_HITS}
SELECT 'highest' AS direction, * FROM ({top_k_sql(_SCORED_MEANS, "mean_sentiment DESC, hits DESC, tag", 20)})
UNION ALL SELECT 'lowest', * FROM ({top_k_sql(_SCORED_MEANS, "mean_sentiment, hits DESC, tag", 20)})"""

TAG_CLOUD = f"WITH {_HITS} SELECT rank_no, tag, hits FROM ({_TOP_TAGS})"

RESULT_PAGES = f"""WITH {_HITS}
SELECT row_no, (row_no - 1) // 25 AS page_no, datetime, location, sentiment, tag, userid FROM ({_FETCHED_ROWS})"""

_BY_SENTIMENT = top_k_sql(
    "FROM hits", f"sentiment DESC NULLS LAST, datetime, {_KEY}", 50, rank="row_no"
)
SECOND_PAGE_BY_SENTIMENT = f"""WITH {_HITS}
SELECT row_no, 1 AS page_no, * EXCLUDE (row_no) FROM ({_BY_SENTIMENT}) WHERE row_no > 25"""

_SCROLLED = "tag = 'orbrin' AND datetime BETWEEN TIMESTAMP '2024-03-13 14:00:00' AND TIMESTAMP '2024-03-14 15:00:00'"
_NEWEST_FIRST = f"row_number() OVER (ORDER BY datetime DESC, {_KEY})"
SCROLLED_HITS = f"""WITH {LINE_CTES},
at_start AS (SELECT {_NEWEST_FIRST} AS place, * FROM ({STORED_TAGS}) WHERE {_SCROLLED}),
merged AS (SELECT {_NEWEST_FIRST} AS place, * FROM ({MERGED_TAGS}) WHERE {_SCROLLED}),
page AS (SELECT greatest((count(*) + 4) // 5, 25) AS size FROM at_start),
first_page AS (SELECT at_start.* FROM at_start, page WHERE place <= size),
fetched AS (
    FROM first_page UNION ALL
    FROM merged WHERE place > (SELECT max(place) FROM merged SEMI JOIN first_page USING (datetime, {_KEY})))
SELECT row_no, ((row_no - 1) // size)::INT AS page_no, * EXCLUDE (row_no, place, size)
FROM (SELECT {_NEWEST_FIRST} AS row_no, * FROM fetched), page"""

EXPORTED_FACETS = f"""WITH {_HITS}
SELECT 'location' AS facet, rank_no, location AS label, hits, NULL::DOUBLE AS mean_sentiment
FROM ({top_k_sql(_LOCATION_COUNTS, "hits DESC, location", 10_000)})
UNION ALL SELECT 'tag', * FROM ({top_k_sql(_TAG_MEANS, "hits DESC, tag", 10_000)})"""

_FIELD_COUNTS = """
    SELECT scope, field, label, count(*) AS hits
    FROM scoped UNPIVOT (label FOR field IN (tag, location, userid)) GROUP BY ALL"""
TOP_FIELD_VALUES = f"""WITH {_HITS},
scoped AS (SELECT 'all' AS scope, tag, location, userid FROM hits
           UNION ALL SELECT 'fetched', tag, location, userid FROM ({_FETCHED_ROWS}))
SELECT scope, field, rank_no, label, hits FROM ({top_k_sql(_FIELD_COUNTS, "hits DESC, label", 20, "scope, field")})"""

ROWS_AT_LOCATION = f"WITH {_TAGS} FROM tags WHERE location = 'port anvel'"

WATCHED_HITS = f"WITH {_HITS} FROM hits WHERE {WATCHED_TAGS_FILTER}"


def _wildcard_match_sql(value: str, pattern: str) -> str:
    return rf"regexp_full_match({value}, '(?s)' || replace(regexp_escape({pattern}), '\*', '.*'))"


WILDCARD_MATCHES = f"""WITH {_TAGS}
FROM (SELECT unnest(['*zelvara*', '*%', 'a_b*']) AS pattern) JOIN tags ON {_wildcard_match_sql("tag", "pattern")}"""

FIELD_COMPLETENESS = " UNION ALL ".join(
    f"SELECT '{name}' AS search_text, count({field}) AS hits, count(*) - count({field}) AS misses FROM stored_tags"
    for name, field in {
        "*:*": "1",
        "tag:*": "tag",
        "location:*": "location",
        "sentiment:*": "sentiment",
    }.items()
)

_SPANS = """
spans AS (
    SELECT span, {'m': 'minute', 'h': 'hour', 'd': 'day', 'y': 'year'} AS units, json(units) ->> span[-1] AS unit,
           date_trunc(unit, TIMESTAMP '2024-03-14 12:29:08')::TIMESTAMP AS anchor,
           anchor - (span[:-2] || ' ' || unit)::INTERVAL AS range_start, anchor + ('1 ' || unit)::INTERVAL AS range_end
    FROM (SELECT unnest(['5m', '15m', '1h', '6h', '12h', '24h', '7d', '30d', '90d', '1y', '5y']) AS span))"""

HITS_PER_SPAN = f"""WITH {_TAGS}, {_SPANS}
SELECT span, range_start, range_end, count(datetime) AS hits
FROM spans LEFT JOIN tags ON datetime BETWEEN range_start AND range_end GROUP BY ALL"""

HISTOGRAM_PER_SPAN = f"""WITH {_TAGS}, {_SPANS},
gaps(gap, step, seconds) AS (VALUES
    ('1s', '1 second', 1), ('1m', '1 minute', 60), ('5m', '5 minutes', 300), ('10m', '10 minutes', 600),
    ('30m', '30 minutes', 1800), ('1h', '1 hour', 3600), ('3h', '3 hours', 10800), ('12h', '12 hours', 43200),
    ('1d', '1 day', 86400), ('1w', '7 days', 604800), ('1M', '1 month', 2592000), ('1y', '1 year', 31536000)),
chosen AS (
    FROM spans, gaps QUALIFY row_number() OVER (
        PARTITION BY span ORDER BY abs(seconds - (epoch(range_end) - epoch(range_start)) / 100), seconds) = 1),
buckets AS (
    SELECT span, gap, bucket_start, least(bucket_start + step::INTERVAL, range_end) AS bucket_end
    FROM (SELECT *, unnest(range(range_start, range_end, step::INTERVAL)) AS bucket_start FROM chosen))
SELECT span, gap, bucket_start, count(datetime) AS hits
FROM buckets LEFT JOIN tags ON datetime >= bucket_start AND datetime < bucket_end GROUP BY ALL"""

SAVED_SEARCH_RESULTS = f"""WITH {_TAGS},
clauses AS (
    SELECT *, split_part(clause, ':', 1) AS field, clause[length(field) + 2:] AS pattern
    FROM (SELECT search_id, span_hours, unnest(string_split(search_text, ' OR ')) AS clause FROM saved_searches)
    WHERE contains(clause, ':')),
field_values AS (SELECT DISTINCT field, value FROM tags UNPIVOT (value FOR field IN (tag, location, userid))),
matching AS (FROM clauses JOIN field_values USING (field) WHERE {_wildcard_match_sql("value", "pattern")}),
matched AS (
    SELECT search_id, span_hours, tags.* FROM clauses, tags WHERE clause = '*:*'
    UNION SELECT search_id, span_hours, tags.* FROM matching JOIN tags ON field = 'tag' AND value = tag
    UNION SELECT search_id, span_hours, tags.* FROM matching JOIN tags ON field = 'location' AND value = location
    UNION SELECT search_id, span_hours, tags.* FROM matching JOIN tags ON field = 'userid' AND value = userid),
hits AS (
    FROM matched WHERE datetime BETWEEN TIMESTAMP '2024-03-14 12:00:00' - to_hours(coalesce(span_hours, 24))
                                    AND {RANGE_END})
SELECT search_id, count(tag) AS hits, count(DISTINCT tweetid) AS posts, avg(sentiment::DOUBLE) AS mean_sentiment
FROM saved_searches LEFT JOIN hits USING (search_id) GROUP BY search_id"""

HITS_PER_PLACE_NAME = rf"""
WITH patterns AS (
    SELECT DISTINCT '*' || name || '*' AS pattern
    FROM (SELECT trim({normalize_text_sql("place_name")}, ' ') AS name FROM place_names) WHERE name <> ''),
matches AS (
    FROM patterns JOIN (SELECT DISTINCT location FROM stored_tags)
    ON location LIKE replace(regexp_replace(pattern, '([\\%_])', '\\\1', 'g'), '*', '%') ESCAPE '\')
SELECT pattern, count(DISTINCT location) AS terms, count(location) AS hits, avg(sentiment::DOUBLE) AS mean_sentiment
FROM patterns LEFT JOIN (FROM matches JOIN stored_tags USING (location)) USING (pattern) GROUP BY pattern"""
