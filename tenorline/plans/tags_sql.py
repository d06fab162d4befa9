"""DuckDB reference queries for the exact (non-approximate) jobs in ``tags``."""

from tenorline.plans.shared_sql import (
    COUNTRIES_CTE,
    NORMALIZED_LOCATION,
    RANGE_END,
    STORED_TAGS,
    WATCHED_TAGS_FILTER,
    top_k_sql,
)

_TAGS_CTE = f"WITH tags AS (SELECT * REPLACE (sentiment::DOUBLE AS sentiment) FROM ({STORED_TAGS}))"

HOURLY_SHARES = f"""{_TAGS_CTE}
SELECT tag, date_trunc('hour', datetime) AS hour_start, count(*) AS hits,
       hits / sum(hits) OVER (PARTITION BY hour_start) AS share, avg(sentiment) AS mean_sentiment
FROM tags WHERE {WATCHED_TAGS_FILTER} GROUP BY tag, hour_start"""

DAILY_ROLLUP = f"""{_TAGS_CTE}
SELECT tag, datetime::DATE AS tag_date, count(*) AS hits, count(DISTINCT tweetid) AS posts,
       count(DISTINCT userid) AS users, count(*) FILTER (sentiment > 0) AS positive_hits,
       count(*) FILTER (sentiment < 0) AS negative_hits, avg(sentiment) AS mean_sentiment
FROM tags GROUP BY ALL"""

COUNTRY_SENTIMENT = f"""{_TAGS_CTE}, {COUNTRIES_CTE}
SELECT tag, coalesce(country, '(unknown)') AS country, count(*) AS hits, count(DISTINCT userid) AS users,
       avg(sentiment) AS mean_sentiment
FROM tags LEFT JOIN countries ON place = {NORMALIZED_LOCATION} WHERE {WATCHED_TAGS_FILTER} GROUP BY ALL"""

_GROWTH = f"""
    SELECT tag, count(DISTINCT userid) FILTER (datetime >= {RANGE_END} - INTERVAL 24 HOUR) AS users_now,
           count(DISTINCT userid) FILTER (datetime < {RANGE_END} - INTERVAL 24 HOUR) AS users_before,
           (users_now + 1) / (users_before + 1) AS growth
    FROM tags WHERE datetime >= {RANGE_END} - INTERVAL 48 HOUR AND datetime < {RANGE_END}
    GROUP BY tag HAVING users_now > users_before"""
TRENDING_TAGS = _TAGS_CTE + top_k_sql(_GROWTH, "growth DESC, users_now DESC, tag", 20)

TAG_OPINION = f"""{_TAGS_CTE}
SELECT tag, count(*) AS users, count(*) FILTER (stance > 0) AS users_for, count(*) FILTER (stance < 0) AS users_against,
       if(abs(avg(stance)) <= 1e-6, 0, avg(stance)) AS mean_stance,
       2 * least(users_for, users_against) / users AS division
FROM (SELECT tag, userid, if(abs(avg(sentiment)) <= 1e-6, 0, avg(sentiment)) AS stance
      FROM tags WHERE sentiment IS NOT NULL GROUP BY tag, userid)
GROUP BY tag HAVING users >= 3"""

SHIFT_ALERTS = f"""{_TAGS_CTE},
hours AS (
    SELECT tag, date_trunc('hour', datetime) AS hour_start, count(*) AS hits, avg(sentiment) AS mean_sentiment
    FROM tags WHERE sentiment IS NOT NULL GROUP BY ALL HAVING hits >= 3),
compared AS (
    SELECT hours.*, count(sentiment) AS base_hits, avg(sentiment) AS base_mean
    FROM hours LEFT JOIN tags
        ON tags.tag = hours.tag AND datetime >= hour_start - INTERVAL 24 HOUR AND datetime < hour_start
    GROUP BY ALL)
SELECT *, CASE WHEN base_hits >= 3 AND mean_sentiment - base_mean > 0.3 + 1e-9 THEN 'up'
               WHEN base_hits >= 3 AND base_mean - mean_sentiment > 0.3 + 1e-9 THEN 'down' ELSE 'none' END AS alert
FROM compared"""

_PAIRS = """
    SELECT a.tag, b.tag AS related_tag, count(*) AS shared,
           shared::DOUBLE * (SELECT count(DISTINCT (tweetid, sentence_line)) FROM members) / (a.own * b.own) AS lift
    FROM members a JOIN members b ON a.tweetid = b.tweetid AND a.sentence_line = b.sentence_line AND a.tag <> b.tag
    GROUP BY a.tag, b.tag, a.own, b.own HAVING shared >= 2"""
RELATED_TAGS = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS own
    FROM (SELECT DISTINCT tweetid, sentence_line, tag FROM stored_tags))
SELECT tag, rank_no, related_tag, shared, lift FROM ({top_k_sql(_PAIRS, "shared DESC, related_tag", 5, "tag")})"""
