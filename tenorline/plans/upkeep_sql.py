"""DuckDB reference queries for the jobs in ``upkeep``."""

from tenorline.plans.shared_sql import (
    TAG_COLUMNS_SQL,
    TABLE_CTES,
    scored,
    explode_tags_sql,
)

_EXPECTED_TAGS = f"SELECT DISTINCT {TAG_COLUMNS_SQL} FROM ({explode_tags_sql('SELECT *, sentiment AS score FROM sentences')})"

DERIVED_TAGS = f"WITH {TABLE_CTES} {_EXPECTED_TAGS}"

TAG_REPAIRS = f"""WITH {TABLE_CTES}, expected AS ({_EXPECTED_TAGS})
SELECT CASE WHEN tags.tag IS NULL THEN 'insert' WHEN expected.tag IS NULL THEN 'delete' ELSE 'update' END AS action,
       tag, tweetid, sentence_line, datetime, userid, expected.location, expected.sentiment
FROM expected FULL JOIN tags USING (tag, datetime, userid, tweetid, sentence_line)
WHERE action <> 'update' OR expected.location IS DISTINCT FROM tags.location
   OR expected.sentiment IS DISTINCT FROM tags.sentiment"""

REDELIVERED_POSTS = f"""WITH {TABLE_CTES},
kept AS (
    SELECT tweet_id, count(*) OVER (PARTITION BY tweet_id) AS copies, datetime AS kept_datetime, user_id AS kept_user_id
    FROM (SELECT DISTINCT tweet_id, datetime, user_id FROM sentences)
    QUALIFY copies > 1 AND row_number() OVER (PARTITION BY tweet_id ORDER BY datetime DESC, user_id DESC) = 1)
SELECT *,
    (SELECT count(*) FROM sentences WHERE sentences.tweet_id = kept.tweet_id
        AND (datetime <> kept_datetime OR user_id <> kept_user_id)) AS sentences_removed,
    (SELECT count(*) FROM tags WHERE tweetid = kept.tweet_id
        AND (datetime <> kept_datetime OR userid <> kept_user_id)) AS tags_removed
FROM kept"""

_SENTIMENT_CLASS = """
    CASE WHEN {0} > 0 THEN 'positive' WHEN {0} < 0 THEN 'negative' WHEN {0} = 0 THEN 'neutral' ELSE 'unscored' END"""
SENTIMENT_TRANSITIONS = f"""WITH {TABLE_CTES},
rescored AS (
    SELECT *, {_SENTIMENT_CLASS.format("sentiment")} AS old_class, {_SENTIMENT_CLASS.format("score")} AS new_class
    FROM ({scored("FROM sentences")}))
SELECT old_class, new_class, sentences, coalesce(tag_rows, 0) AS tag_rows
FROM (SELECT old_class, new_class, count(*) AS sentences FROM rescored GROUP BY ALL)
LEFT JOIN (SELECT old_class, new_class, count(*) AS tag_rows
           FROM (SELECT DISTINCT * {explode_tags_sql("FROM rescored")}) GROUP BY ALL)
USING (old_class, new_class)"""
