"""DuckDB reference queries for the jobs in ``people``."""

from tenorline.plans.defaults import AUTHOR, PUBLIC_FIGURE, TAG
from tenorline.plans.shared_sql import TABLE_CTES, USER_CTES, top_k_sql

_WITH_CLAUSE = f"WITH RECURSIVE {TABLE_CTES}, {USER_CTES}"

MOST_ACTIVE_USERS = f"{_WITH_CLAUSE} {top_k_sql('SELECT userid, posts FROM post_counts', 'posts DESC, userid', 10)}"

USER_DEGREES = f"{_WITH_CLAUSE} FROM post_counts"

MENTIONS = (
    f"{_WITH_CLAUSE} SELECT DISTINCT tweet_id, userid FROM roles WHERE role = 'mention'"
)

TIMELINES = f"""{_WITH_CLAUSE}
SELECT user_id, row_no, tweet_id, datetime, sentence_line, sentence, sentiment
FROM ({top_k_sql("FROM sentences", "tweet_id DESC, datetime DESC, sentence_line", 25, "user_id", "row_no")})"""

INTERACTIONS = f"""{_WITH_CLAUSE}
SELECT src, dst, count(DISTINCT tweet_id) FILTER (by_mention) AS mention_posts,
       count(DISTINCT tweet_id) FILTER (by_reply) AS reply_posts, avg(sentiment::DOUBLE) AS mean_sentiment,
       EXISTS (FROM links back WHERE back.src = addressed.dst AND back.dst = addressed.src) AS mutual
FROM addressed GROUP BY src, dst"""

SENTIMENT_TOWARD_USERS = f"""{_WITH_CLAUSE}
SELECT dst AS userid, count(DISTINCT src) AS authors, count(DISTINCT tweet_id) AS posts,
       count(*) FILTER (sentiment > 0) AS positive_rows, count(*) FILTER (sentiment < 0) AS negative_rows,
       avg(sentiment::DOUBLE) AS mean_sentiment
FROM addressed GROUP BY dst"""

POST_SENTIMENT_CLASSES = f"""{_WITH_CLAUSE}
SELECT tweet_id, user_id, datetime, count(*) AS sentences, avg(sentiment::DOUBLE) AS mean_sentiment,
       CASE WHEN count(sentiment) = 0 THEN 'unscored'
            WHEN bool_or(sentiment > 0) AND bool_or(sentiment < 0) THEN 'mixed'
            WHEN bool_or(sentiment > 0) THEN 'positive'
            WHEN bool_or(sentiment < 0) THEN 'negative' ELSE 'neutral' END AS verdict
FROM (FROM sentences QUALIFY rank() OVER (PARTITION BY tweet_id ORDER BY datetime DESC, user_id DESC) = 1)
GROUP BY tweet_id, user_id, datetime"""

TOP_TAGS_FOR_USER = _WITH_CLAUSE + top_k_sql(
    f"SELECT tag, paths FROM path_counts WHERE userid = '{AUTHOR}'",
    "paths DESC, tag",
    10,
)

TOP_USERS_FOR_TAG = _WITH_CLAUSE + top_k_sql(
    f"SELECT userid, paths FROM path_counts WHERE tag = '{TAG}'",
    "paths DESC, userid",
    10,
)

TOP_TAGS_PER_USER = f"""{_WITH_CLAUSE}
SELECT userid, rank_no, tag, paths FROM ({top_k_sql("FROM path_counts", "paths DESC, tag", 10, "userid")})"""

TOP_USERS_PER_TAG = f"""{_WITH_CLAUSE}
SELECT tag, rank_no, userid, paths FROM ({top_k_sql("FROM path_counts", "paths DESC, userid", 10, "tag")})"""

_TAGS_ABOUT = f"""
    SELECT tag, count(*) AS sentences, avg(sentiment::DOUBLE) AS mean_sentiment
    FROM (FROM tags WHERE tag <> '@{PUBLIC_FIGURE}'
            AND tweetid IN (SELECT tweet_id FROM roles WHERE role <> 'author' AND userid = '{PUBLIC_FIGURE}')
          QUALIFY row_number() OVER (PARTITION BY tweetid, sentence_line, tag ORDER BY datetime DESC, userid DESC) = 1)
    GROUP BY tag"""
TOP_TAGS_ABOUT_USER = _WITH_CLAUSE + top_k_sql(_TAGS_ABOUT, "sentences DESC, tag", 10)

_SIMILARITIES = f"""
    WITH own AS (SELECT DISTINCT tag, true AS common FROM tags WHERE userid = '{AUTHOR}')
    SELECT userid, count(common) AS shared, shared / (count(*) + (SELECT count(*) FROM own) - shared) AS similarity
    FROM (SELECT DISTINCT userid, tag FROM tags WHERE userid NOT IN ('', 'null', '{AUTHOR}')) LEFT JOIN own USING (tag)
    GROUP BY userid HAVING shared > 0"""
SIMILAR_USERS = _WITH_CLAUSE + top_k_sql(_SIMILARITIES, "similarity DESC, userid", 10)

TOPIC_INFLUENCE = f"""{_WITH_CLAUSE},
weights AS (
    SELECT userid, count(*) / sum(count(*)) OVER () AS weight FROM tags SEMI JOIN users USING (userid)
    WHERE tag = '{TAG}' GROUP BY userid),
shares AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM links),
walk(step, userid, value) AS (
    SELECT 0, userid, weight FROM weights
    UNION ALL
    SELECT step + 1, userid, sum(value) FROM (
        SELECT step, dst AS userid, 0.85 * value * share AS value FROM walk JOIN shares ON src = userid
        UNION ALL
        SELECT step, userid, weight * (0.15 + 0.85 * idle)
        FROM weights,
             (SELECT step, sum(if(userid IN (SELECT src FROM links), 0, value)) AS idle FROM walk GROUP BY step))
    WHERE step < 20 GROUP BY step, userid)
SELECT userid, value AS influence FROM walk WHERE step = 20 AND value > 0"""

DISTANCES = f"""{_WITH_CLAUSE},
reached(userid, hops, via) USING KEY (userid) AS (
    SELECT userid, 0, NULL::VARCHAR FROM users WHERE userid = '{AUTHOR}'
    UNION ALL
    SELECT dst, min(hops) + 1, min(src) FROM reached JOIN links ON src = userid
    WHERE dst NOT IN (SELECT userid FROM recurring.reached) GROUP BY dst)
FROM reached"""

COMPONENTS = f"""{_WITH_CLAUSE},
both_ways AS (FROM links UNION SELECT dst, src FROM links),
labels(userid, component) USING KEY (userid) AS (
    SELECT userid, userid FROM users
    UNION ALL
    SELECT dst, min(labels.component) FROM labels JOIN both_ways ON src = labels.userid
    JOIN recurring.labels known ON known.userid = dst AND known.component > labels.component GROUP BY dst)
SELECT userid, component, count(*) OVER (PARTITION BY component) AS members FROM labels"""
