"""DuckDB reference queries for the exact jobs in ``live``, computing their final state over the whole stream."""

from tenorline.plans.dashboard_sql import panels_sql
from tenorline.plans.defaults import LOCATION, TAG
from tenorline.plans.shared_sql import (
    TAG_COLUMNS_SQL,
    LINE_CTES,
    MERGED_TAGS,
    STORED_TAGS,
    WATCHED_TAGS_FILTER,
    batches_cte,
    top_k_sql,
)

_WITHIN_LATENESS_LIMIT = "datetime >= received_at - INTERVAL 25 HOUR"

LATEST_PANELS = f"""WITH {LINE_CTES},
period AS (
    SELECT hour - INTERVAL 24 HOUR AS range_start, hour + INTERVAL 1 HOUR AS range_end
    FROM (SELECT date_trunc('hour', max(received_at)) AS hour FROM lines) WHERE hour IS NOT NULL),
hits AS (SELECT line_tags.* FROM line_tags JOIN period ON datetime BETWEEN range_start AND range_end)
{panels_sql()}"""

SEARCHED_PANELS = f"""WITH {LINE_CTES},
period AS (
    SELECT day - INTERVAL 7 DAY AS range_start, day + INTERVAL 1 DAY AS range_end
    FROM (SELECT date_trunc('day', max(received_at))::TIMESTAMP AS day FROM lines) WHERE day IS NOT NULL),
hits AS MATERIALIZED (
    SELECT merged.* FROM ({MERGED_TAGS}) merged JOIN period ON datetime BETWEEN range_start AND range_end
    WHERE contains(tag, '{TAG}') OR location = '{LOCATION}')
{panels_sql("1 HOUR")}"""


def _panels_after_batch_sql(batch: int) -> str:
    return f"""SELECT {batch} AS batch_no, * FROM (
    WITH period AS (
        SELECT hour - INTERVAL 24 HOUR AS range_start, hour + INTERVAL 1 HOUR AS range_end
        FROM (SELECT date_trunc('hour', max(received_at)) AS hour FROM lines JOIN batches USING (line_no)
              WHERE batch_no <= {batch} HAVING max(batch_no) = {batch})),
    hits AS MATERIALIZED (
        SELECT writes.* FROM writes JOIN period ON datetime BETWEEN range_start AND range_end WHERE batch_no <= {batch}
        QUALIFY line_no = max(line_no) OVER (PARTITION BY tag, datetime, userid, tweetid, sentence_line))
    {panels_sql()})"""


PANELS_AFTER_EACH_BATCH = f"""WITH {LINE_CTES}, {batches_cte(4)},
writes AS MATERIALIZED (
    FROM (SELECT {TAG_COLUMNS_SQL}, batch_no, line_no::HUGEINT AS line_no FROM item_tags JOIN batches USING (line_no)
          UNION SELECT *, -1, -(1::HUGEINT << 64) FROM ({STORED_TAGS}))
    WHERE {WATCHED_TAGS_FILTER})
{" UNION ALL ".join(map(_panels_after_batch_sql, range(4)))}"""

BUCKET_COUNTS = f"""WITH {LINE_CTES}
SELECT time_bucket(INTERVAL 10 MINUTE, datetime) AS bucket_start, count(*) AS hits
FROM (SELECT DISTINCT tag, datetime, user_id, tweet_id, sentence_line FROM item_tags WHERE {_WITHIN_LATENESS_LIMIT}) GROUP BY ALL"""

_POST_COUNTS = """
    SELECT user_id AS userid, count(DISTINCT tweet_id) AS posts FROM good
    WHERE user_id NOT IN ('', 'null') GROUP BY ALL"""
MOST_ACTIVE_ON_STREAM = (
    f"WITH {LINE_CTES} {top_k_sql(_POST_COUNTS, 'posts DESC, userid', 10)}"
)

EDGE_OCCURRENCES = f"""WITH {LINE_CTES},
targets AS (
    SELECT 'repliedto' AS label, tweet_id, reply_to AS name, received_at FROM good UNION ALL
    SELECT 'mentions', tweet_id, unnest(string_split(mentions, ' ')), received_at FROM good)
SELECT label, src, dst, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT 'tweeted' AS label, 'user:' || user_id AS src, 'tweet:' || tweet_id AS dst, received_at FROM good UNION ALL
      SELECT label, 'tweet:' || tweet_id, 'user:' || name, received_at FROM targets WHERE name NOT IN ('', 'null'))
GROUP BY ALL"""

POSTING_BURSTS = f"""WITH {LINE_CTES},
postings AS (
    SELECT *, datetime > lag(datetime) OVER (PARTITION BY user_id ORDER BY datetime) + INTERVAL 300 SECOND AS opens
    FROM (SELECT DISTINCT user_id, tweet_id, datetime FROM good WHERE {_WITHIN_LATENESS_LIMIT}))
SELECT user_id AS userid, min(datetime) AS burst_start, max(datetime) AS burst_end, count(*) AS postings
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY datetime) AS burst FROM postings)
GROUP BY user_id, burst HAVING count(*) >= 2"""

SLIDING_SENTIMENT = f"""
SELECT tag, time_bucket(INTERVAL 10 MINUTE, datetime) - to_minutes(10 * back) AS window_start, count(*) AS hits,
       count(*) FILTER (sentiment < 0) AS negative_hits, avg(sentiment::DOUBLE) AS mean_sentiment
FROM ({STORED_TAGS}), range(6) AS steps(back) WHERE {WATCHED_TAGS_FILTER} GROUP BY ALL"""
