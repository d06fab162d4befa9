"""DuckDB reference queries for the jobs in ``ingest``."""

from tenorline.plans.shared_sql import (
    LINE_CTES,
    MERGED_SENTENCES,
    MERGED_TAGS,
    STORED_SENTENCES,
    STORED_TAGS,
    batches_cte,
)

LINE_ITEMS = f"""WITH {LINE_CTES}
SELECT line_no, tweet_id, user_id, datetime, location, reply_to, mentions, retweet, sentence_line, sentence, score
FROM items"""

LINE_SENTENCE_ROWS = f"WITH {LINE_CTES} FROM line_sentences"

LINE_TAG_ROWS = f"WITH {LINE_CTES} FROM line_tags"

REJECTED_LINES = f"WITH {LINE_CTES} SELECT line_no, reason, value FROM lines WHERE reason IS NOT NULL"

UPSERTED_SENTENCES = f"WITH {LINE_CTES} {MERGED_SENTENCES}"

UPSERTED_TAGS = f"WITH {LINE_CTES} {MERGED_TAGS}"

HOURLY_TOTALS = f"""WITH {LINE_CTES}
SELECT hour_start, sentence_rows, posts, positive_rows, coalesce(tag_rows, 0) AS tag_rows
FROM (SELECT date_trunc('hour', datetime) AS hour_start, count(*) AS sentence_rows,
             count(DISTINCT tweet_id) AS posts, count(*) FILTER (sentiment > 0) AS positive_rows
      FROM line_sentences GROUP BY ALL)
LEFT JOIN (SELECT date_trunc('hour', datetime) AS hour_start, count(*) AS tag_rows FROM line_tags GROUP BY ALL)
USING (hour_start)"""

ARRIVAL_COUNTS = f"""WITH {LINE_CTES}
SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS batch_start,
       count(*) FILTER (kind IN ('good', 'bad')) AS line_count, count(*) FILTER (kind = 'bad') AS rejected,
       count(*) FILTER (kind = 'sentence') AS sentence_rows, count(*) FILTER (kind = 'tag') AS tag_rows
FROM (SELECT received_at, if(reason IS NULL, 'good', 'bad') AS kind FROM lines UNION ALL
      SELECT received_at, 'sentence' FROM items UNION ALL
      SELECT received_at, 'tag' FROM item_tags)
GROUP BY ALL"""


def _entries(table: str, source_cte: str, key_cols: str, stored_sql: str) -> str:
    return f"""
    SELECT batch_no, '{table}' AS table_name, line_count, rejected,
           count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS replaced,
           (SELECT count(*) FROM ({stored_sql})) + sum(inserted) OVER (ORDER BY batch_no)::BIGINT AS row_count
    FROM (SELECT batch_no, count(*) AS line_count, count(reason) AS rejected
          FROM lines JOIN batches USING (line_no) GROUP BY batch_no)
    LEFT JOIN (
        SELECT batch_no, batch_no = min(batch_no) OVER (PARTITION BY {key_cols}) AS is_new
        FROM (SELECT batch_no, {key_cols} FROM {source_cte} JOIN batches USING (line_no) UNION SELECT -1, {key_cols} FROM ({stored_sql})))
    USING (batch_no) GROUP BY batch_no, line_count, rejected"""


_SENTENCE_KEY = "user_id, tweet_id, datetime, sentence_line"
_RENAMED_TAGS = f"SELECT *, userid AS user_id, tweetid AS tweet_id FROM ({STORED_TAGS})"
LEDGER_ENTRIES = f"""WITH {LINE_CTES}, {batches_cte(6)}
{_entries("sentences", "items", _SENTENCE_KEY, STORED_SENTENCES)} UNION ALL
{_entries("tags", "item_tags", f"tag, {_SENTENCE_KEY}", _RENAMED_TAGS)}"""


def _table_summary_sql(
    namespace: str, table: str, post_id_col: str, source_sql: str
) -> str:
    return f"""
    SELECT '{namespace}' AS namespace_name, '{table}' AS table_name, count(*) AS row_count,
           count(DISTINCT {post_id_col}) AS posts, min(datetime) AS oldest, max(datetime) AS newest FROM ({source_sql})"""


NAMESPACE_SIZES = f"WITH {LINE_CTES}" + " UNION ALL ".join(
    [
        _table_summary_sql("main", "sentences", "tweet_id", MERGED_SENTENCES),
        _table_summary_sql("main", "tags", "tweetid", MERGED_TAGS),
        *[
            _table_summary_sql(
                namespace, "sentences", "tweet_id", "FROM line_sentences"
            )
            for namespace in ("node1", "node2")
        ],
        *[
            _table_summary_sql(namespace, "tags", "tweetid", "FROM line_tags")
            for namespace in ("node1", "node2")
        ],
    ]
)

EXPORTED_LINES = rf"""
WITH parts AS (
    SELECT *, round(coalesce(sentiment, 0)::DOUBLE * 1000000)::BIGINT AS millionths,
           printf('%s%d.%06d', if(millionths < 0, '-', ''),
                  abs(millionths) // 1000000, abs(millionths) % 1000000) AS score
    FROM ({STORED_SENTENCES}))
SELECT user_id, tweet_id, datetime, regexp_replace(concat_ws('~|,~', tweet_id, user_id,
    string_agg(coalesce(sentence, '') || '@@^^' || score, '@@^%' ORDER BY sentence_line),
    arg_min(coalesce(location, 'none'), sentence_line), strftime(datetime, '%Y-%m-%d %H:%M:%S+0000'),
    arg_min(coalesce(reply_to, ''), sentence_line), arg_min(coalesce(mentions, ''), sentence_line),
    arg_min(coalesce(retweet, ''), sentence_line)), '[\r\n]', ' ', 'g') AS value
FROM parts GROUP BY user_id, tweet_id, datetime"""

REPLAYED_SENTENCES = f"""
WITH scored_lines AS (SELECT 0 AS line_no, datetime AS received_at, value FROM ({EXPORTED_LINES})), {LINE_CTES}
FROM line_sentences"""
