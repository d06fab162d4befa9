"""DuckDB CTEs and SQL fragments shared by the reference queries of several jobs.

The queries favour readability over performance and use the jobs' default options. They expect each
input table to be registered as a view of the same name, and return timezone-naive UTC timestamps.
"""

from tenorline.plans import defaults


def utc_sql(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def normalize_text_sql(column: str) -> str:
    return rf"regexp_replace(lower({column}), '[^\x00-\x7F]', '', 'g')"


def top_k_sql(
    source_sql: str,
    order_by: str,
    k: int,
    partition_by: str = "",
    rank: str = "rank_no",
) -> str:
    """Build a query for the top ``k`` rows of ``source_sql``, overall or per partition, ranked from 1."""
    window_spec = (
        f"PARTITION BY {partition_by} ORDER BY {order_by}"
        if partition_by
        else f"ORDER BY {order_by}"
    )
    return f"SELECT row_number() OVER ({window_spec})::INT AS {rank}, * FROM ({source_sql}) QUALIFY {rank} <= {k}"


def scored(source_sql: str) -> str:
    """Build a query that adds the lexicon ``score`` of each ``sentence`` in ``source_sql``."""
    return f"""
    WITH given AS MATERIALIZED ({source_sql}),
    worded AS (
        SELECT sentence, regexp_extract_all({normalize_text_sql("sentence")}, '[a-z'']+') AS words
        FROM (SELECT DISTINCT sentence FROM given)),
    placed AS (SELECT sentence, words, unnest(generate_series(1, len(words))) AS i FROM worded),
    polarities AS (
        SELECT sentence, avg(greatest(-1, least(1,
            polar.value * coalesce(stronger.value, 1) * if(negator.word IS NULL, 1, -0.5)))) AS score
        FROM placed
        JOIN polarity_lexicon polar ON polar.word = words[i] AND polar.kind = 'polar' AND polar.value IS NOT NULL
        LEFT JOIN (FROM polarity_lexicon WHERE kind = 'intensifier' AND value IS NOT NULL) stronger
            ON stronger.word = if(i > 1, words[i - 1], NULL)
        LEFT JOIN (FROM polarity_lexicon WHERE kind = 'negator') negator
            ON negator.word = if(stronger.word IS NULL, if(i > 1, words[i - 1], NULL), if(i > 2, words[i - 2], NULL))
        GROUP BY sentence)
    SELECT given.*, if(abs(score) > 1e-9, score, 0)::DOUBLE AS score
    FROM given LEFT JOIN polarities USING (sentence)"""


def explode_tags_sql(source_sql: str) -> str:
    """Build a query that explodes ``source_sql`` into one row per ``tag`` occurrence.

    The input must have ``sentence`` and ``score`` columns.
    """
    return f"""
    FROM (SELECT *, rtrim(unnest(string_split(sentence, ' ')), '?:!.,;') AS tag FROM ({source_sql}) WHERE score <> 0)
    WHERE length(tag) >= 4 AND NOT starts_with(tag, 'http')
      AND tag NOT IN ('this', 'that', 'than', 'about', 'from')"""


def batches_cte(num_batches: int) -> str:
    """Build the ``batches`` CTE, which gives each line's ``batch_no`` among ``num_batches`` equal batches."""
    row_index = "row_number() OVER (ORDER BY line_no) - 1"
    return f"batches AS (SELECT line_no, ({num_batches} * ({row_index}) // count(*) OVER ())::INT AS batch_no FROM lines)"


WATCHED_TAGS_FILTER = f"tag IN {defaults.WATCHED_TAGS}"
RANGE_START = "TIMESTAMP '2024-03-13 12:00:00'"
RANGE_END = "TIMESTAMP '2024-03-14 13:00:00'"
IN_RANGE = f"datetime BETWEEN {RANGE_START} AND {RANGE_END}"

SENTENCE_COLUMNS_SQL = """
    user_id, sentiment, datetime, tweet_id, sentence_line, location, reply_to, mentions, retweet, sentence"""
TAG_COLUMNS_SQL = """
    tag, tweet_id AS tweetid, sentence_line, datetime, user_id AS userid, location, score::FLOAT AS sentiment"""

STORED_SENTENCES = (
    f"SELECT * REPLACE ({utc_sql('datetime')} AS datetime) FROM stored_sentences"
)
STORED_TAGS = f"SELECT * REPLACE ({utc_sql('datetime')} AS datetime) FROM stored_tags"
TABLE_CTES = f"sentences AS ({STORED_SENTENCES}), tags AS ({STORED_TAGS})"

# ``lines`` holds every line with its rejection reason (if any), ``good`` holds the valid lines,
# and ``items`` explodes the valid lines into sentences.
LINE_CTES = rf"""
fields AS (
    SELECT line_no, {utc_sql("received_at")} AS received_at, value,
           string_split({normalize_text_sql("value")}, '~|,~') AS f, string_split(f[3], '@@^%') AS parts
    FROM scored_lines),
lines AS (
    SELECT *, f[1] AS tweet_id, f[2] AS user_id, f[4] AS location, f[6] AS reply_to, f[7] AS mentions,
        f[8] AS retweet,
        if(regexp_full_match(f[5], '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d{{4}}'),
           {utc_sql("try_strptime(f[5], '%Y-%m-%d %H:%M:%S%z')")}, NULL) AS datetime,
        CASE WHEN len(f) <> 8 THEN 'field_count'
             WHEN NOT list_bool_and([contains(p, '@@^^') FOR p IN parts]) THEN 'missing_score'
             WHEN NOT list_bool_and([
                 regexp_full_match(string_split(p, '@@^^')[2], '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
                 AND coalesce(isfinite(try_cast(string_split(p, '@@^^')[2] AS DOUBLE)), false)
                 FOR p IN parts]) THEN 'bad_score'
             WHEN datetime IS NULL THEN 'bad_time' END AS reason
    FROM fields),
good AS MATERIALIZED (FROM lines WHERE reason IS NULL),
items AS (
    SELECT * EXCLUDE (f, parts, value, item), (list_position(parts, item) - 1)::INT AS sentence_line,
           string_split(item, '@@^^')[1] AS sentence, string_split(item, '@@^^')[2]::DOUBLE AS score,
           score::FLOAT AS sentiment
    FROM (SELECT *, unnest(parts) AS item FROM good)),
item_tags AS ({explode_tags_sql("FROM items")}),
line_sentences AS (
    SELECT {SENTENCE_COLUMNS_SQL} FROM items
    QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line ORDER BY line_no DESC) = 1),
line_tags AS (
    SELECT {TAG_COLUMNS_SQL} FROM item_tags
    QUALIFY row_number() OVER (
        PARTITION BY tag, user_id, tweet_id, datetime, sentence_line ORDER BY line_no DESC) = 1)"""

MERGED_SENTENCES = f"""
    FROM line_sentences UNION ALL
    FROM ({STORED_SENTENCES}) ANTI JOIN line_sentences USING (user_id, tweet_id, datetime, sentence_line)"""
MERGED_TAGS = f"""
    FROM line_tags UNION ALL
    FROM ({STORED_TAGS}) ANTI JOIN line_tags USING (tag, datetime, userid, tweetid, sentence_line)"""

# These CTEs depend on ``sentences`` and ``tags``.
USER_CTES = """
named AS (
    SELECT *, user_id AS userid, 'author' AS role FROM sentences UNION ALL
    SELECT *, reply_to, 'reply' FROM sentences UNION ALL
    SELECT *, unnest(string_split(mentions, ' ')), 'mention' FROM sentences),
roles AS (FROM named WHERE userid NOT IN ('', 'null')),
users AS (SELECT DISTINCT userid FROM roles),
addressed AS (
    SELECT user_id AS src, userid AS dst, tweet_id, datetime, sentence_line, sentiment,
           bool_or(role = 'mention') AS by_mention, bool_or(role = 'reply') AS by_reply
    FROM roles WHERE user_id NOT IN ('', 'null') AND userid <> user_id GROUP BY ALL),
links AS (SELECT DISTINCT src, dst FROM addressed),
path_counts AS (
    SELECT user_id AS userid, tag, count(*) AS paths
    FROM (SELECT DISTINCT user_id, tweet_id FROM sentences WHERE user_id NOT IN ('', 'null'))
    JOIN (SELECT DISTINCT tweet_id, sentence_line FROM sentences) USING (tweet_id)
    JOIN (SELECT DISTINCT tweetid AS tweet_id, sentence_line, tag FROM tags) USING (tweet_id, sentence_line)
    GROUP BY ALL),
post_counts AS (
    SELECT userid, count(DISTINCT tweet_id) FILTER (role = 'author') AS posts,
           count(DISTINCT tweet_id) FILTER (role = 'mention') AS mentioned_in,
           count(DISTINCT tweet_id) FILTER (role = 'reply') AS replies_received
    FROM roles GROUP BY userid),
homes AS (
    SELECT user_id AS userid, location FROM sentences WHERE user_id NOT IN ('', 'null')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY datetime DESC, tweet_id DESC, sentence_line DESC) = 1)"""

COUNTRIES_CTE = f"""
countries AS (
    SELECT trim({normalize_text_sql("place_name")}, ' ') AS place, min(country_name) AS country FROM place_names
    GROUP BY place HAVING place <> '' AND count(DISTINCT country_name) = 1)"""
NORMALIZED_LOCATION = f"trim({normalize_text_sql('location')}, ' ')"
