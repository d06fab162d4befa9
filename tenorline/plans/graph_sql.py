"""Expected results of the ``graph`` jobs, as DuckDB SQL queries."""

from tenorline.plans.defaults import AUTHOR, PUBLIC_FIGURE, TAG
from tenorline.plans.shared_sql import (
    COUNTRIES_CTE,
    LINE_CTES,
    MERGED_SENTENCES,
    MERGED_TAGS,
    NORMALIZED_LOCATION,
    STORED_SENTENCES,
    STORED_TAGS,
    TABLE_CTES,
    USER_CTES,
    top_k_sql,
)

_GRAPH = f"""{USER_CTES},
vertices AS (
    SELECT 'user:' || userid AS id, 'user' AS label, userid, coalesce(location, '') AS location
    FROM users LEFT JOIN homes USING (userid)
    UNION ALL BY NAME
    SELECT 'tweet:' || tweet_id AS id, 'tweet' AS label, tweet_id AS tweetid, max(datetime) AS createdtime
    FROM sentences GROUP BY tweet_id
    UNION ALL BY NAME
    SELECT concat_ws(':', 'sentence', tweet_id, sentence_line) AS id, 'sentence' AS label, tweet_id AS tweetid,
           sentence_line AS sentenceline, sentence, sentiment::DOUBLE AS sentiment
    FROM sentences QUALIFY row_number() OVER (PARTITION BY id ORDER BY datetime DESC, user_id DESC) = 1
    UNION ALL BY NAME
    SELECT DISTINCT 'tag:' || tag AS id, 'tag' AS label, tag AS tagword FROM tags),
tag_edges AS (
    SELECT *, 'tweet:' || tweetid AS src, concat_ws(':', 'sentence', tweetid, sentence_line) AS dst,
           'containssentence' AS label FROM tags
    UNION ALL SELECT *, concat_ws(':', 'sentence', tweetid, sentence_line), 'tag:' || tag, 'containstag' FROM tags),
edges AS (
    SELECT DISTINCT 'user:' || user_id AS src, 'tweet:' || tweet_id AS dst, 'tweeted' AS label,
           NULL::DOUBLE AS sentiment FROM sentences
    UNION ALL
    SELECT DISTINCT 'tweet:' || tweet_id, 'user:' || userid, if(role = 'reply', 'repliedto', 'mentions'), NULL::DOUBLE
    FROM roles WHERE role <> 'author'
    UNION ALL
    SELECT src, dst, label, sentiment::DOUBLE FROM tag_edges
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY datetime DESC, userid DESC, tag DESC) = 1)"""

VERTICES = f"WITH {TABLE_CTES}, {_GRAPH} FROM vertices"

EDGES = f"WITH {TABLE_CTES}, {_GRAPH} FROM edges"


def _graph_elements_sql(predicate: str) -> str:
    return f"""
    WITH sentences AS (FROM ({STORED_SENTENCES}) WHERE {predicate}), tags AS (FROM ({STORED_TAGS}) WHERE {predicate}), {_GRAPH}
    SELECT label, id, to_json([location, createdtime::VARCHAR, sentence, (sentiment + 0)::VARCHAR]) AS properties
    FROM vertices
    UNION ALL SELECT label, to_json([src, dst])::VARCHAR, to_json([(sentiment + 0)::VARCHAR]) FROM edges"""


GRAPH_CHANGES = f"""
WITH old AS ({_graph_elements_sql("datetime < TIMESTAMP '2024-03-13 19:30:00'")}), new AS ({_graph_elements_sql("true")}),
labels AS (
    SELECT 'vertex' AS kind, unnest(['user', 'tweet', 'sentence', 'tag']) AS label UNION ALL
    SELECT 'edge', unnest(['tweeted', 'repliedto', 'mentions', 'containssentence', 'containstag']))
SELECT kind, labels.label, count(old.id) AS before_count, count(new.id) - count(old.id) AS added,
       count(*) FILTER (old.properties <> new.properties) AS updated, count(new.id) AS after_count
FROM labels LEFT JOIN new ON new.label = labels.label LEFT JOIN old ON old.label = new.label AND old.id = new.id
GROUP BY ALL"""

RESIDENTS = f"""WITH {TABLE_CTES}, {USER_CTES}, {COUNTRIES_CTE}
SELECT userid, country AS countryname FROM homes JOIN countries ON place = {NORMALIZED_LOCATION}"""

REPOSTS = """
FROM (SELECT tweet_id AS tweetid, retweet AS userid FROM stored_sentences
      UNION SELECT tweet_id, regexp_extract(sentence, '^rt @([a-z0-9_]+):', 1)
      FROM stored_sentences WHERE sentence_line = 0)
WHERE userid NOT IN ('', 'null')"""

_TOTALS = f"""
    SELECT 'most_active_users' AS ranking, userid AS entry, posts AS total FROM post_counts
    UNION ALL SELECT 'top_tags_for_user', tag, paths FROM path_counts WHERE userid = '{AUTHOR}'
    UNION ALL SELECT 'top_users_for_tag', userid, paths FROM path_counts WHERE tag = '{TAG}'"""
RANKINGS_AFTER_MERGE = f"""WITH {LINE_CTES}, sentences AS ({MERGED_SENTENCES}), tags AS ({MERGED_TAGS}), {USER_CTES}
SELECT ranking, rank_no, entry, total FROM ({top_k_sql(_TOTALS, "total DESC, entry", 10, "ranking")})"""

USER_VERTICES = f"WITH {TABLE_CTES}, {_GRAPH} SELECT id, label, userid, location FROM vertices WHERE label = 'user'"

POSTS_PER_USER = f"WITH {TABLE_CTES}, {USER_CTES} SELECT 'user:' || userid AS id, posts AS edges FROM post_counts"


def _mention_paths_sql(start_col: str, userid: str, end_col: str) -> str:
    return f"""WITH {TABLE_CTES}, {_GRAPH}
    SELECT {end_col} AS id, count(*) AS paths FROM edges wrote JOIN edges names ON names.src = wrote.dst
    WHERE wrote.label = 'tweeted' AND names.label = 'mentions' AND {start_col} = 'user:{userid}'
      AND {end_col} IN (SELECT id FROM vertices) GROUP BY ALL"""


USERS_MENTIONED_BY_AUTHOR = _mention_paths_sql("wrote.src", AUTHOR, "names.dst")

USERS_MENTIONING_PUBLIC_FIGURE = _mention_paths_sql(
    "names.dst", PUBLIC_FIGURE, "wrote.src"
)


def _walk_sql(name: str, start_predicate: str, steps: list[str]) -> str:
    joins, current_id = [], "v0.id"
    for hop, step in enumerate(steps, start=1):
        direction, label = step.split()
        from_col, to_col = ("src", "dst") if direction == "out" else ("dst", "src")
        joins.append(
            f"JOIN all_edges e{hop} ON e{hop}.label = '{label}' AND e{hop}.{from_col} = {current_id}"
        )
        joins.append(f"JOIN ids v{hop} ON v{hop}.id = e{hop}.{to_col}")
        current_id = f"v{hop}.id"
    return f"""
    SELECT '{name}' AS walk, v0.id AS start_id, {current_id} AS end_id, count(*) AS paths
    FROM ids v0 {" ".join(joins)} WHERE {start_predicate} GROUP BY ALL"""


_WALKS = [
    _walk_sql(
        "repost_flow",
        "v0.id LIKE 'country:%'",
        ["in residesin", "out tweeted", "out retweeted", "out residesin"],
    ),
    _walk_sql(
        "tag_countries",
        f"v0.id = 'tag:{TAG}'",
        ["in containstag", "in containssentence", "in tweeted", "out residesin"],
    ),
    _walk_sql(
        "reposted_tags",
        "v0.id LIKE 'user:%'",
        ["in retweeted", "out containssentence", "out containstag"],
    ),
]
WALK_PATH_COUNTS = f"""WITH {TABLE_CTES}, {_GRAPH}, residents AS ({RESIDENTS}), reposts AS ({REPOSTS}),
ids AS MATERIALIZED (
    SELECT id FROM vertices UNION SELECT 'country:' || countryname FROM residents
    UNION SELECT 'user:' || userid FROM reposts),
all_edges AS MATERIALIZED (
    SELECT label, src, dst FROM edges
    UNION ALL SELECT 'residesin', 'user:' || userid, 'country:' || countryname FROM residents
    UNION ALL SELECT 'retweeted', 'tweet:' || tweetid, 'user:' || userid FROM reposts)
{" UNION ALL ".join(_WALKS)}"""

NEIGHBOURHOOD = f"""WITH {TABLE_CTES}, {_GRAPH},
ends AS (SELECT *, src AS near, dst AS far FROM edges UNION ALL SELECT *, dst, src FROM edges),
reach AS (
    SELECT far AS near, count(*) AS paths FROM ends
    WHERE near IN (SELECT id FROM vertices WHERE label = 'tweet') AND far IN (SELECT id FROM vertices) GROUP BY far)
SELECT label, src, dst, sum(paths)::BIGINT AS paths FROM ends JOIN reach USING (near) GROUP BY ALL"""

INTEGRITY_PROBLEMS = f"""WITH {TABLE_CTES}, {_GRAPH}
SELECT problem, label, count(*) AS elements, min(id) AS example_id
FROM (SELECT 'missing_src' AS problem, label, src AS id FROM edges WHERE src NOT IN (SELECT id FROM vertices)
      UNION ALL SELECT 'missing_dst', label, dst FROM edges WHERE dst NOT IN (SELECT id FROM vertices)
      UNION ALL SELECT 'isolated', label, id FROM vertices
      WHERE id NOT IN (SELECT src FROM edges UNION SELECT dst FROM edges))
GROUP BY ALL"""

NEGATIVE_SENTENCES = f"""WITH {TABLE_CTES}, {_GRAPH}
SELECT line.tweetid, line.sentenceline, post.createdtime, line.sentence, holds.sentiment, count(*) AS tags
FROM vertices post
JOIN edges holds ON holds.src = post.id AND holds.label = 'containssentence' AND holds.sentiment <= -0.5
JOIN vertices line ON line.id = holds.dst
JOIN edges uses ON uses.src = line.id
WHERE post.createdtime::DATE = DATE '2024-03-13' GROUP BY ALL"""
