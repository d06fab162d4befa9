"""Expected results of the ``feed`` jobs, as DuckDB SQL queries."""

from tenorline.plans.defaults import POLAR_PHRASES
from tenorline.plans.shared_sql import (
    TAG_COLUMNS_SQL,
    IN_RANGE,
    SENTENCE_COLUMNS_SQL,
    STORED_SENTENCES,
    normalize_text_sql,
    top_k_sql,
    scored,
    explode_tags_sql,
    utc_sql,
)

_WORDS = "[lower(w) FOR w IN regexp_extract_all({}, '[A-Za-z0-9_]+')]"
_MENTIONED = "array_to_string([m.screen_name FOR m IN entities.user_mentions], ' ')"

_POSTS = rf"""
posts AS MATERIALIZED (
    SELECT row_number() OVER () AS delivery, * REPLACE ({utc_sql("received_at")} AS received_at),
        id::VARCHAR AS tweet_id, {normalize_text_sql('"user".screen_name')} AS user_id,
        date_trunc('second', {utc_sql("coalesce(created_at, received_at)")}) AS datetime,
        {normalize_text_sql("""coalesce("user".location, 'none')""")} AS location,
        {normalize_text_sql("coalesce(in_reply_to_screen_name, '')")} AS reply_to,
        {normalize_text_sql(f"coalesce({_MENTIONED}, '')")} AS mentions, '' AS retweet,
        regexp_replace(replace(text, chr(10), '. '), '[\r|"]', '', 'g') AS cleaned,
        [trim(p, ' ' || chr(9))
         FOR p IN string_split(regexp_replace(cleaned, '([.!?])[ \t]', '\1|', 'g'), '|')] AS pieces,
        [{normalize_text_sql("p")} FOR p IN pieces IF p <> ''] AS sentences
    FROM raw_posts),
post_sentences AS (
    SELECT * EXCLUDE (pieces, sentences, i), (i - 1)::INT AS sentence_no, sentences[i] AS sentence,
           (list_position(sentences, sentences[i]) - 1)::INT AS sentence_line
    FROM (SELECT *, unnest(generate_series(1, len(sentences))) AS i FROM posts)),
scored_sentences AS ({scored("FROM post_sentences WHERE user_id IS NOT NULL")}),
post_tags AS (
    SELECT {TAG_COLUMNS_SQL} FROM ({explode_tags_sql("FROM scored_sentences")})
    QUALIFY row_number() OVER (PARTITION BY tag, datetime, user_id, tweet_id, sentence_line
                               ORDER BY received_at DESC, location DESC, score DESC) = 1),
matches AS (
    SELECT delivery, id, term
    FROM (SELECT delivery, id, {_WORDS.format("text")} AS words FROM posts),
         (SELECT DISTINCT term, {_WORDS.format("term")} AS wanted FROM tracked_terms)
    WHERE len(wanted) > 0 AND list_has_all(words, wanted))"""

_SAMPLED = "('0x' || md5(id::VARCHAR)[:8])::BIGINT < 0.1 * 4294967296"
_TRACKED = "delivery IN (SELECT delivery FROM matches)"


def _published_sentences_sql(predicate: str, position_col: str = "sentence_no") -> str:
    combined_text = "concat_ws(chr(1), user_id, location, reply_to, mentions, sentence)"
    return rf"""WITH {_POSTS}
    SELECT tweet_id, user_id, datetime, location, reply_to, mentions, {position_col}, sentence, score
    FROM scored_sentences WHERE {predicate}
    QUALIFY NOT bool_or(regexp_matches({combined_text}, '[\r\n]|~\|,~|@@\^[%^]')) OVER (PARTITION BY delivery)"""


_KINDS = r"""
kinds AS (
    SELECT message_no, received_at, CASE WHEN regexp_full_match(body, '\s*') THEN 'blank'
        WHEN NOT json_valid(body) THEN 'corrupt'
        WHEN json_type(body) <> 'OBJECT' THEN 'corrupt'
        WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') THEN 'post' ELSE 'other' END AS kind,
        if(kind = 'post', body, NULL)::JSON AS post
    FROM feed_messages)"""

FEED_MESSAGES = f"""WITH {_KINDS}
SELECT message_no, kind, (post ->> 'id')::BIGINT AS id,
    {utc_sql("try_cast(post ->> 'created_at' AS TIMESTAMPTZ)")} AS created_at,
    post ->> '$.user.screen_name' AS screen_name, post ->> '$.user.location' AS location,
    post ->> 'lang' AS lang, post ->> 'text' AS text, post ->> 'in_reply_to_screen_name' AS reply_to,
    len([m FOR m IN (post ->> '$.entities.user_mentions[*].screen_name') IF m IS NOT NULL])::INT AS mention_count
FROM kinds"""

TERM_MATCHES = (
    f"WITH {_POSTS} SELECT id, term, count(*) AS deliveries FROM matches GROUP BY ALL"
)

_DELIVERIES = (
    f"SELECT id, {utc_sql('received_at')} AS received_at, lang, text FROM raw_posts"
)

POSTS_IN_LANGUAGES = f"{_DELIVERIES} WHERE lower(lang) IN ('en', 'es')"

SAMPLED_POSTS = f"{_DELIVERIES} WHERE {_SAMPLED}"

CLEANED_TEXTS = f"WITH {_POSTS} SELECT id, received_at, cleaned AS text FROM posts"

FLAT_POSTS = f"""WITH {_POSTS}
SELECT tweet_id, user_id, datetime, location, reply_to, mentions, retweet FROM posts WHERE user_id IS NOT NULL"""

POST_SENTENCES = (
    f"WITH {_POSTS} SELECT id, received_at, sentence_no, sentence FROM post_sentences"
)

SENTENCE_SCORES = f"SELECT user_id, tweet_id, datetime, sentence_line, score FROM ({scored(STORED_SENTENCES)})"

_RECENT_TAG_MEANS = f"""
    SELECT tag, count(*) AS hits, if(abs(avg(sentiment::DOUBLE)) <= 1e-7, 0, avg(sentiment::DOUBLE)) AS mean_sentiment
    FROM post_tags WHERE {IN_RANGE} GROUP BY tag"""
TOP_TAG_SENTIMENT = (
    f"WITH {_POSTS} {top_k_sql(_RECENT_TAG_MEANS, 'hits DESC, tag', 20)}"
)

TRACKED_SENTENCES = _published_sentences_sql(
    f"lower(lang) IN ('en', 'es') AND {_TRACKED}"
)

SAMPLED_SENTENCES = _published_sentences_sql(_SAMPLED)

POST_TAG_ROWS = f"WITH {_POSTS} FROM post_tags"

POST_SENTENCE_ROWS = f"""WITH {_POSTS}
SELECT {SENTENCE_COLUMNS_SQL} FROM (SELECT *, score::FLOAT AS sentiment FROM scored_sentences)
QUALIFY row_number() OVER (PARTITION BY user_id, tweet_id, datetime, sentence_line
    ORDER BY received_at DESC, sentence DESC, location DESC, reply_to DESC, mentions DESC) = 1"""

_FEED_TAG_COUNTS = f"""
    SELECT tag, count(DISTINCT (datetime, user_id, tweet_id, sentence_line)) AS hits
    FROM ({explode_tags_sql(_published_sentences_sql(_TRACKED, "sentence_line"))}) WHERE {IN_RANGE} GROUP BY tag"""
_FEED_POSTS = f"""{_KINDS},
raw_posts AS (
    SELECT received_at, unnest(json_transform(post, '{{
        "id": "BIGINT", "text": "VARCHAR", "created_at": "TIMESTAMPTZ", "in_reply_to_screen_name": "VARCHAR",
        "user": {{"screen_name": "VARCHAR", "location": "VARCHAR"}},
        "entities": {{"user_mentions": [{{"screen_name": "VARCHAR"}}]}}}}'))
    FROM kinds WHERE kind = 'post')"""
FEED_TAG_CLOUD = (
    f"WITH {_FEED_POSTS} {top_k_sql(_FEED_TAG_COUNTS, 'hits DESC, tag', 20)}"
)

POSTS_AFTER_DELETES = f"""WITH {_FEED_POSTS},
others AS MATERIALIZED (SELECT body FROM feed_messages JOIN kinds USING (message_no) WHERE kind = 'other'),
notices AS (
    SELECT body ->> '$.delete.status.id' AS tweet_id, count(*) AS notices FROM others
    WHERE json_type(body, '$.delete.status.id') IN ('BIGINT', 'UBIGINT') GROUP BY ALL),
sentence_counts AS (SELECT tweet_id, count(*) AS sentence_rows FROM ({POST_SENTENCE_ROWS}) GROUP BY ALL),
tag_counts AS (SELECT tweetid AS tweet_id, count(*) AS tag_rows FROM ({POST_TAG_ROWS}) GROUP BY ALL)
SELECT tweet_id, notices, 0::BIGINT AS sentence_rows, 0::BIGINT AS tag_rows FROM notices
UNION ALL
SELECT tweet_id, 0, sentence_rows, coalesce(tag_rows, 0)
FROM sentence_counts LEFT JOIN tag_counts USING (tweet_id) ANTI JOIN notices USING (tweet_id)"""

# Each recursive step consumes the longest lexicon entry prefixing the remaining text, else a word or one character.
PHRASE_SCORES = rf"""WITH RECURSIVE {_POSTS},
added(word, value) AS (VALUES {", ".join(map(str, POLAR_PHRASES.items()))}),
entries AS MATERIALIZED (
    SELECT word, 'polar' AS kind, value::DOUBLE AS value FROM added UNION ALL
    SELECT word, kind, value FROM polarity_lexicon ANTI JOIN added USING (word)
    WHERE regexp_matches(word, '\S') AND (kind = 'negator' OR kind IN ('polar', 'intensifier') AND value IS NOT NULL)),
written AS MATERIALIZED (
    SELECT id, received_at, (generate_subscripts(kept, 1) - 1)::INT AS sentence_no,
           regexp_replace(lower(replace(unnest(kept), 'İ', 'i' || chr(775))), '[ \t]+', ' ', 'g') AS sentence
    FROM (SELECT id, received_at, [p FOR p IN pieces IF p <> ''] AS kept FROM posts)),
reading(sentence, rest, units) AS (
    SELECT DISTINCT sentence, sentence, []::VARCHAR[] FROM written UNION ALL
    SELECT sentence, rest[length(coalesce(unit, ' ')) + 1:], if(unit IS NULL, units, list_append(units, unit))
    FROM (SELECT sentence, rest, units,
                 coalesce(arg_max(word, length(word)), nullif(regexp_extract(rest, '^[\pL'']+'), '')) AS unit
          FROM reading LEFT JOIN entries ON word[1] = rest[1] AND starts_with(rest, word)
              AND NOT regexp_full_match(rest[length(word):length(word) + 1], '[\pL'']{{2}}')
          WHERE rest <> '' GROUP BY sentence, rest, units)),
polarities AS (
    SELECT sentence, count(*) AS polar_units, avg(greatest(-1, least(1,
        polar.value * coalesce(stronger.value, 1) * if(negator.word IS NULL, 1, -0.5)))) AS score
    FROM (SELECT sentence, units, generate_subscripts(units, 1) AS i FROM reading WHERE rest = '')
    JOIN entries polar ON polar.word = units[i] AND polar.kind = 'polar'
    LEFT JOIN (FROM entries WHERE kind = 'intensifier') stronger ON stronger.word = if(i > 1, units[i - 1], NULL)
    LEFT JOIN (FROM entries WHERE kind = 'negator') negator
        ON negator.word = if(stronger.word IS NULL, if(i > 1, units[i - 1], NULL), if(i > 2, units[i - 2], NULL))
    GROUP BY sentence)
SELECT id, received_at, sentence_no, coalesce(polar_units, 0)::INT AS polar_units,
       if(abs(score) > 1e-9, score, 0)::DOUBLE AS score
FROM written LEFT JOIN polarities USING (sentence)"""
