"""Handwritten test data. All posts, handles and malformed records here are synthetic."""

import json
from datetime import timedelta

from tests.support import parse_utc

LEXICON = [
    ("good", "polar", 0.5),
    ("great", "polar", 0.75),
    ("bad", "polar", -0.5),
    ("plain", "polar", 0.0),
    ("blank", "polar", None),
    ("very", "intensifier", 1.5),
    ("utterly", "intensifier", 2.0),
    ("somehow", "intensifier", None),
    ("not", "negator", None),
    ("isn't", "negator", None),
    ("well done", "polar", 0.5),
    ("odd", "sarcasm", 1.0),
]


def line(
    post_id,
    handle,
    body,
    time="2018-02-22 09:00:00",
    location="uk",
    reply="",
    mentions="",
    offset="+0000",
):
    return "~|,~".join(
        [str(post_id), handle, body, location, time + offset, reply, mentions, ""]
    )


def numbered(values, first=1, received="2018-02-22 10:06:00"):
    return [(first + n, parse_utc(received), value) for n, value in enumerate(values)]


def raw_post(
    post_id, text, handle="Ann", time="2024-03-14 09:00:00", delay=1, **fields
):
    user = {"screen_name": handle, "location": fields.get("location")}
    entities = {
        "user_mentions": [{"screen_name": name} for name in fields.get("mentions", [])]
    }
    received_at = parse_utc(time) + timedelta(seconds=delay)
    return (
        post_id,
        text,
        fields.get("lang", "en"),
        parse_utc(time),
        user,
        fields.get("reply"),
        entities,
        received_at,
    )


# Six lines that together cover every rule for the sentence table, the tag table and the graph.
SIX_LINES = [
    line(
        101,
        "alice",
        "great match today!@@^^0.8@@^%see http://example.org/x about this.@@^^0.0",
        "2018-02-22 09:01:00",
        mentions="bob carol",
    ),
    line(
        102,
        "bob",
        "@alice awful awful #brexit deal, from that http://example.org/y@@^^-1.0",
        "2018-02-22 09:12:00",
        "none",
        "alice",
        "alice",
    ),
    line(
        103,
        "alice",
        "good deal.@@^^0.5@@^%good deal.@@^^0.5@@^%brexit deal hurts?!@@^^-0.25",
        "2018-02-22 09:15:00",
    ),
    line(
        104,
        "dave",
        "café naïve (good)@@^^0.5",
        "2018-02-22 10:00:00",
        "zürich",
        "null",
        "null",
    ),
    line(105, "null", "great deal@@^^0.75", "2018-02-21 08:59:59", "", "erin"),
    line(
        106,
        "dave",
        "so bad!@@^^-0.5@@^%train leaves soon@@^^0.0",
        "2018-02-22 10:05:00",
        "bern",
    ),
]
SIX_LINES_NOW = parse_utc("2018-02-22 09:29:08")

# Deliberately malformed lines, each paired with its expected rejection reason.
BAD_LINES = [
    ("201~|,~alice~|,~too few fields", "field_count"),
    ("", "field_count"),
    (
        line(202, "alice", "fine@@^^0.5") + line(203, "bob", "glued@@^^0.5"),
        "field_count",
    ),
    (line(204, "alice", ""), "missing_score"),
    (line(205, "alice", "fine@@^^high@@^%no score"), "missing_score"),
    *[
        (line(206, "alice", f"fine day@@^^{score}"), "bad_score")
        for score in (
            "high",
            "",
            "nan",
            "inf",
            "0,5",
            "1e999",
            " 0.5",
            "0.5\n",
            "0.5d",
            "0x1p0",
            "--1",
            ".",
        )
    ],
    *[
        (line(207, "alice", "fine day@@^^0.5", time, offset=offset), "bad_time")
        for time, offset in [
            ("2018-02-30 09:00:00", "+0000"),
            ("2018-02-22 09:00:00", ""),
            ("2018-02-22 09:00:00", " +0000"),
            ("2018-02-22 09:61:00", "+0000"),
            ("2018-2-22 09:00:00", "+0000"),
            ("not a time", ""),
        ]
    ],
]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Return schema-valid edge-case rows for every table, built around the jobs' default options."""
    day = "2024-03-14 "
    posts = [
        raw_post(
            1,
            'Very good ZELVARA match\nNot "good" re|sult!',
            "Wire_Ombrel",
            mentions=["Bob", None, "Bob"],
        ),
        raw_post(
            1,
            "Very good zelvara match. Bad end.",
            "wire_ombrel",
            delay=9,
            location="Zürich",
        ),
        raw_post(
            1,
            "Very good zelvara match. Great end.",
            "wire_ombrel",
            delay=9,
            location="Bern",
        ),
        raw_post(
            2,
            "Good zelvara.\tGood zelvara.  \t Утро! İsn't bad Kind",
            "NoneSuch",
            reply="NoneSuch",
        ),
        raw_post(3, "good zelvara@@^^1", location="two\nlines", lang="EN"),
        raw_post(4, "great zelvara", location="a~|,~b"),
        raw_post(5, " |\r\t", "Ünï"),
        raw_post(6, None),
        raw_post(
            7,
            "good zelvara 🙂🙂🙂🙂 tab\there",
            "日本",
            lang="es",
            time="2024-03-13 12:00:00.750",
        ),
        raw_post(8, "good zelvara", None),
        (
            9,
            "utterly great zelvara_x, #Orbrin... good",
            None,
            None,
            {"screen_name": "null"},
            None,
            None,
            parse_utc(day + "13:00:00.9"),
        ),
        (
            10,
            "good",
            "en",
            parse_utc(day + "09:00:00"),
            None,
            None,
            {"user_mentions": None},
            parse_utc(day + "09:00:00"),
        ),
    ]
    message = {
        "id": 1,
        "text": "good zelvara é\n",
        "created_at": "2024-03-14T09:00:00.5Z",
        "user": {"screen_name": "A"},
    }
    payloads = [
        json.dumps(message),
        json.dumps(
            message | {"id": 2, "created_at": "a moment ago", "extra": [1]},
            ensure_ascii=False,
        ),
        json.dumps(
            {
                "entities": {"user_mentions": [{"screen_name": "B"}, None, {}]},
                "id": 3,
                "user": None,
            }
        ),
        '{"id": null}',
        '{"delete": {"status": {"id": 4}}}',
        "{}",
        "",
        " \r\n",
        '{"id": 5, "text": "cut',
        "Too many",
        "[1]",
    ]
    lines = [
        line(
            1,
            "Wire_Ombrel",
            "Zelvara ORBRIN, wins@@^^6.25E-05@@^^note@@^%flat words@@^^-0.0",
            day + "10:30:00",
            offset="+0130",
        ),
        line(
            1,
            "wire_ombrel",
            "zelvara loses@@^^-.5",
            day + "09:00:00",
            "Pört",
            "mayor_quillox",
            "a  a null ",
        ),
        line(1, "wire_ombrel", "zelvara again@@^^+1", day + "09:05:00"),
        line(
            2,
            "wire_ombrel",
            "zelvara@@^^1@@^%zelvara@@^^1.0@@^%zelvara@@^^1",
            day + "09:10:01",
        ),
        line("9:1", "", "tiny score@@^^1e-60", day + "09:00:00", "", "null"),
        line(3, "null", "late words@@^^0.5", "2024-03-13 10:59:59"),
        line(4, "bob", "just timely@@^^0.5", "2024-03-13 11:00:00"),
        line(5, "bob", "future words@@^^0.5", "2025-01-01 00:00:00"),
        *[value for value, _ in BAD_LINES],
    ]

    def make_sentence(
        user,
        post_id,
        sentence_line,
        time,
        score,
        text,
        location="port anvel",
        reply="",
        mentions="",
        retweet="",
    ):
        return (
            user,
            score,
            parse_utc(time),
            post_id,
            sentence_line,
            location,
            reply,
            mentions,
            retweet,
            text,
        )

    sentences = [
        make_sentence(
            "wire_ombrel",
            "99",
            0,
            "2024-03-13 12:00:00",
            -0.5,
            "bad zelvara orbrin",
            mentions="bob  bob ",
        ),
        make_sentence(
            "wire_ombrel",
            "99",
            2,
            "2024-03-13 12:00:00",
            0.0000005,
            "very zelvara orbrin",
            None,
            "bob",
        ),
        make_sentence(
            "wire_ombrel",
            "100",
            0,
            "2024-03-13 19:30:00",
            0.5078125,
            "rt @carol: good\nzelvara",
            " Bérn ",
        ),
        make_sentence(
            "bob",
            "100",
            0,
            "2024-03-13 19:29:59",
            -0.0000001,
            "zelvara orbrin",
            reply="mayor_quillox",
        ),
        make_sentence(
            "bob", "7", 0, day + "13:00:00", None, None, None, None, None, None
        ),
        make_sentence(
            "bob",
            "8",
            0,
            day + "13:00:01",
            0.0,
            "plain",
            "twin",
            "bob",
            "mayor_quillox wire_ombrel",
        ),
        make_sentence(
            "carol",
            "9:1",
            0,
            "2022-11-08 00:00:00",
            1.0,
            "rt @null: a_b% back\\slash",
            retweet="dave",
        ),
        make_sentence(
            "null",
            "10",
            0,
            day + "12:29:08",
            -1.0,
            "not good zelvara",
            "none",
            "erin",
            "mayor_quillox",
        ),
        make_sentence(
            "",
            "11",
            1,
            day + "12:24:00",
            0.25,
            "rt @frank: zelvara",
            "",
            "null",
            "null",
        ),
        make_sentence("loner", "12", 0, "2023-01-01 00:00:00", 0.25, "é", "Port Anvel"),
    ]
    words = ["zelvara", "orbrin", "a_b%", "axb%", "back\\slash", "#zelvara", 'q"\t']
    tags = [
        (word, post_id, sentence_line, time, user, location, score)
        for n, (user, score, time, post_id, sentence_line, location, *_) in enumerate(
            sentences
        )
        for word in words[: 2 + n % 6]
    ]
    tags += [
        (
            "zelvara",
            "lost",
            n,
            parse_utc(day + "12:00:00"),
            f"ghost{n}",
            "port anvel ",
            0.5,
        )
        for n in range(3)
    ]
    tags += [
        (
            "zelvara",
            "lost",
            9,
            parse_utc(day + "11:00:00") - timedelta(hours=n),
            "ghost",
            "x",
            -0.5,
        )
        for n in range(3)
    ]
    searches = [
        "*:*",
        "tag:*",
        "tag:a_b* OR location:port *",
        "userid:",
        "tag:back\\*",
        "*:* OR",
        "tag",
        None,
        "tag:z*v*a",
    ]
    return {
        "raw_posts": posts + posts[:1],
        "feed_messages": numbered(payloads, received=day + "09:00:00"),
        "scored_lines": numbered(lines, received=day + "12:00:00"),
        "stored_sentences": sentences,
        "stored_tags": tags,
        "rated_sentences": [
            (1, "Not bad", 1),
            (2, None, 0),
            (3, "", None),
            (5, "good", 1),
            (6, "good", 7),
            (10, "x", None),
        ],
        "polarity_lexicon": LEXICON,
        "tracked_terms": [
            ("zelvara",),
            ("zelvara",),
            (" ZELVARA  good",),
            ("#orbrin",),
            ("!!",),
            ("",),
            ("zelv",),
        ],
        "saved_searches": [
            (n, text, (None, 0, 10**5, -3)[n % 4])
            for n, text in enumerate(searches * 8)
        ],
        "place_names": [
            ("Port Anvel", "Anvelia"),
            ("port anvel ", "Anvelia"),
            ("Brn", "Helvia"),
            ("Brn", None),
            ("twin", "A"),
            ("Twin", "B"),
            ("É", "Nowhere"),
        ],
    }


def generate_tag_rows(spark, first, end, seconds_apart=1.0, step=1):
    """Generate one tag row per post ID, timestamped from 2024-03-14 and skewed toward low-numbered tags."""
    return spark.range(first, end, step).selectExpr(
        "'tag' || floor(pow(5000, pmod(hash(id), 9973) / 9973)) AS tag",
        "string(id) AS tweetid",
        "0 AS sentence_line",
        f"timestamp_seconds({int(parse_utc('2024-03-14').timestamp())} + floor(id * {seconds_apart})) AS datetime",
        "'user' || pmod(id, 97) AS userid",
        "'town' || pmod(id * id, 23) AS location",
        "float(pmod(id, 9) / 4 - 1) AS sentiment",
    )
