"""Default job parameters, such as reference timestamps, tags and accounts."""

from datetime import UTC, date, datetime

NOW = datetime(2024, 3, 14, 12, 29, 8, tzinfo=UTC)
LAST_STORED = datetime(2024, 3, 14, 14, tzinfo=UTC)
SPAN = "24h"
YESTERDAY = date(2024, 3, 13)
LAST_GRAPH_LOAD = datetime(2024, 3, 13, 19, 30, tzinfo=UTC)

WATCHED_TAGS = (
    "zelvara",
    "orbrin",
    "kestrav",
    "dulmora",
    "fenwix",
    "tarqel",
    "yondrik",
)
WATCHED_SEARCH = " OR ".join(f"tag:{tag}" for tag in WATCHED_TAGS)
TAG = "zelvara"
AUTHOR = "wire_ombrel"
PUBLIC_FIGURE = "mayor_quillox"
LOCATION = "port anvel"
LANGUAGES = ("en", "es")

# Polarity scores for phrases and emoticons.
POLAR_PHRASES = {
    "not bad": 0.5,
    "so bad": -0.875,
    "not very good": -0.25,
    ":)": 0.5,
    "🙂": 0.5,
    "😡": -0.75,
    "🔥": 0.25,
    "🔥🔥": 0.75,
}
