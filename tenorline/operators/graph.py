"""Build the property graph of users, posts, sentences and tags from the source tables.

    user --tweeted--> tweet --containssentence--> sentence --containstag--> tag
    user <--mentions, repliedto, retweeted-- tweet
    user --residesin--> country

When several rows describe the same vertex or edge, its properties come from the latest row. That
row's sort key is stored as ``origin``, so graphs built from different rows can be merged.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)

from tenorline import schemas
from tenorline.functions.text import parse_handles, is_handle
from tenorline.operators import users
from tenorline.operators.frames import union_all
from tenorline.operators.keys import max_per_key

# Properties of each vertex label, with the key listed first.
VERTEX_PROPERTIES = {
    "user": ("userid", "location"),
    "tweet": ("tweetid", "createdtime"),
    "sentence": ("tweetid", "sentenceline", "sentence", "sentiment"),
    "tag": ("tagword",),
    "country": ("countryname",),
}
# Graph schema: maps each edge label to its (source, destination) vertex labels.
EDGE_ENDPOINT_LABELS = {
    "tweeted": ("user", "tweet"),
    "repliedto": ("tweet", "user"),
    "mentions": ("tweet", "user"),
    "containssentence": ("tweet", "sentence"),
    "containstag": ("sentence", "tag"),
    "retweeted": ("tweet", "user"),
    "residesin": ("user", "country"),
}

# Vertex ids: a short list, or a DataFrame of any size with a single ``id`` column.
Ids = Sequence[str] | DataFrame


class Graph(Protocol):
    """A graph queried by label; passing no labels selects all. Edges may reference missing vertices."""

    def vertices(self, *labels: str) -> DataFrame: ...

    def edges(self, *labels: str) -> DataFrame: ...

    def vertices_near(self, label: str, ids: Ids) -> DataFrame:
        """Return the ``label`` vertices with the given ids. May return a superset."""
        return self.vertices(label)

    def edges_near(self, label: str, endpoint: str, ids: Ids) -> DataFrame:
        """Return ``src`` and ``dst`` of the ``label`` edges with ``endpoint`` in ``ids``. May return a superset."""
        return self.edges(label)


def vertex_id(label: str, *keys: Column | str) -> Column:
    """Build a colon-separated id from the label and key columns, such as ``sentence:101:0``."""
    parts = [(col(key) if isinstance(key, str) else key).cast("string") for key in keys]
    return concat_ws(":", lit(label), *parts)


def user_vertices(sentences: DataFrame) -> DataFrame:
    """Build vertices for authors, mentioned users and replied-to users.

    The location comes from the user's latest authored sentence and is never overwritten by a mention.
    """
    is_author = col("role") == users.AUTHOR
    df = users.explode_user_roles(
        sentences, "datetime", "tweet_id", "sentence_line", "location"
    ).select(
        "userid",
        when(
            is_author, _origin_struct("datetime", name="tweet_id", line="sentence_line")
        ).alias("origin"),
        coalesce(when(is_author, col("location")), lit("")).alias("location"),
    )
    return _build_vertices(
        "user", max_per_key(df, ["userid"], ["origin", "location"]), "userid"
    )


def stub_user_vertices(user_ids: DataFrame) -> DataFrame:
    """Build a placeholder vertex per ``userid``. Vertices with a known location take precedence on merge."""
    return _build_vertices(
        "user",
        user_ids.select("userid").distinct().withColumn("location", lit("")),
        "userid",
    )


def retweeted_user_vertices(edges: DataFrame) -> DataFrame:
    """Build placeholder vertices for the destination users of ``retweeted`` edges."""
    return stub_user_vertices(
        edges.select(regexp_replace("dst", r"\Auser:", "").alias("userid"))
    )


def tweet_vertices(sentences: DataFrame) -> DataFrame:
    posts = sentences.groupBy(col("tweet_id").alias("tweetid")).agg(
        F.max("datetime").alias("createdtime")
    )
    return _build_vertices(
        "tweet", posts.withColumn("origin", _origin_struct("createdtime")), "tweetid"
    )


def sentence_vertices(sentences: DataFrame) -> DataFrame:
    """Build a vertex for every sentence, including neutral ones."""
    df = sentences.select(
        col("tweet_id").alias("tweetid"),
        col("sentence_line").alias("sentenceline"),
        _origin_struct("datetime", name="user_id").alias("origin"),
        "sentence",
        col("sentiment").cast("double"),
    )
    key_cols = ["tweetid", "sentenceline"]
    return _build_vertices(
        "sentence",
        max_per_key(df, key_cols, ["origin", "sentence", "sentiment"]),
        *key_cols,
    )


def tag_vertices(tags: DataFrame) -> DataFrame:
    return _build_vertices(
        "tag", tags.select(col("tag").alias("tagword")).distinct(), "tagword"
    )


def country_vertices(user_countries: DataFrame) -> DataFrame:
    return _build_vertices(
        "country", user_countries.select("countryname").distinct(), "countryname"
    )


def tweeted_edges(sentences: DataFrame) -> DataFrame:
    """Build author-to-post edges, including those from the handle ``null``, which has no vertex."""
    return _build_edges(
        "tweeted",
        sentences.select("user_id", "tweet_id").distinct(),
        ["user_id"],
        ["tweet_id"],
    )


def repliedto_edges(sentences: DataFrame) -> DataFrame:
    replies = sentences.filter(is_handle(col("reply_to"))).select(
        "tweet_id", "reply_to"
    )
    return _build_edges("repliedto", replies.distinct(), ["tweet_id"], ["reply_to"])


def mentions_edges(sentences: DataFrame) -> DataFrame:
    return _build_edges("mentions", users.mentions(sentences), ["tweet_id"], ["userid"])


def post_edges(posts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build tweeted, repliedto and mentions edges in one pass, keeping duplicates and ``passthrough_cols``."""

    def build_edge(label: str, src: Column, dst: Column) -> Column:
        return struct(src.alias("src"), dst.alias("dst"), lit(label).alias("label"))

    def build_user_edges(label: str, handles: Column) -> Column:
        return transform(
            handles,
            lambda handle: build_edge(
                label, tweet_vertex_id, vertex_id("user", handle)
            ),
        )

    tweet_vertex_id = vertex_id("tweet", "tweet_id")
    edges = concat(
        array(build_edge("tweeted", vertex_id("user", "user_id"), tweet_vertex_id)),
        build_user_edges("repliedto", F.filter(array("reply_to"), is_handle)),
        build_user_edges("mentions", parse_handles(col("mentions"))),
    )
    return posts.select(inline(edges), *passthrough_cols)


def containssentence_edges(tags: DataFrame) -> DataFrame:
    """Build post-to-sentence edges. They are derived from the tag table, so untagged sentences get none."""
    sentence_key = ["tweetid", "sentence_line"]
    latest = _latest_sentiment(
        tags, sentence_key, _origin_struct("datetime", name="userid", tag="tag")
    )
    return _build_edges("containssentence", latest, ["tweetid"], sentence_key)


def containstag_edges(tags: DataFrame) -> DataFrame:
    sentence_key = ["tweetid", "sentence_line"]
    latest = _latest_sentiment(
        tags, [*sentence_key, "tag"], _origin_struct("datetime", name="userid")
    )
    return _build_edges("containstag", latest, sentence_key, ["tag"])


def retweeted_edges(reposts: DataFrame) -> DataFrame:
    return _build_edges("retweeted", reposts, ["tweetid"], ["userid"])


def residesin_edges(user_countries: DataFrame) -> DataFrame:
    return _build_edges("residesin", user_countries, ["userid"], ["countryname"])


Builder = Callable[[DataFrame], DataFrame]

# (source table, builder) for each label derived from the sentence and tag tables.
_VERTEX_BUILDERS: dict[str, tuple[str, Builder]] = {
    "user": ("sentences", user_vertices),
    "tweet": ("sentences", tweet_vertices),
    "sentence": ("sentences", sentence_vertices),
    "tag": ("tags", tag_vertices),
}
_EDGE_BUILDERS: dict[str, tuple[str, Builder]] = {
    "tweeted": ("sentences", tweeted_edges),
    "repliedto": ("sentences", repliedto_edges),
    "mentions": ("sentences", mentions_edges),
    "containssentence": ("tags", containssentence_edges),
    "containstag": ("tags", containstag_edges),
}
VERTEX_LABELS = tuple(_VERTEX_BUILDERS)
EDGE_LABELS = tuple(_EDGE_BUILDERS)
POST_EDGE_LABELS = ("tweeted", "repliedto", "mentions")


class TableGraph(Graph):
    """A graph view over the sentence and tag tables. Only the requested labels are computed."""

    def __init__(self, sentences: DataFrame, tags: DataFrame):
        self._tables = {"sentences": sentences, "tags": tags}

    def vertices(self, *labels: str) -> DataFrame:
        return self._build(_VERTEX_BUILDERS, labels)

    def edges(self, *labels: str) -> DataFrame:
        labels = labels or EDGE_LABELS
        if not set(POST_EDGE_LABELS) <= set(labels):
            return self._build(_EDGE_BUILDERS, labels)
        post_edges_df = post_edges(self._tables["sentences"]).distinct()
        other_labels = tuple(label for label in labels if label not in POST_EDGE_LABELS)
        return (
            union_all([post_edges_df, self._build(_EDGE_BUILDERS, other_labels)])
            if other_labels
            else post_edges_df
        )

    def _build(
        self, builders: dict[str, tuple[str, Builder]], labels: tuple[str, ...]
    ) -> DataFrame:
        if unknown := set(labels) - set(builders):
            raise ValueError(
                f"The tables give only {sorted(builders)}, not {sorted(unknown)}"
            )
        selected_builders = [builders[label] for label in labels or builders]
        return union_all(
            build(self._tables[table]) for table, build in selected_builders
        )


def _origin_struct(time_col: str, **tiebreakers: str) -> Column:
    source_cols = {"time": time_col, **tiebreakers}
    return struct(
        *[
            (col(source_cols[f.name]) if f.name in source_cols else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schemas.ORIGIN.fields
        ]
    )


def _latest_sentiment(
    tags: DataFrame, key_cols: list[str], origin: Column
) -> DataFrame:
    df = tags.select(*key_cols, origin.alias("origin"), col("sentiment").cast("double"))
    return max_per_key(df, key_cols, ["origin", "sentiment"])


def _build_vertices(label: str, df: DataFrame, *keys: str) -> DataFrame:
    return df.select(
        vertex_id(label, *keys).alias("id"), lit(label).alias("label"), "*"
    )


def _build_edges(
    label: str, df: DataFrame, src_keys: list[str], dst_keys: list[str]
) -> DataFrame:
    src_label, dst_label = EDGE_ENDPOINT_LABELS[label]
    properties = [name for name in df.columns if name not in src_keys + dst_keys]
    return df.select(
        vertex_id(src_label, *src_keys).alias("src"),
        vertex_id(dst_label, *dst_keys).alias("dst"),
        lit(label).alias("label"),
        *properties,
    )
