"""Topic discovery by community detection on the tag co-occurrence graph.

Two tags share an edge if they co-occur in posts significantly more often than chance. The graph's
communities form the topic cores, and a rarer tag is then assigned to the core that dominates most of
its posts. The remaining repeated tags are assigned to the topic they have the strongest affinity for.
A word that is spread evenly across topics stays unassigned, however frequent it is.

Unlike a fixed-vocabulary topic model, this never holds a matrix of all tags on one machine, and
it determines the number of topics automatically.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    log,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tenorline import schemas
from tenorline.operators.clusters import communities
from tenorline.operators.cooccurrence import MIN_SHARED, Cooccurrence
from tenorline.operators.joins import JoinSide
from tenorline.operators.ranking import top_per_group
from tenorline.runtime import checkpoint

ASSIGNMENT_SCHEMA = schemas.struct(tag=schemas.STRING, group=schemas.STRING)
NO_TOPIC = "(no topic)"
# With enough posts even a weak association is significant, so an edge also needs a minimum lift.
MIN_LIFT = 3.0
# A community with a single edge may still be spurious.
MIN_CORE_TAGS = 3
# Minimum ratio of a tag's frequency within a topic to its overall frequency.
MIN_AFFINITY = 1.5
# Newly assigned tags give more posts a topic, which lets the next pass assign further tags.
AFFINITY_PASSES = 2


def assign_topics(tags: DataFrame, min_lift: float = MIN_LIFT) -> DataFrame:
    """Return each ``tag`` that belongs to a topic, with its ``group``. Generic and isolated tags are omitted."""
    cooccurrence = Cooccurrence(_deduplicate_sentences(tags), ["tweetid"])
    edges = checkpoint(_build_cooccurrence_edges(cooccurrence, min_lift))
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    core_communities = communities(nodes, edges).filter(col("members") >= MIN_CORE_TAGS)
    core_tags = JoinSide(core_communities.select(col("node").alias("tag"), "group"))
    assignments = JoinSide(
        core_tags.rows.unionByName(_assign_by_majority(cooccurrence, core_tags))
    )
    for _ in range(AFFINITY_PASSES):
        assignments = JoinSide(
            assignments.rows.unionByName(_assign_by_affinity(cooccurrence, assignments))
        )
    return assignments.rows


def describe_topics(
    tags: DataFrame, assignments: DataFrame, num_top_tags: int = 8
) -> DataFrame:
    """Return each topic's name (its most frequent tag), top tags, tag count, volume and mean sentiment.

    Rows with an unassigned tag are grouped under ``NO_TOPIC``, so ``hits`` sums to the input row count.
    """
    topic_lookup = JoinSide(assignments)

    def with_topic_group(df: DataFrame) -> DataFrame:
        return topic_lookup.joined_to(df, ["tag"], "left").withColumn(
            "group", coalesce("group", lit(""))
        )

    topic_stats = (
        with_topic_group(tags.select("tag", "tweetid", "sentiment"))
        .groupBy("group")
        .agg(
            count_distinct("tweetid").alias("posts"),
            count("*").alias("hits"),
            avg("sentiment").alias("mean_sentiment"),
        )
    )
    tag_counts = with_topic_group(tags.groupBy("tag").count())
    top_tags = (
        top_per_group(tag_counts, ["group"], [desc("count"), "tag"], num_top_tags)
        .groupBy("group")
        .agg(sort_array(collect_list(struct("rank_no", "tag")))["tag"].alias("leading"))
    )
    topic_sizes = tag_counts.groupBy("group").agg(count("*").alias("tags"))
    topic_name = when(col("group") == "", NO_TOPIC).otherwise(col("leading")[0])
    return (
        top_tags.join(topic_sizes, "group")
        .join(topic_stats, "group")
        .select(
            topic_name.alias("topic"),
            array_join("leading", " ").alias("top_tags"),
            "tags",
            "posts",
            "hits",
            "mean_sentiment",
        )
    )


def _deduplicate_sentences(tags: DataFrame) -> DataFrame:
    """Keep the tags of each sentence's first occurrence, so a widely reposted sentence cannot form its own topic."""
    sentence_key = ["tweetid", "sentence_line"]
    sentence_tags = tags.select(*sentence_key, "tag").distinct()
    # Exclude @mentions from the fingerprint: a repost differs from its source only in the leading handle.
    fingerprint = bit_xor(when(~col("tag").startswith("@"), xxhash64("tag")))
    fingerprints = sentence_tags.groupBy(sentence_key).agg(fingerprint.alias("wording"))
    first_occurrences = (
        fingerprints.groupBy("wording")
        .agg(F.min(struct(*sentence_key)).alias("first"))
        .select("first.*")
    )
    return sentence_tags.join(first_occurrences, sentence_key, "left_semi")


def _build_cooccurrence_edges(cooccurrence: Cooccurrence, min_lift: float) -> DataFrame:
    """Return the tag pairs that pass a log-likelihood ratio test (Dunning, 1993) as edges weighted by shared posts."""
    shared_posts = col("shared")
    lift = col("lift")
    log_likelihood_ratio = 2 * shared_posts * (log(lift) - 1 + 1 / lift)
    # Every tag is tested against all others; this threshold admits fewer than one false positive edge per tag.
    threshold = 2 * math.log(max(cooccurrence.counts.count, 1))
    significant_pairs = cooccurrence.pairs().filter(
        (lift >= min_lift) & (log_likelihood_ratio >= threshold)
    )
    return significant_pairs.select("tag", "related_tag", "shared").toDF(
        "src", "dst", "weight"
    )


def _assign_by_majority(cooccurrence: Cooccurrence, core_tags: JoinSide) -> DataFrame:
    """Assign each non-core tag to the topic that contains the majority of its posts, if any."""
    tag_topic_counts = _count_posts_by_topic(
        cooccurrence, core_tags, _assign_post_topics(cooccurrence, core_tags)
    )
    return tag_topic_counts.filter(
        (col("count") >= MIN_SHARED) & (2 * col("count") > col("own"))
    ).select("tag", "group")


def _assign_by_affinity(cooccurrence: Cooccurrence, assignments: JoinSide) -> DataFrame:
    """Assign each remaining tag to the topic where its post count most exceeds the expected count, skipping ties."""
    post_topics = _assign_post_topics(cooccurrence, assignments)
    topic_shares = JoinSide(
        post_topics.rows.groupBy("group").agg(
            (count("*") / max(post_topics.count, 1)).alias("share")
        )
    )
    tag_topic_counts = topic_shares.joined_to(
        _count_posts_by_topic(cooccurrence, assignments, post_topics), ["group"]
    )
    # Window partitions stay small: a tag has at most one row per topic.
    tag_window = Window.partitionBy("tag")
    expected_count = F.sum("count").over(tag_window) * col("share")
    affinities = tag_topic_counts.withColumns(
        {"excess": col("count") - expected_count, "lift": col("count") / expected_count}
    )
    rank = F.rank().over(tag_window.orderBy(desc("excess")))
    top_ranked = (
        affinities.filter(col("lift") >= MIN_AFFINITY)
        .withColumn("rank", rank)
        .filter(col("rank") == 1)
    )
    best_topics = top_ranked.groupBy("tag").agg(
        F.min("group").alias("group"), count("*").alias("ties")
    )
    return best_topics.filter(col("ties") == 1).drop("ties")


def _assign_post_topics(cooccurrence: Cooccurrence, assignments: JoinSide) -> JoinSide:
    """Assign each post to the most common topic among its assigned tags."""
    votes = (
        assignments.joined_to(cooccurrence.members, ["tag"])
        .groupBy("tweetid", "group")
        .count()
    )
    return JoinSide(
        top_per_group(votes, ["tweetid"], [desc("count"), "group"], 1).select(
            "tweetid", "group"
        )
    )


def _count_posts_by_topic(
    cooccurrence: Cooccurrence, assignments: JoinSide, post_topics: JoinSide
) -> DataFrame:
    """Count the posts of each unassigned repeated tag, per topic (``count``) and in total (``own``)."""
    unassigned = assignments.joined_to(cooccurrence.members, ["tag"], "left_anti")
    return cooccurrence.counts.joined_to(
        post_topics.joined_to(unassigned, ["tweetid"]).groupBy("tag", "group").count(),
        ["tag"],
    )
