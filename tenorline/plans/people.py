"""User analytics jobs: posting activity, vocabulary, interactions and social graph structure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tenorline.operators import clusters, influence, users, vocabulary
from tenorline.plans.defaults import AUTHOR, PUBLIC_FIGURE, TAG
from tenorline.runtime import checkpoint
from tenorline.sources.dataset import Dataset


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by post count."""
    return users.rank_users_by_posts(_read_sentences(spark, data_dir))


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's posts, the posts that mention them and the replies they received."""
    return users.degrees(_read_sentences(spark, data_dir))


def explode_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct (post, mentioned user) pair."""
    return users.mentions(_read_sentences(spark, data_dir))


def user_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 25 sentences per author, in the sentence table's declared sort order."""
    return users.timelines(_read_sentences(spark, data_dir))


def user_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mention and reply counts, mean sentiment and reciprocity per (author, recipient) pair."""
    return users.interactions(_read_sentences(spark, data_dir))


def sentiment_toward_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the distinct author count and sentiment of the mentions and replies each user receives."""
    return users.sentiment_by_recipient(_read_sentences(spark, data_dir))


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each post as positive, negative, mixed, neutral or unscored."""
    return users.classify_post_sentiment(_read_sentences(spark, data_dir))


def top_tags_for_user(
    spark: SparkSession, data_dir: str, userid: str = AUTHOR
) -> DataFrame:
    """Return the top ten tags for ``userid`` by sentence count."""
    return vocabulary.top_tags_for_user(*_tables(spark, data_dir), userid)


def top_users_for_tag(spark: SparkSession, data_dir: str, tag: str = TAG) -> DataFrame:
    """Return the top ten users of ``tag`` by sentence count."""
    return vocabulary.top_users_for_tag(*_tables(spark, data_dir), tag)


def top_tags_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags for each user."""
    return vocabulary.top_tags_per_user(*_tables(spark, data_dir))


def top_users_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users of each tag."""
    return vocabulary.top_users_per_tag(*_tables(spark, data_dir))


def top_tags_about_user(
    spark: SparkSession, data_dir: str, userid: str = PUBLIC_FIGURE
) -> DataFrame:
    """Return the top ten tags, with their mean sentiment, in posts that mention or reply to ``userid``."""
    return vocabulary.top_tags_about_user(*_tables(spark, data_dir), userid)


def users_with_shared_tags(
    spark: SparkSession, data_dir: str, userid: str = AUTHOR
) -> DataFrame:
    """Return the ten users most similar to ``userid`` by Jaccard similarity of their tag sets."""
    return vocabulary.similar_users(Dataset(spark, data_dir).tags.read(), userid)


def user_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank (to within 1%) and in-degree in the mention and reply graph."""
    sentences = _read_sentences(spark, data_dir)
    edges = checkpoint(users.links(sentences))
    ranks = influence.page_rank(
        edges, users.all_users(sentences).withColumn("weight", lit(1))
    )
    in_degrees = edges.groupBy(col("dst").alias("userid")).agg(
        count("*").alias("in_links")
    )
    return ranks.join(in_degrees, "userid", "left").fillna(0, ["in_links"])


def topic_influence_rank(
    spark: SparkSession, data_dir: str, tag: str = TAG, steps: int = 20
) -> DataFrame:
    """Compute influence on ``tag`` as personalized PageRank, seeded with the authors who use it."""
    sentences, tags = _tables(spark, data_dir)
    author_weights = (
        tags.filter(col("tag") == tag).groupBy("userid").agg(count("*").alias("weight"))
    )
    seeds = author_weights.join(users.all_users(sentences), "userid", "left_semi")
    return influence.page_rank_fixed_iterations(
        checkpoint(users.links(sentences)), seeds, steps
    )


def user_distances(
    spark: SparkSession, data_dir: str, userid: str = AUTHOR
) -> DataFrame:
    """Compute shortest paths from ``userid`` in the mention and reply graph.

    Returns the hop count and predecessor of each reachable user.
    """
    sentences = _read_sentences(spark, data_dir)
    return clusters.distances(
        users.links(sentences),
        users.all_users(sentences).filter(col("userid") == userid),
    )


def user_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mention and reply graph, each labeled by its minimum user ID."""
    sentences = _read_sentences(spark, data_dir)
    components = clusters.components(
        users.all_users(sentences).toDF("node"), users.undirected_links(sentences)
    )
    return components.toDF("userid", "component", "members")


def user_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who mostly interact with one another, each labeled by its minimum user ID."""
    sentences = _read_sentences(spark, data_dir)
    edges = users.undirected_links(sentences).withColumn("weight", lit(1))
    communities = clusters.communities(users.all_users(sentences).toDF("node"), edges)
    return communities.toDF("userid", "community", "members")


def _read_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).sentences.read()


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.sentences.read(), dataset.tags.read()
