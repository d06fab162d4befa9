"""Jobs that load, incrementally update and traverse the graph."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tenorline import schemas
from tenorline.functions.times import to_utc
from tenorline.operators import graph, traversals, users
from tenorline.operators.frames import union_all
from tenorline.operators.graph import TableGraph
from tenorline.operators.places import Gazetteer
from tenorline.operators.traversals import Walk
from tenorline.plans.defaults import (
    AUTHOR,
    LAST_GRAPH_LOAD,
    PUBLIC_FIGURE,
    TAG,
    YESTERDAY,
)
from tenorline.runtime import checkpoint, run_concurrently, save_table, new_scratch_path
from tenorline.sources.dataset import Dataset
from tenorline.sources.graph_store import DEFAULT_GRAPH, GraphStore
from tenorline.sources.store import Store
from tenorline.streaming.consumer import LineConsumer

WALKS = {
    "repost_flow": Walk(
        "country", ("in residesin", "out tweeted", "out retweeted", "out residesin")
    ),
    "tag_countries": Walk(
        f"tag:{TAG}",
        ("in containstag", "in containssentence", "in tweeted", "out residesin"),
    ),
    "reposted_tags": Walk(
        "user", ("in retweeted", "out containssentence", "out containstag")
    ),
}


def load_graph_vertices(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    graph_name: str = DEFAULT_GRAPH,
    out: str | None = None,
) -> DataFrame:
    """Load user, tweet, sentence and tag vertices from the sentence and tag tables and return the stored rows."""
    graph_store = _graph_store(spark, out, graph_name)
    graph_store.load_vertices(_read_table_graph(Dataset(spark, data_dir, namespace)))
    return graph_store.vertices(*graph.VERTEX_LABELS).select(schemas.VERTICES.names)


def load_graph_edges(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    graph_name: str = DEFAULT_GRAPH,
    out: str | None = None,
) -> DataFrame:
    """Load the five edge types derived from the sentence and tag tables and return the stored rows."""
    graph_store = _graph_store(spark, out, graph_name)
    graph_store.load_edges(_read_table_graph(Dataset(spark, data_dir, namespace)))
    return graph_store.edges(*graph.EDGE_LABELS).select(schemas.EDGES.names)


def reload_graph(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LAST_GRAPH_LOAD,
    graph_name: str = DEFAULT_GRAPH,
    out: str | None = None,
) -> DataFrame:
    """Merge rows at or after ``since`` into the graph and return change counts per label.

    Unless both vertices and edges are already loaded, the graph is first initialised from the older rows.
    """
    data = Dataset(spark, data_dir)
    graph_store = _graph_store(spark, out, graph_name)
    sentences = data.sentences.read()
    tags = data.tags.read()
    is_new = col("datetime") >= lit(to_utc(since))
    if not graph_store.is_loaded():
        graph_store.load(TableGraph(sentences.filter(~is_new), tags.filter(~is_new)))
    return graph_store.merge(TableGraph(sentences.filter(is_new), tags.filter(is_new)))


def load_country_edges(
    spark: SparkSession,
    data_dir: str,
    graph_name: str = DEFAULT_GRAPH,
    out: str | None = None,
) -> DataFrame:
    """Load country vertices and ``residesin`` edges, and return each author with their country.

    Only an author's latest location is used, so edges from earlier runs are overwritten.
    """
    data = Dataset(spark, data_dir)
    graph_store = _graph_store(spark, out, graph_name)
    latest_locations = users.latest_locations(data.sentences.read())
    geocoded = Gazetteer(data.place_names.read()).with_country(
        latest_locations, "countryname"
    )
    user_countries = checkpoint(
        geocoded.filter(col("countryname").isNotNull()).select("userid", "countryname")
    )
    run_concurrently(
        spark,
        lambda: graph_store.vertex_table.replace_partitions(
            graph.country_vertices(user_countries), ["country"]
        ),
        lambda: graph_store.edge_table.replace_partitions(
            graph.residesin_edges(user_countries), ["residesin"]
        ),
    )
    return user_countries


def load_retweet_edges(
    spark: SparkSession,
    data_dir: str,
    graph_name: str = DEFAULT_GRAPH,
    out: str | None = None,
) -> DataFrame:
    """Upsert ``retweeted`` edges and any missing user vertices, and return each repost with its original author."""
    graph_store = _graph_store(spark, out, graph_name)
    reposts = checkpoint(users.reposts(Dataset(spark, data_dir).sentences.read()))
    missing_users = graph.stub_user_vertices(reposts).join(
        graph_store.vertices("user"), "id", "left_anti"
    )
    graph_store.upsert(missing_users, graph.retweeted_edges(reposts))
    return reposts


def walk_stored_graph(
    spark: SparkSession,
    data_dir: str,
    walks: Mapping[str, Walk] | None = None,
    graph_name: str = DEFAULT_GRAPH,
    out: str | None = None,
) -> DataFrame:
    """Load the full graph, including countries and reposts, and count each walk's paths in the stored graph."""
    walks, out = walks or WALKS, out or new_scratch_path(spark, "graphs")
    graph_store = GraphStore(spark, out, graph_name)
    graph_store.load(_read_table_graph(Dataset(spark, data_dir)))
    with graph_store.bounded_tasks():
        load_country_edges(spark, data_dir, graph_name, out)
        load_retweet_edges(spark, data_dir, graph_name, out)
        graph_store.compact()
        results = run_concurrently(
            spark,
            *[
                lambda walk=walk: save_table(
                    traversals.paths_between(graph_store, walk)
                )
                for walk in walks.values()
            ],
        )
    return union_all(
        paths.select(lit(name).alias("walk"), "*")
        for name, paths in zip(walks, results)
    )


def lines_to_graph_rankings(
    spark: SparkSession,
    data_dir: str,
    userid: str = AUTHOR,
    tag: str = TAG,
    out: str | None = None,
) -> DataFrame:
    """Run the pipeline end to end: merge scored lines into the store, load the graph and compute three rankings."""
    data = Dataset(spark, data_dir)
    out = out or new_scratch_path(spark, "flow")
    store = Store(spark, f"{out}/store")
    graph_store = GraphStore(spark, f"{out}/graphs")
    store.load(data.sentences.read(), data.tags.read())
    LineConsumer(store).backfill(data.scored_lines.read())
    graph_store.load(TableGraph(store.sentences.read(), store.tags.read()))

    ranking_queries = {
        "most_active_users": lambda: traversals.most_active_users(graph_store),
        "top_tags_for_user": lambda: traversals.top_tags_for_user(graph_store, userid),
        "top_users_for_tag": lambda: traversals.top_users_for_tag(graph_store, tag),
    }
    return union_all(
        ranking.select(
            lit(name).alias("ranking"), "rank_no", "entry", col("paths").alias("total")
        )
        for name, ranking in zip(
            ranking_queries, run_concurrently(spark, *ranking_queries.values())
        )
    )


def find_vertices(
    spark: SparkSession,
    data_dir: str,
    label: str = "user",
    key: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Return the vertices with ``label`` and their properties, or only the vertex matching ``key``.

    If ``key`` or ``out`` is given, lookups use the graph store under ``out``, which is loaded first if needed.
    """
    source = (
        _load_graph_store(spark, data_dir, out)
        if key or out
        else _read_table_graph(Dataset(spark, data_dir))
    )
    vertices = traversals.find_vertices(source, label, *([key] if key else []))
    return vertices.select("id", "label", *graph.VERTEX_PROPERTIES[label])


def out_degree(spark: SparkSession, data_dir: str, label: str = "tweeted") -> DataFrame:
    """Count outgoing ``label`` edges for every vertex of the edge's source type, including zero counts."""
    degrees = traversals.out_degree(_read_table_graph(Dataset(spark, data_dir)), label)
    return degrees.withColumnRenamed("paths", "edges")


def hop_out(
    spark: SparkSession,
    data_dir: str,
    userid: str = AUTHOR,
    labels: Sequence[str] = ("tweeted", "mentions"),
    out: str | None = None,
) -> DataFrame:
    """Traverse outgoing edges with the given labels from a user; by default, find the users they mention.

    The graph under ``out`` is loaded first if needed, then queried by key.
    """
    graph_store = _load_graph_store(spark, data_dir, out)
    return traversals.walk_out(
        graph_store, traversals.find_vertices(graph_store, "user", userid), labels
    )


def hop_in(
    spark: SparkSession,
    data_dir: str,
    userid: str = PUBLIC_FIGURE,
    labels: Sequence[str] = ("mentions", "tweeted"),
    out: str | None = None,
) -> DataFrame:
    """Traverse incoming edges with the given labels from a user; by default, find the users who mention them.

    The graph under ``out`` is loaded first if needed, then queried by key.
    """
    graph_store = _load_graph_store(spark, data_dir, out)
    return traversals.walk_in(
        graph_store, traversals.find_vertices(graph_store, "user", userid), labels
    )


def neighbourhood_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge incident to a neighbour of a post, with the number of paths ending in that edge."""
    return traversals.neighbourhood_edges(_read_table_graph(Dataset(spark, data_dir)))


def check_graph_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dangling edges and isolated vertices per label."""
    return traversals.integrity_problems(_read_table_graph(Dataset(spark, data_dir)))


def negative_sentences_in_period(
    spark: SparkSession, data_dir: str, day: date = YESTERDAY, at_most: float = -0.5
) -> DataFrame:
    """Return sentences with sentiment at or below ``at_most`` from posts created on the given UTC day."""
    data = Dataset(spark, data_dir)
    day_graph = traversals.graph_of_day(data.sentences.read(), data.tags.read(), day)
    return traversals.negative_sentences(day_graph, day, at_most)


def _read_table_graph(data: Dataset) -> TableGraph:
    return TableGraph(data.sentences.read(), data.tags.read())


def _graph_store(spark: SparkSession, out: str | None, name: str) -> GraphStore:
    return GraphStore(spark, out or new_scratch_path(spark, "graphs"), name)


def _load_graph_store(
    spark: SparkSession, data_dir: str, out: str | None
) -> GraphStore:
    graph_store = _graph_store(spark, out, DEFAULT_GRAPH)
    if graph_store.is_loaded():
        graph_store.index()
    else:
        graph_store.load(_read_table_graph(Dataset(spark, data_dir)))
    return graph_store
