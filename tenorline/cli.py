"""Command-line interface: ``python -m tenorline``, or ``spark-submit tenorline/__main__.py`` on a cluster."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tenorline import schemas
from tenorline.functions.search import MATCH_ALL
from tenorline.functions.times import TimeRange
from tenorline.learning.boundaries import SentenceSplitter
from tenorline.learning.classifier import SentimentClassifier
from tenorline.learning.model_scorer import ModelScorer
from tenorline.learning.outside_model import ExternalModel, make_import_loader
from tenorline.operators.graph import TableGraph
from tenorline.operators.paging import Cursor, fetch_page
from tenorline.operators.phrases import PhraseScorer
from tenorline.operators.scoring import LexiconScorer, PostScorer
from tenorline.operators.traversals import Walk, paths_between
from tenorline.plans import (
    dashboard,
    feed,
    graph,
    ingest,
    learning,
    live,
    people,
    tags,
    upkeep,
)
from tenorline.plans.defaults import SPAN
from tenorline.runtime import build_session
from tenorline.sources import landed
from tenorline.sources.dataset import ParquetTable
from tenorline.sources.english_words import english_lexicon
from tenorline.sources.graph_store import DEFAULT_GRAPH, GraphStore
from tenorline.sources.store import DEFAULT_NAMESPACE, Store
from tenorline.streaming.arrivals import ArrivalCounts
from tenorline.streaming.consumer import FeedConsumer, LineConsumer, stream_lines
from tenorline.streaming.job import DEFAULT_INTERVAL, StreamingJob
from tenorline.streaming.ledger import BatchAuditLog
from tenorline.streaming.live_histogram import LiveHistogram
from tenorline.streaming.live_panels import LivePanels
from tenorline.streaming.producer import MODES, SAMPLE_RATE, Producer

_JOB_MODULES = (feed, ingest, dashboard, graph, people, tags, upkeep, live, learning)

# Parsers for option values, keyed by the type annotation of the job parameter.
_OPTION_PARSERS: dict[Any, Callable[[str], Any]] = {
    int: int,
    float: float,
    bool: lambda text: text.lower() in ("true", "yes", "1"),
    date: date.fromisoformat,
    datetime: lambda text: (
        datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    ),
    Sequence[str]: lambda text: text.split(","),
    Sequence[str] | None: lambda text: text.split(",") if text else None,
    Mapping[str, float]: json.loads,
    tuple[date, date]
    | None: lambda text: tuple(map(date.fromisoformat, text.split(","))),
}


def discover_jobs() -> dict[str, Callable]:
    """Return the package's public ``job(spark, data_dir)`` functions, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_job_options(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into keyword arguments for ``job``. ``now`` defaults to the current time."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    options = {"now": datetime.now(UTC)} if "now" in parameters else {}
    for assignment in assignments:
        name, separator, raw_value = assignment.partition("=")
        if not separator or name not in parameters:
            raise SystemExit(
                f"{job.__name__} takes name=value with a name among {list(parameters)}"
            )
        options[name] = _OPTION_PARSERS.get(parameters[name].annotation, str)(raw_value)
    return options


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is _produce and args.mode == "terms" and not args.terms:
        parser.error("--terms is required in mode 'terms'")
    args.command(args)


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    job = discover_jobs().get(args.job)
    if job is None:
        raise SystemExit(f"There is no job {args.job!r}; 'jobs' lists them.")
    options = parse_job_options(job, args.options)
    _save_or_show(job(_get_session(args), args.data_dir, **options), args)


def _produce(args: argparse.Namespace) -> None:
    spark = _get_session(args)
    terms = spark.createDataFrame(
        [(term,) for term in args.terms or ()], schemas.TRACKED_TERMS
    )
    if args.format == "json":
        source = landed.read_messages(spark, args.source, streaming=True)
    else:
        source = ParquetTable(spark, args.source, schemas.RAW_POSTS).stream()
    _run_stream(
        Producer(
            spark,
            args.out,
            _scorer(spark, args),
            args.mode,
            terms,
            args.languages,
            args.rate,
        ),
        source,
        args,
    )


def _consume(args: argparse.Namespace) -> None:
    spark = _get_session(args)
    store = Store(spark, args.root, args.namespace, args.keep_retired)
    view_factories = [
        (args.panels, lambda: LivePanels(store, args.span, args.search)),
        (args.histogram, lambda: LiveHistogram(store)),
        (args.ledger, lambda: BatchAuditLog(store)),
        (args.arrivals, lambda: ArrivalCounts(store)),
    ]
    consumer = LineConsumer(
        store,
        views=[factory() for enabled, factory in view_factories if enabled],
        max_growth=args.max_growth,
    )
    _run_stream(
        consumer,
        stream_lines(spark, args.source, args.format, args.files_per_batch),
        args,
    )


def _follow_feed(args: argparse.Namespace) -> None:
    spark = _get_session(args)
    consumer = FeedConsumer(
        Store(spark, args.root, args.namespace, args.keep_retired), _scorer(spark, args)
    )
    _run_stream(
        consumer, landed.read_messages(spark, args.source, streaming=True), args
    )


def _walk(args: argparse.Namespace) -> None:
    _save_or_show(
        paths_between(
            GraphStore(_get_session(args), args.graphs, args.graph),
            Walk(args.start, args.steps),
        ),
        args,
    )


def _sql(args: argparse.Namespace) -> None:
    spark = _get_session(args)
    Store(spark, args.root, args.namespace).register_views()
    _save_or_show(spark.sql(args.statement), args)


def _page(args: argparse.Namespace) -> None:
    store = Store(_get_session(args), args.root, args.namespace)
    page = fetch_page(
        store.tags,
        args.search,
        TimeRange.relative(args.now, args.span),
        args.rows,
        args.cursor,
    )
    _save_or_show(page.rows, args)
    if page.next_cursor:
        print(page.next_cursor.token())


def _scorer(spark: SparkSession, args: argparse.Namespace) -> PostScorer:
    splitter = SentenceSplitter.load(spark, args.splitter) if args.splitter else None
    if args.model:
        return ModelScorer(ExternalModel(make_import_loader(args.model)), splitter)
    if args.classifier:
        return ModelScorer(SentimentClassifier.load(spark, args.classifier), splitter)
    lexicon = (
        ParquetTable(spark, args.lexicon, schemas.LEXICON).read()
        if args.lexicon
        else english_lexicon(spark)
    )
    if args.phrases:
        return ModelScorer(PhraseScorer(lexicon), splitter)
    return (
        ModelScorer(LexiconScorer(lexicon), splitter)
        if splitter
        else LexiconScorer(lexicon)
    )


def _run_stream(job: StreamingJob, source: DataFrame, args: argparse.Namespace) -> None:
    if args.interval is None:
        job.catch_up(source)
    else:
        job.start(source, args.interval).awaitTermination()


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


def _load_graph(args: argparse.Namespace) -> None:
    spark = _get_session(args)
    store = Store(spark, args.root, args.namespace)
    GraphStore(spark, args.graphs, args.graph).load(
        TableGraph(store.sentences.read(), store.tags.read())
    )


def _rebucket(args: argparse.Namespace) -> None:
    Store(_get_session(args), args.root, args.namespace).rebucket(args.buckets)


def _compact(args: argparse.Namespace) -> None:
    store = Store(_get_session(args), args.root, args.namespace)
    store.compact()
    for table in (store.sentences, store.tags, store.quarantine):
        for folder in table.retired_folders():
            print(folder)


def _get_session(args: argparse.Namespace) -> SparkSession:
    return build_session(master=args.master)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tenorline", description="Sentiment analytics for short posts."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        return subparser

    def add_store_args(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--root", required=True, help="the folder that holds the namespaces"
        )
        subparser.add_argument("--namespace", default=DEFAULT_NAMESPACE)

    def add_retention_args(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--keep-retired",
            type=int,
            metavar="N",
            help="remove this run's replaced folders after N more compactions",
        )

    def add_stream_args(
        subparser: argparse.ArgumentParser, formats: Sequence[str]
    ) -> None:
        subparser.add_argument(
            "--source", required=True, help="the folder in which the input lands"
        )
        subparser.add_argument("--format", choices=formats, default=formats[0])
        subparser.add_argument(
            "--interval", default=DEFAULT_INTERVAL, help="the time between batches"
        )
        subparser.add_argument(
            "--once",
            dest="interval",
            action="store_const",
            const=None,
            help="catch up, then stop",
        )

    def add_scorer_args(subparser: argparse.ArgumentParser) -> None:
        model_group = subparser.add_mutually_exclusive_group()
        model_group.add_argument(
            "--lexicon",
            help="a Parquet word list; otherwise a small English one is used",
        )
        model_group.add_argument(
            "--model", help="the loader of your own model, as package.module:function"
        )
        model_group.add_argument(
            "--classifier", help="the folder of a trained sentence classifier"
        )
        subparser.add_argument(
            "--phrases",
            action="store_true",
            help="match the word list's phrases and emoticons too",
        )
        subparser.add_argument(
            "--splitter", help="the folder of a trained sentence splitter"
        )

    def add_output_args(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--save",
            help="a new folder for the result as Parquet; otherwise it is shown",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )

    def add_graph_args(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--graphs", required=True, help="the folder that holds the graphs"
        )
        subparser.add_argument(
            "--graph", default=DEFAULT_GRAPH, help="the graph's name"
        )

    def parse_comma_separated(text: str) -> list[str]:
        return text.split(",")

    add_command("jobs", _list_jobs, "List the jobs that 'run' can start.")

    run_parser = add_command(
        "run", _run, "Run one job on a data folder or on a namespace of a store."
    )
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "options", nargs="*", metavar="name=value", help="the job's keyword arguments"
    )
    add_output_args(run_parser)

    produce_parser = add_command(
        "produce", _produce, "Follow raw posts and publish scored lines."
    )
    add_stream_args(produce_parser, ("json", "parquet"))
    produce_parser.add_argument(
        "--out",
        required=True,
        help="the folder for the lines, the rejects and progress",
    )
    produce_parser.add_argument("--mode", choices=MODES, default=MODES[0])
    produce_parser.add_argument(
        "--terms",
        type=parse_comma_separated,
        help="the terms to track, comma separated",
    )
    produce_parser.add_argument(
        "--languages",
        type=parse_comma_separated,
        help="the languages to keep, comma separated",
    )
    produce_parser.add_argument(
        "--rate",
        type=float,
        default=SAMPLE_RATE,
        help="the share kept in mode 'sample'",
    )
    add_scorer_args(produce_parser)

    consume_parser = add_command(
        "consume", _consume, "Follow scored lines and upsert them into a store."
    )
    add_stream_args(consume_parser, ("text", "parquet"))
    add_store_args(consume_parser)
    consume_parser.add_argument(
        "--files-per-batch", type=int, help="a limit for working off a backlog"
    )
    consume_parser.add_argument(
        "--panels", action="store_true", help="publish the dashboard after every batch"
    )
    consume_parser.add_argument(
        "--search", default=MATCH_ALL, help="the search that the panels show"
    )
    consume_parser.add_argument(
        "--span", default=SPAN, help="how far back the panels look, such as 15m or 7d"
    )
    consume_parser.add_argument(
        "--histogram",
        action="store_true",
        help="keep the ten-minute counts of tag rows",
    )
    consume_parser.add_argument(
        "--ledger", action="store_true", help="record what each batch did to each table"
    )
    consume_parser.add_argument(
        "--arrivals",
        action="store_true",
        help="count what arrives in every ten seconds",
    )
    consume_parser.add_argument(
        "--max-growth",
        type=float,
        help="compact when upserts reach this share of their days",
    )
    add_retention_args(consume_parser)

    feed_parser = add_command(
        "follow-feed",
        _follow_feed,
        "Follow a JSON feed straight into a store, with its delete notices.",
    )
    add_stream_args(feed_parser, ("json",))
    add_store_args(feed_parser)
    add_scorer_args(feed_parser)
    add_retention_args(feed_parser)

    sql_parser = add_command(
        "sql", _sql, "Query a store's <namespace>_sentences and <namespace>_tags."
    )
    add_store_args(sql_parser)
    sql_parser.add_argument("statement")
    add_output_args(sql_parser)

    page_parser = add_command(
        "page",
        _page,
        "Fetch the next hits of a search, newest first; print the cursor after them.",
    )
    add_store_args(page_parser)
    page_parser.add_argument("--search", default=MATCH_ALL)
    page_parser.add_argument(
        "--span", default=SPAN, help="how far back to look, such as 15m or 7d"
    )
    page_parser.add_argument(
        "--now",
        type=_OPTION_PARSERS[datetime],
        default="now",
        help="the moment to look back from",
    )
    page_parser.add_argument(
        "--cursor", type=Cursor.from_token, help="what the page before printed"
    )
    add_output_args(page_parser)

    load_parser = add_command(
        "load-graph", _load_graph, "Build a graph from the tables of a store."
    )
    add_store_args(load_parser)
    add_graph_args(load_parser)

    walk_parser = add_command(
        "walk", _walk, "Count the paths of a walk in a stored graph."
    )
    add_graph_args(walk_parser)
    walk_parser.add_argument(
        "start", help="a vertex label such as country, or one vertex such as tag:tea"
    )
    walk_parser.add_argument(
        "steps",
        nargs="+",
        metavar="step",
        help="a direction and an edge label, such as 'in residesin'",
    )
    add_output_args(walk_parser)

    rebucket_parser = add_command(
        "rebucket",
        _rebucket,
        "Give a stopped store's tables as many buckets as they now need.",
    )
    add_store_args(rebucket_parser)
    rebucket_parser.add_argument(
        "--buckets", type=int, help="this many a day, whatever the tables' size"
    )

    add_store_args(
        add_command(
            "compact",
            _compact,
            "Settle a stopped store's upserts; print the folders now unused.",
        )
    )
    return parser
