"""The command line. Each command is a function that may return a table to show or save."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rookmill.functions.games import UPSET_RATING_GAP
from rookmill.operators import documents, matrices, regression
from rookmill.operators.search import DEFAULT_TOP_K, METHODS
from rookmill.plans import (
    crawling,
    fetching,
    index_patches,
    indexing,
    ingest,
    matrix_catalog,
    phrase_index,
    ranking,
    search_engine,
    upset_analysis,
)
from rookmill.plans.recrawl import apply_recrawl, make_recrawl_patch, remove_documents
from rookmill.queries.catalog import discover_queries
from rookmill.session import build_session
from rookmill.sources import filesystem, scratch
from rookmill.sources.corpus import open_corpus
from rookmill.sources.schemas import DOCUMENTS
from rookmill.sources.store import MAX_DELETED_FRACTION, Store
from rookmill.sources.tables import read_with_schema, small_table, stream_with_schema
from rookmill.streaming import corpus as corpus_streams
from rookmill.streaming.games import follow_export_lines, follow_games, open_game_counts
from rookmill.streaming.regression import start_regression_stream, open_model_store
from rookmill.streaming.search import start_search_stream, open_results_store

# For each job of the follow command: its input table, its kind of store and how it starts.
STREAMING_JOBS = {
    "counters": ("game_lines", open_game_counts, follow_export_lines),
    "hours": ("games", open_game_counts, follow_games),
    "documents": ("page_fetches", open_corpus, corpus_streams.follow_fetches),
    "links": (
        "page_fetches",
        corpus_streams.open_link_graph,
        corpus_streams.follow_links,
    ),
    "index": ("corpus_docs", open_corpus, corpus_streams.follow_documents),
}


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of tables."""
    return discover_queries()[args.name](spark, args.data_dir)


def upset_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Analyse a folder of CSV exports and save a JSON report."""
    return upset_analysis.report_upsets(
        spark, args.exports, args.reports, args.time, args.gap
    )


def upset_counters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count games, forfeits and upsets in the valid lines of CSV exports."""
    return upset_analysis.count_upsets(spark, args.exports, args.gap)


def upset_summary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Analyse a Parquet table of games."""
    return upset_analysis.summarize_upsets(spark, args.games, args.gap)


def multiply(spark: SparkSession, args: Namespace) -> DataFrame:
    """Multiply two named matrices."""
    cells = read_with_schema(spark, args.cells, "matrix_cells")
    shapes = read_with_schema(spark, args.shapes, "matrix_shapes")
    a, b = matrix_catalog.load_matrices(cells, shapes, args.left, args.right)
    return matrices.multiply_sparse(a, b) if args.sparse else matrices.multiply(a, b)


def fit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a linear model by least squares."""
    return regression.fit_linear(
        spark.read.parquet(args.table), args.features, args.label
    ).to_table(spark)


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a table with a saved model, or measure the model's cost against a label."""
    model = regression.LinearModel.from_table(spark.read.parquet(args.model))
    rows = spark.read.parquet(args.table)
    if args.cost_against:
        return model.cost(rows, args.cost_against)
    return rows.withColumn("prediction", model.prediction())


def load(spark: SparkSession, args: Namespace) -> None:
    """Load existing document and link tables into a corpus."""
    tables = read_with_schema(spark, args.documents, "corpus_docs"), read_with_schema(
        spark, args.links, "doc_links"
    )
    ingest.load_corpus(open_corpus(spark, args.corpus), *tables)


def crawl(spark: SparkSession, args: Namespace) -> None:
    """Crawl from start URLs and add the pages and their links to a corpus."""
    crawling.crawl_into_corpus(
        *_load_crawl_inputs(spark, args),
        args.depth,
        args.budget,
        not args.all_links,
        args.journal,
    )


def index(spark: SparkSession, args: Namespace) -> None:
    """Index the waiting documents of a corpus, or rebuild its index."""
    corpus = _open_existing_corpus(spark, args.corpus)
    if args.rebuild:
        indexing.build_index(corpus, statistics=args.rebuild)
    else:
        indexing.update_index(corpus)


def rank(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute PageRank, write it to the documents and list the highest ranks."""
    corpus = _open_existing_corpus(spark, args.corpus)
    limits = {
        name: getattr(args, name) for name in ("damping", "tolerance", "max_iterations")
    }
    job = (
        ranking.rank_by_vertex_program
        if args.vertex_program
        else ranking.rank_by_power_iteration
    )
    job(corpus, **{name: value for name, value in limits.items() if value is not None})
    return documents.get_top_ranked_documents(corpus.read("documents"))


def build(spark: SparkSession, args: Namespace) -> None:
    """Crawl, index and rank a corpus, skipping the stages that are done."""
    search_engine.run_pipeline(
        *_load_crawl_inputs(spark, args), args.depth, args.budget
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Bring a corpus up to date with a new batch of fetches."""
    fetches = read_with_schema(spark, args.fetches, "page_fetches")
    search_engine.refresh_corpus(_open_existing_corpus(spark, args.corpus), fetches)


def recrawl(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the refetched documents of a corpus and delete those whose page is gone."""
    fetches = read_with_schema(spark, args.fetches, "page_fetches")
    return apply_recrawl(_open_existing_corpus(spark, args.corpus), fetches)


def remove(spark: SparkSession, args: Namespace) -> None:
    """Delete documents from a corpus by their ids, with their links and postings."""
    ids = small_table(spark, zip(args.ids), "id bigint")
    print(
        f"removed: {remove_documents(_open_existing_corpus(spark, args.corpus), ids)}"
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the tables of a corpus that hold many deleted rows, and list the unused folders."""
    corpus = _open_existing_corpus(spark, args.corpus)
    print(f"rewritten: {', '.join(corpus.compact_worn(args.dead_share)) or 'nothing'}")
    for folder in corpus.unlisted_folders():
        print(f"unused: {folder}")


def copy_index(spark: SparkSession, args: Namespace) -> None:
    """Save the index of a corpus on its own, to be kept current by patches."""
    index_patches.copy_index(
        _open_existing_corpus(spark, args.corpus).snapshot(), args.copy
    )


def make_patch(spark: SparkSession, args: Namespace) -> None:
    """Publish the postings that a recrawl would change. Do this before the recrawl itself."""
    corpus = _open_existing_corpus(spark, args.corpus).snapshot()
    patch = make_recrawl_patch(
        corpus, read_with_schema(spark, args.fetches, "page_fetches")
    )
    index_patches.write_patch(patch, args.patch)


def apply_patch(spark: SparkSession, args: Namespace) -> None:
    """Apply a published patch to a copy of an index."""
    if not filesystem.exists(spark, args.copy):
        raise SystemExit(f"there is no index in {args.copy}; start one with copy-index")
    patch = index_patches.read_patch(spark, args.patch)
    index_patches.apply_patch(index_patches.open_index(spark, args.copy), patch)


def suggest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Correct the spelling of one text or of a table of requests by the words of a corpus."""
    index = _open_existing_corpus(spark, args.corpus, index_patches.open_index)
    stored = indexing.read_index(index.snapshot())
    asked = (
        read_with_schema(spark, args.requests, "search_log")
        if args.requests
        else args.text
    )
    return search_engine.suggest_corrections(stored, asked)


def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search a corpus for one text or for a table of requests."""
    corpus = _open_existing_corpus(spark, args.corpus)
    if args.requests:
        return search_engine.search_corpus(
            corpus, read_with_schema(spark, args.requests, "search_log")
        )
    hits = search_engine.search_corpus(
        corpus, args.text, method=args.method, top_k=args.top_k
    )
    return hits.drop("query_id").orderBy("hit_rank")


def index_phrases(spark: SparkSession, args: Namespace) -> None:
    """Add, replace and remove documents in an index of word positions."""
    changed = small_table(spark, [], DOCUMENTS)
    if args.documents:
        changed = read_with_schema(spark, args.documents, "corpus_docs")
    store = phrase_index.open_phrase_index(spark, args.index)
    removed = small_table(spark, zip(args.remove), "id bigint")
    phrase_index.update_phrase_index(store, changed, removed)


def phrase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search an index of word positions for one phrase or for a table of requests."""
    if not filesystem.exists(spark, args.index):
        raise SystemExit(
            f"there is no index in {args.index}; start one with index-phrases"
        )
    store = phrase_index.open_phrase_index(spark, args.index)
    if args.requests:
        return phrase_index.find_phrases(
            store, read_with_schema(spark, args.requests, "search_log")
        )
    hits = phrase_index.find_phrases(store, args.text, args.top_k)
    return hits.drop("query_id").orderBy("hit_rank")


def status(spark: SparkSession, args: Namespace) -> None:
    """Print the size of a corpus and the stages that it has been through."""
    corpus = _open_existing_corpus(spark, args.corpus)
    facts = (
        search_engine.get_statistics(corpus).asDict()
        | search_engine.get_readiness(corpus).asDict()
    )
    for name, value in facts.items():
        print(f"{name}: {value}")


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored result current while Parquet files arrive in a folder."""
    table, open_store, start = STREAMING_JOBS[args.job]
    stream = stream_with_schema(spark, args.folder, table)
    start(stream, open_store(spark, args.store), args.every).awaitTermination()


def follow_search(spark: SparkSession, args: Namespace) -> None:
    """Answer the search requests that arrive in a folder, against a corpus as it is now."""
    corpus = _open_existing_corpus(spark, args.corpus).snapshot()
    start_search_stream(
        stream_with_schema(spark, args.folder, "search_log"),
        indexing.read_index(corpus),
        corpus.read("documents"),
        open_results_store(spark, args.store),
        args.every,
    ).awaitTermination()


def follow_fit(spark: SparkSession, args: Namespace) -> None:
    """Keep a linear model fitted on the observations that arrive in a folder."""
    stream = stream_with_schema(spark, args.folder, "observations")
    store = open_model_store(spark, args.store)
    start_regression_stream(
        stream, args.features, args.label, store, args.every
    ).awaitTermination()


def _open_existing_corpus(
    spark: SparkSession, path: str, opener: Callable = open_corpus
) -> Store:
    if not filesystem.exists(spark, path):
        raise SystemExit(
            f"there is no corpus in {path}; start one with load, crawl or build"
        )
    return opener(spark, path)


def _load_crawl_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[Store, DataFrame, crawling.PageSource]:
    if args.live:
        policy = fetching.FetchPolicy(args.user_agent, args.timeout, args.delay)
        source = fetching.LivePageSource(
            fetching.open_fetch_log(spark, args.live), policy
        )
    else:
        source = crawling.StoredPageSource(
            read_with_schema(spark, args.fetches, "page_fetches")
        )
    return (
        open_corpus(spark, args.corpus),
        read_with_schema(spark, args.start_urls, "start_urls"),
        source,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rookmill")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, *positionals: str) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for positional in positionals:
            command.add_argument(positional)
        command.add_argument(
            "--output", help="save a result as Parquet in this new folder"
        )
        return command

    command = add(query)
    command.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    command.add_argument("data_dir")

    report = add(upset_report, "exports", "reports")
    report.add_argument(
        "--time", type=datetime.fromisoformat, help="report time (default: now)"
    )
    for command in (
        report,
        add(upset_counters, "exports"),
        add(upset_summary, "games"),
    ):
        command.add_argument(
            "--gap", type=int, default=UPSET_RATING_GAP, help="rating gap of an upset"
        )

    command = add(multiply, "cells", "shapes", "left", "right")
    command.add_argument(
        "--sparse", action="store_true", help="leave out the empty cells"
    )
    add(fit, "table", "label").add_argument("features", nargs="+")
    add(predict, "model", "table").add_argument("--cost-against", metavar="LABEL")

    add(load, "corpus", "documents", "links")
    crawler = add(crawl, "corpus", "start_urls")
    crawler.add_argument(
        "--all-links", action="store_true", help="keep links to later pages too"
    )
    crawler.add_argument(
        "--journal", help="folder from which a stopped crawl can go on"
    )
    for command in (crawler, add(build, "corpus", "start_urls")):
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--fetches", help="replay this table of fetches")
        source.add_argument(
            "--live", metavar="FOLDER", help="use HTTP and keep the answers here"
        )
        command.add_argument("--depth", type=int, default=crawling.MAX_DEPTH)
        command.add_argument("--budget", type=int, help="most URLs to visit")
        command.add_argument("--user-agent", default=fetching.FetchPolicy.user_agent)
        command.add_argument(
            "--timeout", type=float, default=fetching.FetchPolicy.timeout
        )
        command.add_argument("--delay", type=float, default=fetching.FetchPolicy.delay)

    add(index, "corpus").add_argument(
        "--rebuild",
        choices=("corpus", "batch"),
        help="start over, with these statistics",
    )
    command = add(rank, "corpus")
    command.add_argument(
        "--vertex-program", action="store_true", help="let each vertex halt alone"
    )
    command.add_argument("--damping", type=float)
    command.add_argument("--tolerance", type=float)
    command.add_argument("--max-iterations", type=int)
    add(refresh, "corpus", "fetches")
    add(recrawl, "corpus", "fetches")

    add(remove, "corpus").add_argument("ids", nargs="+", type=int)
    add(compact, "corpus").add_argument(
        "--dead-share", type=float, default=MAX_DELETED_FRACTION
    )
    add(copy_index, "corpus", "copy")
    add(make_patch, "corpus", "fetches", "patch")
    add(apply_patch, "copy", "patch")

    command = add(index_phrases, "index")
    command.add_argument(
        "documents", nargs="?", help="table of new and changed documents"
    )
    command.add_argument("--remove", nargs="+", type=int, default=[], metavar="ID")

    searcher = add(search, "corpus")
    phraser = add(phrase, "index")
    for command in (searcher, phraser, add(suggest, "corpus")):
        asked = command.add_mutually_exclusive_group(required=True)
        asked.add_argument("text", nargs="?")
        asked.add_argument("--requests", help="answer this table of requests")
    searcher.add_argument("--method", choices=METHODS, default=METHODS[0])
    for command in (searcher, phraser):
        command.add_argument("--top-k", type=int, default=DEFAULT_TOP_K)
    add(status, "corpus")

    follower, fitter = add(follow), add(follow_fit)
    follower.add_argument("job", choices=STREAMING_JOBS)
    for command in (follower, fitter, add(follow_search, "corpus")):
        command.add_argument("folder")
        command.add_argument("store")
        command.add_argument(
            "--every", help="keep running at an interval such as '1 minute'"
        )
    fitter.add_argument("label")
    fitter.add_argument("features", nargs="+")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rookmill").setLevel(logging.INFO)
    with scratch.discarding():
        result = args.run(build_session(), args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(100, truncate=60)
