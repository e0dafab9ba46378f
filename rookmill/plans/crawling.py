"""A resumable breadth-first crawl that checkpoints its progress in a journal.

The crawl processes one level at a time: it requests the queued URLs from a page source, and their
unvisited links form the next level. The journal stores only a reference to each page's fetch. Links
are extracted when the crawl expands a page, and text when the page becomes a document, so the text
is written once. ``StoredPageSource`` replays earlier fetches; ``LivePageSource`` fetches from the web.
"""

import logging
import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookmill.functions.urls import normalize_url
from rookmill.operators import pages
from rookmill.operators.joins import iterative_join
from rookmill.operators.ordering import with_row_number, top_k
from rookmill.operators.partitioning import is_small, get_shuffle_partitions
from rookmill.plans import ingest
from rookmill.sources import scratch
from rookmill.sources.store import Change, Store

log = logging.getLogger(__name__)

# Default limits: link depth from a start URL, and URLs visited per start URL.
MAX_DEPTH = 2
BUDGET_PER_START = 6
# After this many selective scans, links are extracted from all stored pages in one pass.
MAX_SCANS = 3

JOURNAL_TABLES = {
    "waiting": "url string, depth int, found_on string",
    "visited": "url string, depth int, found_on string, fetch_id bigint, reject_reason string",
}


class PageSource(ABC):
    """Supplies pages to a crawl. A page reference is a row with a page's ``url`` and ``fetch_id``."""

    @abstractmethod
    def find(self, frontier: DataFrame) -> DataFrame:
        """Add ``fetch_id`` and ``reject_reason`` to each ``url``; both are null if it has no fetch."""

    @abstractmethod
    def bodies(self) -> DataFrame:
        """Return validated fetches, including all those referenced by ``find``."""

    def links(self, page_refs: DataFrame) -> DataFrame:
        """Return ``page_refs`` with each page's ``links``."""
        return self.read(page_refs, text=False)

    def read(self, page_refs: DataFrame, text: bool = True) -> DataFrame:
        """Return ``page_refs`` with their parsed pages. Only those pages are parsed, each once."""
        bodies = (
            self.bodies()
            .filter(pages.SUCCESSFUL_FETCH_CONDITION)
            .select("fetch_id", "base_url", "html")
        )
        num_partitions = get_shuffle_partitions(page_refs.sparkSession)
        # Reuse a single shuffle to join, deduplicate and distribute the parsing work.
        if is_small(page_refs):
            joined = bodies.join(page_refs, "fetch_id").repartition(
                num_partitions, "fetch_id"
            )
        else:
            joined = bodies.repartition(num_partitions, "fetch_id").join(
                page_refs, "fetch_id"
            )
        deduplicated = top_k(joined, "fetch_id", ["url"], 1, "_place").drop("_place")
        return pages.parse_without_repartition(
            deduplicated.withColumn("reject_reason", F.lit(None)), text
        )


class StoredPageSource(PageSource):
    """A page source backed by a table of fetches.

    With ``selective``, each small level scans the table for just its own pages. After ``MAX_SCANS``
    scans, or for a large level, the links of all pages are extracted once and materialized instead.
    """

    def __init__(self, fetches: DataFrame, selective: bool = True):
        self._good = pages.validate_fetches(fetches).filter("reject_reason IS NULL")
        self._scans_left = MAX_SCANS if selective else 0
        self._saved: dict[str, DataFrame] = {}

    def find(self, frontier: DataFrame) -> DataFrame:
        earliest_fetches = self._good.groupBy("url").agg(
            F.min("fetch_id").alias("fetch_id")
        )
        joined = iterative_join(
            frontier, self._once(earliest_fetches, "pointers"), "url", "left"
        )
        return joined.withColumn("reject_reason", F.lit(None))

    def bodies(self) -> DataFrame:
        return self._good

    def links(self, page_refs: DataFrame) -> DataFrame:
        self._scans_left = self._scans_left - 1 if is_small(page_refs) else -1
        if self._scans_left >= 0:
            return super().links(page_refs)
        all_links = pages.parse(self._good, text=False).select("fetch_id", "links")
        saved_links = self._once(all_links.dropDuplicates(["fetch_id"]), "links")
        return iterative_join(page_refs, saved_links, "fetch_id")

    def _once(self, df: DataFrame, label: str) -> DataFrame:
        if label not in self._saved or not scratch.is_saved(self._saved[label]):
            self._saved[label] = scratch.save(df, label)
        return self._saved[label]


def open_journal(spark: SparkSession, path: str | None = None) -> Store:
    """Open the crawl journal at ``path``, or create one in the scratch folder by default."""
    return Store(spark, path or scratch.new_folder_path(spark, "crawl"), JOURNAL_TABLES)


def normalize_start_urls(start_urls: DataFrame) -> DataFrame:
    return (
        start_urls.select(normalize_url(F.col("url")).alias("url")).dropna().distinct()
    )


def crawl(
    journal: Store,
    start_urls: DataFrame,
    source: PageSource,
    max_depth: int | None = MAX_DEPTH,
    budget: int | None = None,
) -> DataFrame:
    """Visit each URL once, ordered by depth and then URL, and return the ``visited`` table.

    A URL with no page still counts against ``budget`` and gets a ``reject_reason``. Rerunning with
    the same journal, after a failure or with higher limits, resumes the crawl where it stopped.
    """
    max_depth = math.inf if max_depth is None else max_depth
    budget = math.inf if budget is None else budget
    while True:
        with journal.change() as change:
            progress = change.notes.setdefault(
                "crawl", {"depth": -1, "waiting": 0, "visited": 0}
            )
            remaining_budget = budget - progress["visited"]
            if remaining_budget <= 0 or progress["depth"] > max_depth:
                break
            if progress["waiting"]:
                _visit_queued_urls(change, source, remaining_budget)
            elif progress["depth"] == max_depth or not _expand_frontier(
                change, start_urls, source, remaining_budget
            ):
                break
    return journal.read("visited")


def get_visit_order(visited: DataFrame) -> DataFrame:
    """Return each visited URL with its depth, 1-based ``visit_no`` and ``has_page`` flag."""
    outcomes = visited.selectExpr("url", "depth", "reject_reason IS NULL AS has_page")
    numbered = with_row_number(outcomes, ["depth", "url"], "visit_no")
    return numbered.select("url", "depth", "visit_no", "has_page")


def crawl_into_corpus(
    corpus: Store,
    start_urls: DataFrame,
    source: PageSource,
    max_depth: int | None = MAX_DEPTH,
    budget: int | None = None,
    backward_only: bool = True,
    journal_path: str | None = None,
) -> None:
    """Run a crawl and add the new pages and their links to ``corpus``.

    Ids are assigned in visit order. ``backward_only`` keeps only the links whose target was known
    when the page was visited; disable it to keep every link within the corpus. The journal is
    deleted afterwards unless ``journal_path`` is set.
    """
    is_rejected = F.isnotnull("reject_reason")
    with scratch.passing_folder(
        corpus.spark, "crawl"
    ) as temp_journal_path, scratch.discarding():
        journal = open_journal(corpus.spark, journal_path or temp_journal_path)
        visited = crawl(journal, start_urls, source, max_depth, budget)
        page_refs = visited.filter(~is_rejected).select("url", "depth", "fetch_id")
        with corpus.change() as change:
            ingest.record_failures(
                change, visited.filter(is_rejected).select("url", "reject_reason")
            )
            existing_docs = (
                None if change.is_empty("documents") else change.read("documents")
            )
            visited_count = journal.snapshot().count("visited")
            new_pages = ingest.add_pages(
                change, page_refs, ["depth", "url"], source.read, visited_count
            )
            page_links = new_pages.select("url", "links")
            if existing_docs is not None:
                revisited = source.links(
                    page_refs.join(existing_docs, "url", "left_semi")
                )
                page_links = page_links.union(
                    scratch.save(revisited.select("url", "links"), "links")
                )
            ingest.add_links(change, page_links, backward_only)


def _expand_frontier(
    change: Change, start_urls: DataFrame, source: PageSource, remaining_budget: float
) -> bool:
    """Queue the next level, or visit it now if the budget is unlimited. Return False if it is empty."""
    progress = change.notes["crawl"]
    depth = progress["depth"] + 1
    if depth:
        new_urls = _find_unvisited_links(change.read("visited"), depth - 1, source)
    else:
        new_urls = normalize_start_urls(start_urls).withColumn(
            "found_on", F.lit(None).cast("string")
        )
    frontier = new_urls.withColumn("depth", F.lit(depth))
    if remaining_budget == math.inf:
        url_count = _visit_level(change, frontier, source, depth)
    else:
        change.replace("waiting", frontier)
        url_count = progress["waiting"] = change.count("waiting")
    if url_count:
        progress["depth"] = depth
    return url_count > 0


def _find_unvisited_links(
    visited: DataFrame, depth: int, source: PageSource
) -> DataFrame:
    page_refs = visited.filter(f"depth = {depth} AND reject_reason IS NULL").select(
        "url", "fetch_id"
    )
    links = pages.extract_link_pairs(source.links(page_refs)).toDF("found_on", "url")
    first_referrer = F.min("found_on").alias("found_on")
    if is_small(visited.select("url")):
        # While the visited set is small, union it in so one shuffle both deduplicates and filters.
        grouped = links.union(visited.selectExpr("NULL", "url")).groupBy("url")
        return grouped.agg(
            first_referrer, F.expr("any(found_on IS NULL) AS seen")
        ).filter("NOT seen")
    linked_urls = links.groupBy("url").agg(first_referrer)
    return iterative_join(linked_urls, visited.select("url"), "url", "left_anti")


def _visit_queued_urls(
    change: Change, source: PageSource, remaining_budget: float
) -> None:
    progress = change.notes["crawl"]
    frontier = change.read("waiting")
    if remaining_budget < progress["waiting"]:
        queue = with_row_number(frontier, ["url"], "_turn", at_most=progress["waiting"])
        frontier = scratch.save(
            queue.filter(F.col("_turn") <= remaining_budget), "level"
        )
        change.replace("waiting", queue.filter(F.col("_turn") > remaining_budget))
    else:
        change.clear("waiting")
    progress["waiting"] -= _visit_level(change, frontier, source, progress["depth"])


def _visit_level(
    change: Change, frontier: DataFrame, source: PageSource, depth: int
) -> int:
    """Record the fetch result of each ``frontier`` URL in the journal and return the URL count."""
    progress = change.notes["crawl"]
    reject_reason = F.coalesce("reject_reason", F.when(F.isnull("fetch_id"), "no_page"))
    change.append(
        "visited", source.find(frontier).withColumn("reject_reason", reject_reason)
    )
    url_count = change.count("visited") - progress["visited"]
    progress["visited"] += url_count
    log.info("visited %d URLs at depth %d", url_count, depth)
    return url_count
