"""Queries about fetched pages and crawls."""

from pyspark.sql import DataFrame, SparkSession

from rookmill.operators import pages
from rookmill.operators.links import with_link_targets
from rookmill.plans import crawling, extraction, fetching
from rookmill.sources import scratch
from rookmill.sources.corpus import open_corpus, read_documents_with_content
from rookmill.sources.tables import read_table


def url_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every href in the fetched pages with its normalized absolute URL."""
    return pages.extract_hrefs(read_table(spark, data_dir, "page_fetches"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and main text of every successful fetch."""
    fetches = read_table(spark, data_dir, "page_fetches")
    return extraction.extract_texts(
        fetches, scratch.new_folder_path(spark, "texts")
    ).accepted


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct outgoing web links of every successful fetch."""
    return pages.extract_outgoing_links(read_table(spark, data_dir, "page_fetches"))


def page_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a dump of raw pages into records of URL, title, text and links."""
    dump = read_table(spark, data_dir, "pages")
    return extraction.extract_dump(
        dump, scratch.new_folder_path(spark, "pages")
    ).accepted


def dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link targets without a usable page, for planning the next fetches."""
    return pages.find_dead_links(read_table(spark, data_dir, "page_fetches"))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs crawled under the default depth limit and page budget, in visit order."""
    start_urls = read_table(spark, data_dir, "start_urls")
    budget = (
        crawling.BUDGET_PER_START * crawling.normalize_start_urls(start_urls).count()
    )
    source = crawling.StoredPageSource(read_table(spark, data_dir, "page_fetches"))
    visited = crawling.crawl(
        crawling.open_journal(spark), start_urls, source, budget=budget
    )
    return crawling.get_visit_order(visited)


def crawl_full_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every URL reachable from the start URLs and the page it was first discovered on."""
    fetches = read_table(spark, data_dir, "page_fetches")
    source = crawling.StoredPageSource(fetches, selective=False)
    start_urls = read_table(spark, data_dir, "start_urls")
    visited = crawling.crawl(
        crawling.open_journal(spark), start_urls, source, max_depth=None
    )
    return visited.selectExpr(
        "url", "depth", "reject_reason IS NULL AS has_page", "found_on"
    )


def crawl_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the stored pages into a new corpus and list its documents with their link targets."""
    corpus = open_corpus(spark, scratch.new_folder_path(spark, "corpus"))
    source = crawling.StoredPageSource(read_table(spark, data_dir, "page_fetches"))
    start_urls = read_table(spark, data_dir, "start_urls")
    journal = crawling.open_journal(spark)
    crawling.crawl_into_corpus(corpus, start_urls, source, journal_path=journal.path)
    visited = journal.read("visited")
    documents = read_documents_with_content(corpus.snapshot()).join(
        visited.select("url", "depth"), "url"
    )
    return with_link_targets(documents, corpus.read("links")).select(
        "id", "url", "depth", "title", "content", "pagerank", "indexed", "targets"
    )


def crawl_live_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the start URLs over HTTP and return the stored responses. Requires network access."""
    store = fetching.open_fetch_log(spark, scratch.new_folder_path(spark, "fetches"))
    start_urls = crawling.normalize_start_urls(
        read_table(spark, data_dir, "start_urls")
    )
    return fetching.fetch_urls(store, start_urls)
