"""Fetch URLs over HTTP across executors with per-host rate limiting, and store the responses."""

import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookmill.functions.urls import url_host
from rookmill.operators import pages
from rookmill.operators.joins import anti_join, lookup
from rookmill.operators.ordering import with_row_number, top_k
from rookmill.operators.partitioning import get_shuffle_partitions
from rookmill.plans.crawling import PageSource
from rookmill.sources import scratch
from rookmill.sources.http import (
    HttpResponse,
    PageFetcher,
    cookies_to_json,
    cookies_from_json,
    http_session,
)
from rookmill.sources.schemas import FETCHES
from rookmill.sources.store import Store

log = logging.getLogger(__name__)

SESSIONS_SCHEMA = "host string, cookies string"
# A host's last response in each wave also carries its cookies, if they have changed.
FETCH_LOG_SCHEMA = f"{FETCHES}, final_url string, {SESSIONS_SCHEMA}"


@dataclass(frozen=True)
class FetchPolicy:
    """HTTP request settings. ``delay`` is the time in seconds between requests to the same host.

    Unless ``get`` overrides the HTTP client, requests to a host share a connection within a wave,
    and the host's cookies persist for the lifetime of the fetch log.
    """

    user_agent: str = "rookmill/0.1"
    timeout: float = 10.0
    delay: float = 0.5
    urls_per_host_and_wave: int = 200
    hosts_per_task: int = 8
    get: PageFetcher | None = None


def open_fetch_log(spark: SparkSession, path: str) -> Store:
    return Store(
        spark, path, {"fetches": FETCH_LOG_SCHEMA, "sessions": SESSIONS_SCHEMA}
    )


@scratch.discarding()
def fetch_urls(
    store: Store, urls: DataFrame, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Fetch URLs with no response in ``store``, and return the latest fetch for each of ``urls``.

    URLs are fetched in waves: batches with a limited number of URLs per host. Within a wave, each
    host is assigned to one task, which enforces the delay cluster-wide, while the per-host limit
    prevents skew. Each wave is committed separately, so an interruption loses only the current
    one. URLs that return no response are counted in the log and retried on the next call.
    """
    requested_urls = urls.select("url").distinct()
    existing_fetches = store.read("fetches").drop("host", "cookies")
    (last_id,) = existing_fetches.agg(F.max("fetch_id")).first()
    pending_urls = anti_join(
        existing_fetches.where("http_status IS NOT NULL"), requested_urls, ["url"]
    )
    pending_urls = pending_urls.withColumn("host", F.lower(url_host(F.col("url"))))
    numbered_urls = with_row_number(
        pending_urls, ["host", "url"], "fetch_id", start=(last_id or 0) + 1
    )
    first_id_by_host = numbered_urls.groupBy("host").agg(
        F.min("fetch_id").alias("first_id")
    )
    wave_expr = F.expr(f"(fetch_id - first_id) DIV {policy.urls_per_host_and_wave}")
    queue = lookup(numbered_urls, first_id_by_host, "host").withColumn(
        "wave", wave_expr
    )
    # Sort by wave so that each wave's scan can skip the row groups of other waves.
    queue = scratch.save(queue.orderBy("wave", "fetch_id"), "fetch-queue")

    (wave_count,) = queue.selectExpr("coalesce(max(wave) + 1, 0)").first()
    for wave in range(wave_count):
        requests_by_host = (
            queue.where(F.col("wave") == wave)
            .repartition(get_shuffle_partitions(store.spark), "host")
            .groupBy("host")
            .agg(F.expr("sort_array(collect_list(struct(fetch_id, url))) AS requests"))
            .join(store.read("sessions"), "host", "left")
            .fillna({"cookies": "[]"})
        )
        time.sleep(policy.delay)
        with store.change() as txn:
            responses = txn.append(
                "fetches",
                requests_by_host.mapInPandas(
                    _make_host_fetcher(policy), FETCH_LOG_SCHEMA
                ),
            )
            txn.upsert("sessions", responses.where("cookies IS NOT NULL"), "host")
            txn.merge_small_folders()
        log.info("fetched wave %d of %d", wave + 1, wave_count)
    attempts = store.read("fetches").join(requested_urls, "url", "left_semi")
    latest_fetches = top_k(attempts, "url", [F.desc("fetch_id")], 1, "place").select(
        *existing_fetches.columns
    )
    if no_response_count := latest_fetches.where("http_status IS NULL").count():
        log.warning("%d URLs gave no answer", no_response_count)
    return latest_fetches


class LivePageSource(PageSource):
    """A crawler page source that fetches over HTTP and persists every response in ``store``."""

    def __init__(self, store: Store, policy: FetchPolicy = FetchPolicy()):
        self._store, self._policy = store, policy

    def find(self, frontier: DataFrame) -> DataFrame:
        frontier = scratch.save(frontier, "level")
        responses = pages.validate_fetches(
            fetch_urls(self._store, frontier, self._policy)
        )
        return frontier.join(
            responses.select("url", "fetch_id", "reject_reason"), "url", "left"
        )

    def bodies(self) -> DataFrame:
        validated = pages.validate_fetches(self._store.read("fetches"))
        return validated.withColumn("base_url", F.coalesce("final_url", "base_url"))


def _make_host_fetcher(policy: FetchPolicy) -> Callable:
    def fetch_host(
        host: str, requests: list[dict], saved_cookies_json: str
    ) -> pd.DataFrame:
        responses = []
        cookies = cookies_from_json(saved_cookies_json)
        with nullcontext(policy.get) if policy.get else http_session(cookies) as get:
            for request in requests:
                if responses:
                    time.sleep(policy.delay)
                response = HttpResponse(
                    *get(request["url"], policy.user_agent, policy.timeout)
                )
                responses.append(
                    {**request, "fetched_at": datetime.now(UTC), **response._asdict()}
                )
        cookies_json = cookies_to_json(cookies)
        cookie_updates = [None] * (len(responses) - 1) + [
            None if cookies_json == saved_cookies_json else cookies_json
        ]
        responses_pdf = pd.DataFrame(responses).astype({"http_status": "Int32"})
        return responses_pdf.assign(host=host, cookies=cookie_updates)

    def fetch_hosts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(policy.hosts_per_task) as pool:
            for batch in batches:
                yield from pool.map(
                    fetch_host, batch.host, batch.requests, batch.cookies
                )

    return fetch_hosts
