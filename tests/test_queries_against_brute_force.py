"""Compare queries that SQL cannot express with brute-force references on small edge-case tables."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from rookmill.queries import (
    corpus,
    games,
    graph,
    index,
    linear_algebra,
    search,
    streams,
    web,
)
from rookmill.queries.games_sql import GAME_FLAGS
from tests.brute_force import regression as plain_regression
from tests.brute_force import text as plain_text
from tests.brute_force import web as plain_web
from tests.brute_force.graph import Graph
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_rows, read_records, run_sql

COLUMNS = [*linear_algebra.FEATURES, linear_algebra.LABEL]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(folder)
    return folder


@pytest.fixture
def run(spark, data_dir):
    return lambda query: query(spark, data_dir)


@pytest.fixture(scope="module")
def documents(data_dir):
    return read_records(data_dir, "corpus_docs")


@pytest.fixture(scope="module")
def links(data_dir):
    return [
        (link["source_id"], link["target_id"])
        for link in read_records(data_dir, "doc_links")
    ]


@pytest.fixture(scope="module")
def fetches(data_dir):
    return read_records(data_dir, "page_fetches")


@pytest.fixture(scope="module")
def start_urls(data_dir):
    return [row["url"] for row in read_records(data_dir, "start_urls")]


class TestPages:
    def test_url_normalization(self, run, fetches):
        expected = [
            (fetch_id, href, plain_web.canonicalize_url(href, url))
            for fetch_id, (url, page) in plain_web.get_successful_fetches(
                fetches
            ).items()
            for href in page.hrefs
        ]
        assert_rows(run(web.url_normalize), expected)

    def test_text_and_link_extraction(self, run, fetches):
        pages = {
            key: page
            for key, (_, page) in plain_web.get_successful_fetches(fetches).items()
        }
        assert_rows(
            run(web.page_text), [(key, *p[:3]) for key, p in pages.items() if p.url]
        )
        assert_rows(
            run(web.page_links),
            [(key, url) for key in pages for url in pages[key].links],
        )

    def test_page_parsing(self, run, data_dir):
        expected = [
            (row["page_id"], *plain_web.parse(row["url"], row["html"])[:4])
            for row in read_records(data_dir, "pages")
            if row["html"] is not None
            and re.match("https?://", row["url"] or "")
            and plain_web.canonicalize_url(row["url"])
        ]
        assert_rows(run(web.page_parse), expected)

    def test_dead_links(self, run, fetches):
        pages = plain_web.get_earliest_pages(fetches)
        inlink_counts = Counter(
            link for _, page in pages.values() for link in page.links
        )
        statuses = defaultdict(dict)
        for fetch in fetches:
            statuses[plain_web.canonicalize_url(fetch["url"])][fetch["fetch_id"]] = (
                fetch["http_status"]
            )
        expected = [
            (
                url,
                n,
                len(statuses[url]),
                statuses[url].get(max(statuses[url], default=None)),
            )
            for url, n in inlink_counts.items()
            if url not in pages
        ]
        assert_rows(run(web.dead_links), expected)

    def test_streamed_links(self, run, fetches):
        pages = [
            page
            for _, page in plain_web.get_successful_fetches(fetches).values()
            if page.url
        ]
        fetched_urls = {page.url for page in pages}
        expected = {
            (page.url, link)
            for page in pages
            for link in page.links
            if link in fetched_urls
        }
        assert_rows(run(streams.stream_link_edges), expected)


@pytest.fixture(scope="module")
def visits(fetches, start_urls):
    return plain_web.reach(plain_web.get_earliest_pages(fetches), start_urls)


@pytest.fixture(scope="module")
def crawled(fetches, start_urls):
    return plain_web.crawl_corpus(fetches, start_urls)


class TestCrawl:
    def test_frontier(self, run, visits):
        max_visits = 6 * sum(depth == 0 for _, depth, _, _ in visits)
        expected = [
            (url, depth, visit_order, found)
            for visit_order, (url, depth, found, _) in enumerate(visits[:max_visits], 1)
            if depth <= 2
        ]
        assert_rows(run(web.crawl_frontier), expected)

    def test_full_reach(self, run, visits):
        assert_rows(run(web.crawl_full_reach), visits)

    def test_corpus(self, run, crawled):
        documents, links = crawled
        expected = [
            (d["id"], d["url"], d["depth"], d["title"], d["content"], 1.0, False)
            + (sorted(target for source, target in links if source == d["id"]),)
            for d in documents
        ]
        assert_rows(run(web.crawl_corpus_job), expected)

    def test_search_engine(self, run, data_dir, crawled):
        documents, links = crawled
        docs_by_id = {document["id"]: document for document in documents}
        pageranks = Graph(docs_by_id, links).halting_ranks()
        hits = plain_text.Index(documents).answers(
            read_records(data_dir, "search_log"), pageranks
        )
        expected = [
            (
                query_id,
                rank,
                key,
                docs_by_id[key]["url"],
                docs_by_id[key]["title"],
                pageranks[key],
                score,
            )
            for query_id, rank, key, score in hits
        ]
        assert expected
        assert_rows(run(search.search_engine_job), expected)

    def test_restart(self, run, crawled):
        documents, links = crawled
        row_counts = len(documents), len(links)
        posting_count = len(plain_text.Index(documents).postings())
        expected = [
            (1, True, False, False, *row_counts, 0, 0),
            (2, False, True, False, *row_counts, posting_count, 0),
            (3, False, False, True, *row_counts, posting_count, len(documents)),
            (4, False, False, False, *row_counts, posting_count, len(documents)),
        ]
        assert_rows(run(search.search_engine_restart), expected)


@pytest.fixture(scope="module")
def merged(fetches, documents):
    return plain_web.merge_corpus(fetches, documents)


class TestMerge:
    def test_documents(self, run, documents, merged):
        added = [
            (d["id"], d["url"], d["title"], d["content"], 1.0, False, True)
            for d in merged[0]
        ]
        existing = [(*document.values(), False) for document in documents]
        assert_rows(run(corpus.documents_ingest), existing + added)

    def test_streamed_documents(self, run, merged):
        added = [
            (d["url"], d["fetch_id"], d["title"], d["content"], d["id"])
            for d in merged[0]
        ]
        assert_rows(run(streams.stream_documents_ingest), added)

    def test_links(self, run, links, merged):
        existing = set(links)
        expected = [(*link, link not in existing) for link in existing | merged[1]]
        assert_rows(run(corpus.link_edges_merge), expected)

    def test_refresh(self, run, documents, links, merged):
        urls = {document["id"]: document["url"] for document in documents + merged[0]}
        pageranks = Graph(urls, set(links) | merged[1]).halting_ranks()
        expected = [
            (key, urls[key], len(vector), sum(vector.values(), 0.0), pageranks[key])
            for key, vector in plain_text.Index(documents + merged[0]).vectors.items()
        ]
        assert_rows(run(corpus.corpus_refresh), expected)


class TestRecrawl:
    @pytest.fixture
    def decided(self, fetches, documents):
        return plain_web.get_recrawl_changes(fetches, documents)

    @pytest.fixture
    def remaining(self, documents, decided):
        unchanged = {d["id"]: d for d in documents if d["id"] not in decided}
        return unchanged | {
            key: {"id": key, **page._asdict()} for key, page in decided.items() if page
        }

    def test_corpus(self, run, links, decided, remaining):
        ids_by_url = {document["url"]: key for key, document in remaining.items()}
        edges = {
            (a, b)
            for a, b in links
            if a in remaining and b in remaining and a not in decided
        }
        for key in decided.keys() & remaining.keys():
            edges |= {
                (key, ids_by_url[url])
                for url in decided[key].links
                if url in ids_by_url
            }
        expected = [
            (key, "removed", *[None] * 5) for key in decided.keys() - remaining.keys()
        ]
        for key, vector in plain_text.Index(list(remaining.values())).vectors.items():
            state = "replaced" if key in decided else "kept"
            title = remaining[key]["title"]
            degrees = [
                sum(edge[endpoint] == key for edge in edges) for endpoint in (0, 1)
            ]
            expected.append(
                (key, state, title, len(vector), sum(vector.values(), 0.0), *degrees)
            )
        assert_rows(run(corpus.corpus_recrawl_job), expected)

    def test_index_patch(self, run, documents, remaining):
        def compute_tf(rows):
            tokens = {row["id"]: plain_text.tokens(row["content"]) for row in rows}
            counts = Counter(
                (key, word) for key, words in tokens.items() for word in words
            )
            return {
                pair: Fraction(n, len(tokens[pair[0]])) for pair, n in counts.items()
            }

        old_tf = compute_tf(documents)
        new_tf = compute_tf(remaining.values())
        old_df, new_df = (
            Counter(word for _, word in postings) for postings in (old_tf, new_tf)
        )
        expected = []
        for pair in {pair for pair, _ in old_tf.items() ^ new_tf.items()}:
            change = (
                "insert"
                if pair not in old_tf
                else "update" if pair in new_tf else "delete"
            )
            tf_values = [
                float(tf[pair]) if pair in tf else None for tf in (old_tf, new_tf)
            ]
            expected.append(
                (
                    *pair,
                    change,
                    *tf_values,
                    new_df[pair[1]] - old_df[pair[1]],
                    new_df[pair[1]],
                )
            )
        assert expected
        assert_rows(run(index.index_patch_job), expected)


@pytest.fixture(scope="module")
def plain(documents, links):
    return Graph([document["id"] for document in documents], links)


@pytest.fixture(scope="module")
def starts(documents, start_urls):
    return {document["id"] for document in documents if document["url"] in start_urls}


class TestGraph:
    def test_power_iteration(self, run, plain):
        pageranks, deltas = plain.power_ranks()
        assert_rows(
            run(graph.pagerank_power_job),
            [(*row, len(deltas)) for row in pageranks.items()],
        )

    def test_vertex_centric_pagerank(self, run, plain):
        assert_rows(run(graph.pagerank_vertex_job), plain.halting_ranks().items())

    def test_pagerank_method_comparison(self, run, plain):
        def rank_by_score(scores):
            sorted_scores = sorted(
                (round(score, 12) for score in scores.values()), reverse=True
            )
            return {
                key: sorted_scores.index(round(score, 12)) + 1
                for key, score in scores.items()
            }

        power = plain.power_ranks()[0]
        vertex = plain.halting_ranks()
        columns = power, vertex, rank_by_score(power), rank_by_score(vertex)
        expected = [(key, *(column[key] for column in columns)) for key in power]
        assert_rows(run(graph.pagerank_methods_compare), expected)

    def test_personalized_pagerank(self, run, plain, starts):
        assert_rows(
            run(graph.pagerank_personalized), plain.power_ranks(starts)[0].items()
        )

    def test_approximate_pagerank(self, run, plain):
        exact, _ = plain.power_ranks(tolerance=1e-12, limit=300)
        estimates = dict(run(graph.approx_pagerank).collect())
        assert sum(abs(estimates[key] - score) for key, score in exact.items()) <= 0.02
        assert sum(estimates.values()) == pytest.approx(1, abs=1e-9)

    def test_connected_components(self, run, plain):
        assert_rows(run(graph.link_components), plain.components())

    def test_distances(self, run, plain, starts):
        assert_rows(run(graph.link_distance), plain.distances(starts))

    def test_min_label_propagation(self, run, plain):
        assert_rows(run(graph.vertex_min_label), plain.min_labels())

    def test_most_probable_paths(self, run, plain, starts):
        assert_rows(
            run(graph.vertex_program_custom), plain.likeliest_paths(starts).items()
        )


@pytest.fixture(scope="module")
def observations(data_dir):
    return read_records(data_dir, "observations")


@pytest.fixture(scope="module")
def values(observations):
    return plain_regression.build_design_matrix(observations, COLUMNS)


class TestRegression:
    @staticmethod
    def terms(matrix):
        coefs = enumerate(plain_regression.fit_least_squares(matrix))
        return [
            (idx, f"x{idx}" if idx else "intercept", len(matrix), coef)
            for idx, coef in coefs
        ]

    def test_fit(self, run, values):
        terms = self.terms(values)
        assert_rows(run(streams.stream_ols_fit), terms)
        assert_rows(
            run(linear_algebra.ols_fit_job), [(*term[:2], term[3]) for term in terms]
        )

    def test_collinear_fit(self, run, observations):
        terms = self.terms(
            plain_regression.build_design_matrix(
                observations, [*COLUMNS[:-1], "x8", "y"]
            )
        )
        assert_rows(
            run(linear_algebra.ols_fit_singular),
            [(*term[:2], term[3]) for term in terms],
        )

    def test_fit_after_each_batch(self, run, observations):
        expected = []
        for batch_id in {row["batch_id"] for row in observations}:
            cumulative_rows = [
                row for row in observations if row["batch_id"] <= batch_id
            ]
            expected += [
                (batch_id, *t)
                for t in self.terms(
                    plain_regression.build_design_matrix(cumulative_rows, COLUMNS)
                )
            ]
        assert_rows(run(linear_algebra.ols_fit_batches), expected)

    def test_predictions(self, run, observations, values):
        coefs = plain_regression.fit_least_squares(values)
        predictions = {
            row["obs_id"]: next(
                iter(plain_regression.build_design_matrix([row], COLUMNS[:-1]) @ coefs),
                None,
            )
            for row in observations
        }
        assert_rows(run(linear_algebra.ols_predict), predictions.items())

    def test_cost(self, run, observations, values):
        coefs = plain_regression.fit_least_squares(values)
        overall_cost = plain_regression.cost(values, coefs)
        expected = []
        for batch_id in {row["batch_id"] for row in observations}:
            rows = [row for row in observations if row["batch_id"] == batch_id]
            batch_matrix = plain_regression.build_design_matrix(rows, COLUMNS)
            expected.append(
                (
                    batch_id,
                    len(batch_matrix),
                    plain_regression.cost(batch_matrix, coefs),
                    overall_cost,
                )
            )
        assert_rows(run(linear_algebra.ols_cost), expected)

    def test_cross_validation(self, run, observations):
        matrix_with_ids = plain_regression.build_design_matrix(
            observations, [*COLUMNS, "obs_id"]
        )
        expected = []
        for fold in range(5):
            test_mask = matrix_with_ids[:, -1] % 5 == fold
            train, test = (
                matrix_with_ids[~test_mask, :-1],
                matrix_with_ids[test_mask, :-1],
            )
            coefs = plain_regression.fit_least_squares(train)
            costs = [plain_regression.cost(split, coefs) for split in (train, test)]
            expected.append((fold, len(train), len(test), *costs))
        assert_rows(run(linear_algebra.ols_cross_validation), expected)

    def test_gradient_descent(self, run, values):
        scaled, features = values.copy(), values[:, 1:-1]
        scaled[:, 1:-1] = (features - features.mean(axis=0)) / features.std(axis=0)
        coefs, expected = np.zeros(8), []
        for step in range(51):
            expected.append(
                (step, coefs.tolist(), plain_regression.cost(scaled, coefs))
            )
            coefs = coefs - 0.3 * (scaled @ [*coefs, -1]) @ scaled[:, :-1] / len(scaled)
        assert_rows(run(linear_algebra.ols_gradient_descent), expected)


@pytest.fixture(scope="module")
def played(data_dir):
    all_columns_sql = GAME_FLAGS.replace(
        "white, black, utcdate, utctime, result,", "*,"
    )
    return run_sql(data_dir, all_columns_sql).to_pylist()


@pytest.fixture(scope="module")
def rated(played):
    return [
        game for game in played if None not in (game["white_elo"], game["black_elo"])
    ]


class TestGames:
    def test_rating_change_model(self, run, rated):
        examples = []
        for game in rated:
            if (
                points := {"1-0": 1, "1/2-1/2": 0.5, "0-1": 0}.get(game["result"])
            ) is not None:
                gap = (game["black_elo"] - game["white_elo"]) / 100
                examples.append([1, points, gap, game["white_rating_diff"]])
                examples.append([1, 1 - points, -gap, game["black_rating_diff"]])
        matrix = np.array([example for example in examples if example[-1] is not None])
        coefs = zip(
            ("intercept", "points", "gap"), plain_regression.fit_least_squares(matrix)
        )
        assert_rows(
            run(games.rating_change_model), [(*coef, len(matrix)) for coef in coefs]
        )

    def test_time_forfeit_model(self, run, rated):
        matrix = np.array(
            [
                [
                    1,
                    game["is_upset"],
                    *(math.log1p(int(part)) for part in match.groups()),
                ]
                + [
                    (game["white_elo"] + game["black_elo"]) / 2000,
                    game["is_time_forfeit"],
                ]
                for game in rated
                if (
                    match := re.fullmatch(
                        r"(\d{1,6})\+(\d{1,6})", game["time_control"] or ""
                    )
                )
            ]
        )
        terms = ("intercept", "upset", "log_base", "log_increment", "mean_rating")
        expected = [
            (*coef, len(matrix))
            for coef in zip(terms, plain_regression.fit_logistic(matrix))
        ]
        assert_rows(run(games.time_forfeit_model), expected, tolerance=1e-7)

    def test_sampled_counts(self, run, played):
        exact = {
            "total_games": len(played),
            "total_time_forfeit": sum(game["is_time_forfeit"] for game in played),
            "upset_total": sum(game["is_upset"] for game in played),
            "upset_time_forfeit": sum(
                g["is_upset"] and g["is_time_forfeit"] for g in played
            ),
        }
        rows = run(games.upset_counts_sampled).collect()
        assert [row.metric for row in rows] == list(exact)
        for metric, sample_count, estimate in rows:
            assert estimate == 10 * sample_count
            assert abs(estimate - exact[metric]) <= 15 * math.sqrt(exact[metric]) + 30

    def test_distinct_players(self, run, played):
        games_by_time_control = defaultdict(list)
        for game in played:
            time_control = game["time_control"]
            games_by_time_control[
                "(none)" if time_control is None else time_control
            ].append(game)
        rows = run(games.approx_distinct_players).collect()
        assert len(rows) == len(games_by_time_control)
        for time_control, game_count, player_count, upset_winner_count in rows:
            group = games_by_time_control[time_control]
            players = {game[side] for game in group for side in ("white", "black")}
            upsets = [game for game in group if game["is_upset"]]
            winners = {
                game["white" if game["result"] == "1-0" else "black"] for game in upsets
            }
            assert game_count == len(group)
            assert player_count == pytest.approx(len(players - {None}), rel=0.05, abs=2)
            assert upset_winner_count == pytest.approx(
                len(winners - {None}), rel=0.05, abs=2
            )

    def test_rating_deficit_quantiles(self, run, played):
        wins = [game for game in played if game["winner_deficit"] is not None]
        rows = run(games.approx_rating_gap_quantiles).collect()
        assert len(rows) == 12
        for is_time_forfeit, pct, n, deficit in rows:
            group = np.array(
                [
                    g["winner_deficit"]
                    for g in wins
                    if g["is_time_forfeit"] == is_time_forfeit
                ]
            )
            assert n == len(group) and deficit in group
            assert (group < deficit).sum() <= (pct / 100 + 0.005) * n + 1
            assert (group <= deficit).sum() >= (pct / 100 - 0.005) * n - 1


@pytest.fixture(scope="module")
def plain_index(documents):
    return plain_text.Index(documents)


class TestTextEstimates:
    def test_vocabulary_size(self, run, documents):
        indexed_flags = {"indexed": {True}, "pending": {False}, "all": {True, False}}
        rows = run(index.approx_vocabulary_size).collect()
        assert [row.doc_set for row in rows] == list(indexed_flags)
        for doc_set, doc_count, token_count, vocabulary_size in rows:
            texts = [
                d["content"]
                for d in documents
                if d["indexed"] in indexed_flags[doc_set]
            ]
            tokens = [token for text in texts for token in plain_text.tokens(text)]
            assert (doc_count, token_count) == (len(texts), len(tokens))
            assert vocabulary_size == pytest.approx(len(set(tokens)), rel=0.03, abs=2)

    def test_approximate_search(self, run, data_dir, documents, plain_index):
        pageranks = {document["id"]: document["pagerank"] for document in documents}
        exact = plain_index.answers(read_records(data_dir, "search_log"), pageranks)
        cutoffs = {query_id: score for query_id, _, _, score in exact}
        hits = run(search.approx_search).collect()
        assert len(hits) == len(exact)
        assert sum(
            hit.score >= cutoffs[hit.query_id] - 1e-9 for hit in hits
        ) >= 0.9 * len(exact)

    def test_related_documents(self, run, plain_index):
        cosines = plain_index.cosines()
        top_cosines = [
            (key, c) for key in cosines for *_, c in plain_text.best(cosines[key], 5)
        ]
        exact = [(key, cosine) for key, cosine in top_cosines if cosine >= 0.3]
        cutoffs = dict(exact)
        neighbors_by_id = defaultdict(list)
        for key, neighbor_id, similarity, rank in run(
            index.approx_related_documents
        ).collect():
            assert (
                0.3 <= similarity == pytest.approx(cosines[key][neighbor_id], rel=1e-9)
            )
            neighbors_by_id[key].append((rank, neighbor_id, similarity))
        for neighbors in neighbors_by_id.values():
            assert sorted(neighbors) == plain_text.best(
                {doc_id: c for _, doc_id, c in neighbors}, 5
            )
        recalled_count = sum(
            c >= cutoffs[key] - 1e-9
            for key in neighbors_by_id
            for *_, c in neighbors_by_id[key]
        )
        assert recalled_count >= 0.95 * len(exact)
