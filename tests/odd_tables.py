"""Small synthetic test tables that cover edge cases.

They contain nulls, duplicate rows, negative ids, hot keys, duplicate content and malformed URLs.
Each table is written in random order across several files.
"""

import math
import random
from datetime import UTC, datetime
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rookmill.sources.schemas import INPUT_TABLES
from rookmill.sources.tables import table_path

BASE_TIMESTAMP = datetime(2025, 3, 1, tzinfo=UTC)
WORDS = ["".join(letters) for letters in product("bkmt", "aeo", "lnr")]
NOISE = ["The", "of", "Café", "x1", "snake_case", "E-mail", "жук", "\xa0", "KAL!"]
URLS = [f"https://{host}.test/dir/{n}" for host in ("big", "small") for n in range(14)]
START_URLS = [URLS[0], URLS[0], f"{URLS[0]}/#top", URLS[20], "", "http://["]
DOC_IDS = list(range(-9, 60, 2))


def write_edge_case_tables(data_dir: str) -> None:
    rng = random.Random(11)
    fetches = _generate_fetches(rng)
    tables = {
        "games": _generate_games(rng),
        "observations": _generate_observations(rng),
        "page_fetches": fetches,
        "pages": [(n, url, html) for n, (_, url, _, _, html) in enumerate(fetches)]
        + [
            (-1, None, "<p>"),
            (-2, "ftp://big.test", "<p>"),
            (-3, "HTTP://big.test", "<p>"),
        ],
        "start_urls": [(url,) for url in START_URLS],
        "corpus_docs": _generate_documents(rng),
        "doc_links": _generate_links(rng),
        "search_log": _generate_requests(rng),
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[name]))
        shuffled = [dict(zip(schema.names, row)) for row in rng.sample(rows, len(rows))]
        path = Path(table_path(data_dir, name))
        path.mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(shuffled[part::3], schema)
            pq.write_table(part_table, path / f"part-{part}.parquet")


def _generate_text(rng: random.Random, max_words: int) -> str:
    return " ".join(
        rng.choices(WORDS + WORDS[:3] * 5 + NOISE, k=rng.randint(1, max_words))
    )


def _generate_games(rng: random.Random) -> list[tuple]:
    def generate_game() -> tuple:
        players = rng.choices(["hot"] * 8 + ["Hot", "", None, *WORDS[:12]], k=2)
        result = rng.choice(["1-0", "0-1"] * 4 + ["1/2-1/2", "*", "1-0 ", None])
        ratings = rng.choices([None, 0, *range(1000, 2000, 50)], k=2)
        rating_diffs = rng.choices([None, *range(-9, 10)], k=2)
        time_control = rng.choice(
            ["60+0", "0+1", "300+3", "900+15"] * 2 + ["-", "1234567+0", "", None]
        )
        termination = rng.choice(
            ["Normal", "Time forfeit"] * 3 + ["Time out", "time forfeit", None]
        )
        return (
            "e",
            *players,
            result,
            None,
            None,
            *ratings,
            *rating_diffs,
            "?",
            "o",
            time_control,
            termination,
            "",
        )

    games = [generate_game() for _ in range(600)]
    return games + games[:30]


def _generate_observations(rng: random.Random) -> list[tuple]:
    rows = []
    for row_id in range(-60, 140):
        flag = float(rng.random() < 0.5)
        values = [rng.gauss(0, 1) + 10 * i for i in range(6)] + [flag, 1 - flag]
        values.append(sum(values[:7]) + rng.gauss(0, 1))
        if row_id % 7 == 0:
            values[rng.randrange(9)] = rng.choice([None, math.nan, math.inf, -math.inf])
        # The first batch has fewer rows than the model has terms.
        rows.append((row_id, -9 if row_id < -57 else row_id // 50, *values))
    return rows + rows[20:30]


def _generate_fetches(rng: random.Random) -> list[tuple]:
    def generate_anchors(count: int) -> str:
        edge_cases = [
            "",
            "#top",
            "../up",
            "3;v=1?x",
            "/dir/./5/",
            "//small.test/dir/1",
            "mailto:a@e.test",
        ]
        hrefs = rng.choices(
            [*URLS, *URLS, *edge_cases, "http://[", "HTTPS://BIG.test"], k=count
        )
        return "".join(f'<A href="{href}">{rng.choice(WORDS)}</a>' for href in hrefs)

    def generate_page() -> str:
        title = rng.choice(["<title> A &amp; B</title>", "<title></title>", ""])
        tag = rng.choice(["article", "MAIN", "div"])
        hidden = "<script>'<a href=/s>'</script><!-- <a href=/c> -->"
        content = f"<p>{_generate_text(rng, 15)}{generate_anchors(4)}<nav>{generate_anchors(1)}</nav>{hidden}&nbsp;"
        return f"{title}<body><header>{generate_anchors(1)}</header><{tag}>{content}</{tag}>rest"

    url_variants = [url + rng.choice(["", "", "/", "?page=2", "#part"]) for url in URLS]
    responses = [
        (url, 200, generate_page())
        for url in url_variants + [URLS[1]] * 15 + ["https://[big.test"]
    ]
    responses += [
        (URLS[0], 404, generate_page()),
        (URLS[2], 200, None),
        (URLS[3], 399, ""),
    ]
    responses += [("https://big.test/up", status, None) for status in (500, None, 200)]
    fetch_ids = rng.sample(range(-30, 300), len(responses))
    rows = [
        (fetch_id, url, BASE_TIMESTAMP, *response)
        for fetch_id, (url, *response) in zip(fetch_ids, responses)
    ]
    return rows + rows[::6]


def _generate_documents(rng: random.Random) -> list[tuple]:
    urls = [*URLS[::4], *(f"https://old.test/{doc_id}" for doc_id in DOC_IDS)]
    texts = (
        [None, "", "the of"]
        + ["bal ken ken"] * 10
        + [_generate_text(rng, 25) for _ in DOC_IDS]
    )
    return [
        (
            doc_id,
            url,
            rng.choice([None, url]),
            text,
            rng.choice([1.0, 0.01]),
            doc_id % 3 > 0,
        )
        for doc_id, url, text in zip(DOC_IDS, urls, texts)
    ]


def _generate_links(rng: random.Random) -> list[tuple]:
    core_ids = DOC_IDS[:22]
    chain_ids = DOC_IDS[21:30]
    disconnected_ids = DOC_IDS[30:33]
    links = {(rng.choice(core_ids), rng.choice([*core_ids, 998])) for _ in range(50)}
    links |= {(source, core_ids[5]) for source in [*core_ids[4:], 999]}
    return sorted(
        links
        | {*zip(chain_ids, chain_ids[1:]), *zip(disconnected_ids[1:], disconnected_ids)}
    )


def _generate_requests(rng: random.Random) -> list[tuple]:
    queries = [None, "", "the", "unheard"] + ["BAL bal ken"] * 12
    queries += [_generate_text(rng, 5) for _ in range(20)]
    methods = [None, "doc_at_a_time", "term_at_a_time", "guess"]
    rows = [
        (
            request_id,
            BASE_TIMESTAMP,
            query,
            rng.choice(methods),
            rng.choice([None, -1, 0, 1, 3, 50]),
        )
        for request_id, query in enumerate(queries, -5)
    ]
    return rows + rows[::5]
