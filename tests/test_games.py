"""Game parsing and upset analysis tests using synthetic games and malformed export lines."""

import csv
import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rookmill.functions.csv_fields import split_fields, unquote
from rookmill.functions.games import game_date, game_hour
from rookmill.operators import game_estimates, game_lines, upsets
from rookmill.plans import upset_analysis
from rookmill.sources import filesystem
from rookmill.sources.game_exports import read_export_lines, read_games_csv
from rookmill.sources.tables import small_table
from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    table,
)

OUTCOME_SCHEMA = "result string, white_elo bigint, black_elo bigint, termination string"
HEADER = "event,white,black,result,utcdate,utctime,white_elo,black_elo,a,b,eco,o,tc,termination,an"


def make_csv_line(
    result="1-0", white="1200", black="1501", termination="Time forfeit", opening="x"
):
    return f"Blitz,w,b,{result},day,time,{white},{black},5,-5,A00,{opening},60+0,{termination},1."


LINES = [
    make_csv_line(),
    make_csv_line(black="1500"),
    make_csv_line("0-1", "1900", "1500", "Normal"),
    make_csv_line("1/2-1/2", "1000", "2000", "Normal"),
    make_csv_line("1-0", "2000", "1500", ""),
    make_csv_line(white="?", black="1500"),
    make_csv_line("0-1", "2000", "1500", "Time out"),
]


def write_export(path, lines, header=HEADER):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
    return str(path)


@pytest.fixture
def exports(tmp_path):
    write_export(tmp_path / "in put/2025/a+b.csv", LINES[:3])
    write_export(tmp_path / "in put/c.csv", [*LINES[3:], "", "   "])
    write_export(tmp_path / "in put/no games.csv", [])
    write_export(tmp_path / "in put/c.CSV", LINES)
    write_export(tmp_path / "in put/c.csv.bak", LINES)
    return str(tmp_path / "in put")


def test_flag_games_edge_cases(spark):
    expected = [
        ("1-0", 1200, 1501, "Time forfeit", 301, True, True),
        ("1-0", 1200, 1500, "time forfeit", 300, False, False),
        ("0-1", 1900, 1500, "Lost by Time forfeit.", 400, True, True),
        ("1-0 ", 0, 2000, "Time out", None, False, False),
        ("1-0", None, 2000, None, None, False, False),
        (None, 0, 2000, "", None, False, False),
        ("1-0", -(2**63), 2**63 - 1, "", None, True, False),
        ("0-1", -(2**63), 2**63 - 1, "", None, False, False),
    ]
    games = small_table(spark, [row[:4] for row in expected], OUTCOME_SCHEMA)
    assert_rows(upsets.flag_games(games), expected)


def test_split_fields_matches_csv_module(spark):
    rng = random.Random(1)
    texts = {
        "".join(rng.choices('a ,,""é\\', k=rng.randint(1, 12))) for _ in range(3000)
    }
    lines = small_table(spark, [(text,) for text in texts], "text string")
    fields = F.transform(split_fields(F.col("text")), unquote)
    assert_rows(
        lines.select("text", fields),
        [(text, next(csv.reader([text]))) for text in texts],
    )


def test_invalid_lines_are_quarantined_with_a_reason(spark, tmp_path):
    texts = [
        make_csv_line(),
        make_csv_line(
            white=" +1200 ", black='"4294967295"', termination="", opening='"a, ""b"""'
        ),
        make_csv_line(white="1200.0"),
        make_csv_line(white="١٢٠٠"),
        make_csv_line(white=str(2**63)),
        make_csv_line(opening='"never closed'),
        "",
    ]
    lines = table(
        spark,
        "game_lines",
        [("a.csv", *numbered_line) for numbered_line in enumerate(texts, 1)],
    )
    accepted, rejected = upset_analysis.validate_lines(lines, str(tmp_path / "out"))
    assert collect_sorted_rows(accepted) == [("a.csv", 2, "1-0", 1200, 4294967295, "")]
    reasons = ["bad_rating"] * 3 + ["too_few_fields"] * 2
    assert_rows(
        rejected,
        [("a.csv", n, reason, texts[n - 1]) for n, reason in enumerate(reasons, 3)],
    )


def test_strict_parsing_skips_invalid_lines(spark, exports, caplog):
    caplog.set_level("INFO", "rookmill")
    assert_rows(
        upset_analysis.count_upsets(spark, exports), zip(upsets.METRICS, (6, 2, 3, 1))
    )
    assert "the ratio is 1.00, so the hypothesis is rejected" in caplog.text
    single_file_counts = upset_analysis.count_upsets(spark, f"{exports}/c.csv")
    assert collect_sorted_rows(single_file_counts) == [
        ("total_games", 3),
        ("upset_total", 1),
    ]


def test_report_parses_leniently_and_preserves_existing_reports(
    spark, exports, tmp_path
):
    report_dir = tmp_path / "reports"
    timestamp = datetime(2025, 3, 4, 5, 6, 7)
    results = upset_analysis.report_upsets(spark, exports, str(report_dir), timestamp)
    assert collect_sorted_rows(results) == [(7, 3, 3, 2, 66.67, 42.86, 1.56, True)]
    saved = json.loads((report_dir / "chess_report_20250304_0506.json").read_text())
    assert saved == {
        "timestamp": "2025-03-04T05:06:07",
        "results": results.first().asDict(),
    }

    empty_report = upset_analysis.report_upsets(
        spark, str(report_dir), str(report_dir), timestamp
    )
    assert collect_sorted_rows(empty_report) == [(0, 0, 0, 0, 0.0, 0.0, 0.0, False)]
    assert len(list(report_dir.glob("*.json"))) == 2


def test_report_rounds_half_to_even_but_verdict_uses_unrounded_ratio(spark):
    counts = [
        (6256184, 2011336, 98587, 36302),
        (800, 1, 800, 3),
        (10000, 5000, 1000, 501),
    ]
    schema = ", ".join(f"{name} bigint" for name in upsets.METRICS)
    rates = [
        (36.82, 32.15, 1.15, True),
        (0.38, 0.12, 3.0, True),
        (50.1, 50.0, 1.0, True),
    ]
    assert_rows(
        upsets.format_report(small_table(spark, counts, schema)).drop(*upsets.METRICS),
        rates,
    )


def test_typed_reader_nulls_only_invalid_values(spark, tmp_path):
    ratings = [
        "+1500",
        "-7",
        '"1500"',
        " 1500",
        "6.0",
        "4294967295",
        "1,500",
        "١٥٠٠",
        "",
    ]
    lines = [
        make_csv_line(white=f'"{r}"' if "," in r else r, opening=n)
        for n, r in enumerate(ratings)
    ]
    lines += [
        make_csv_line(opening='"a, ""b"""') + ",extra",
        make_csv_line(opening='"open'),
        "short,w",
    ]
    games = read_games_csv(spark, write_export(tmp_path / "games.csv", lines))
    parsed = [1500, -7, 1500, None, None, None, None, None, None]
    expected = [(str(n), rating, "1.") for n, rating in enumerate(parsed)]
    expected += [
        ('a, "b"', 1200, "1."),
        ("open,60+0,Time forfeit,1.", 1200, None),
        (None,) * 3,
    ]
    assert_rows(games.select("opening", "white_elo", "an"), expected)


def test_audit_reports_paths_relative_to_input_dir(spark, exports):
    expected = [
        ("2025/a+b.csv", 3, 0, 0, 3),
        ("c.csv", 6, 2, 1, 3),
        ("no games.csv", 0, 0, 0, 0),
    ]
    assert_rows(game_lines.audit_files(read_export_lines(spark, exports)), expected)


def test_header_is_skipped_once_when_file_spans_partitions(spark, tmp_path):
    path = write_export(
        tmp_path / "big.csv", [make_csv_line(white="?")] * 200, header=make_csv_line()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_export_lines(spark, path)
        assert lines.rdd.getNumPartitions() > 5
        assert collect_sorted_rows(game_lines.audit_files(lines)) == [
            ("big.csv", 200, 0, 200, 0)
        ]


def test_lenient_parsing_skips_only_first_line_and_blank_lines(spark, tmp_path):
    lines = [
        make_csv_line(opening='"Kings" Gambit'),
        "\t",
        "",
        "  ",
        HEADER,
        make_csv_line(opening='"'),
    ] * 20
    write_export(tmp_path / "in/blank first.csv", lines, header="")
    write_export(tmp_path / "in/usual.csv", lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        games = read_games_csv(spark, str(tmp_path / "in")).collect()
    assert len(games) == 160
    assert sum(game.opening == "Kings Gambit" for game in games) == 40

    rows = [
        (name, *numbered_line)
        for name in ("a.csv", "b.csv")
        for numbered_line in enumerate(lines, 2)
    ]
    comparison = game_lines.compare_parse_modes(table(spark, "game_lines", rows))
    report = upset_analysis.report_upsets(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    ).first()
    totals = [(name, report[name]) for name in upsets.METRICS]
    assert_rows(comparison.groupBy("metric").sum("lenient_n"), totals)


FILE_NAMES = [
    *(
        "a.csv",
        "_b.csv",
        "_2025[1]/c.csv",
        ".d/e.csv",
        ".d/_f/.g h%20é.csv",
        "_day=1.csv",
    ),
    *(
        "_day=1/a.csv",
        "_day=1/_b.csv",
        ".x=1.csv",
        "_metadata.csv",
        "_metadata_old/a.csv",
    ),
    *("_common_metadata/_a.csv", "half._COPYING_/a.csv", "folder.csv/_a${b}.csv"),
]


@pytest.mark.parametrize("listed_by", ["driver", "tasks", "patterns"])
def test_each_file_is_read_once_regardless_of_name(
    spark, tmp_path, monkeypatch, listed_by
):
    input_dir = tmp_path / "_in [1]"
    for name in [*FILE_NAMES, "_notes.txt"]:
        write_export(input_dir / name, [make_csv_line()] * 5, header=make_csv_line())
    (input_dir / "_empty.csv").touch()
    if listed_by == "patterns":
        monkeypatch.setattr(filesystem, "arrow_uri", lambda *_: "unknown://to/pyarrow")
    discovery_threshold = "0" if listed_by == "tasks" else "32"
    sql_conf = {"sources.parallelPartitionDiscovery.threshold": discovery_threshold}
    sql_conf |= {"files.maxPartitionBytes": "200", "files.openCostInBytes": "0"}
    with settings(
        spark, {f"spark.sql.{name}": value for name, value in sql_conf.items()}
    ):
        audit = game_lines.audit_files(read_export_lines(spark, str(input_dir)))
    assert_rows(audit, [(name, 5, 0, 0, 5) for name in FILE_NAMES])


def test_all_entry_points_count_each_game_once_without_python_udfs(spark, tmp_path):
    for name in FILE_NAMES:
        write_export(tmp_path / "in" / name, [make_csv_line()], header=make_csv_line())
    input_dir = str(tmp_path / "in")
    games = read_games_csv(spark, input_dir)
    assert games.count() == len(FILE_NAMES) and games.sparkSession is spark
    assert not any(
        node in get_physical_plan(games) for node in ("Python", "Arrow", "Exchange")
    )
    assert {n for _, n in upset_analysis.count_upsets(spark, input_dir).collect()} == {
        len(FILE_NAMES)
    }
    report = upset_analysis.report_upsets(
        spark, input_dir, str(tmp_path / "out")
    ).first()
    assert report.total_games == len(FILE_NAMES)
    assert [
        read_games_csv(spark, f"{input_dir}/{n}").count() for n in FILE_NAMES[:6]
    ] == [1] * 6


def test_parses_only_valid_dates_and_times_regardless_of_session_timezone(spark):
    leap_day = date(2024, 2, 29)
    expected = [
        ("2024.02.29", "23:59:59", leap_day, 1709247600),
        ("2024.02.29", "24:00:00", leap_day, None),
        ("2024.02.29", "7:05", leap_day, None),
        ("2024.02.29", "10:00:60", leap_day, None),
        *[
            (day, "10:00:00", None, None)
            for day in ("2025.02.29", "2025.2.1", "2025-02-01", None)
        ],
        *[
            (day, "10:00:00", None, None)
            for day in ("????.??.??", "0000.01.01", "2025.02.01\n")
        ],
    ]
    games = small_table(
        spark, [row[:2] for row in expected], "utcdate string, utctime string"
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert_rows(
            games.select("*", game_date(), F.unix_seconds(game_hour())), expected
        )


def test_trailing_week_spans_calendar_days(spark):
    games = [
        ("2025.01.01", "1-0", 1000, 1400, "Time forfeit"),
        ("2025.01.07", "1-0", 1400, 1400, "Normal"),
        ("2025.01.08", "1-0", 1400, 1400, "Time forfeit"),
        ("unknown", "1-0", 1000, 1400, "Normal"),
    ]
    daily_stats = upsets.aggregate_by_day(
        small_table(spark, games, f"utcdate string, {OUTCOME_SCHEMA}")
    )
    expected = [(1, 1, 1, 1, 1, 1.0), (7, 1, 0, 0, 0, 2.0), (8, 1, 1, 0, 0, 0.0)]
    assert_rows(
        daily_stats, [(date(2025, 1, day), *counts) for day, *counts in expected]
    )


def test_metrics_with_zero_denominator_are_null(spark):
    games = small_table(
        spark, [(None, "1-0", 1, 1, "Normal")], f"time_control string, {OUTCOME_SCHEMA}"
    )
    assert collect_sorted_rows(upsets.compute_significance(games)) == [
        (0, 0, 0, 1, None, None, None)
    ]
    verdict = upsets.with_verdict(upsets.count_games(games))
    assert collect_sorted_rows(verdict) == [(1, 0, 0, 0, 0.0, 0.0, None, None)]


def test_player_stats_handle_self_play_and_null_opponent(spark):
    rows = [
        ("a", "a", "-", "1-0", 0, 400, "Time forfeit"),
        (None, "", "-", "0-1", 400, 0, None),
    ]
    games = small_table(
        spark,
        rows,
        f"white string, black string, time_control string, {OUTCOME_SCHEMA}",
    )
    assert_rows(
        upsets.build_player_profiles(games), [("a", 2, 1, 1, 1, 1), ("", 1, 1, 0, 0, 0)]
    )
    assert collect_sorted_rows(game_estimates.estimate_distinct_players(games)) == [
        ("-", 2, 2, 2)
    ]
