"""The game queries in DuckDB SQL, over views of the input tables."""


def _flagged_games_sql(games: str) -> str:
    return f"""
    SELECT *,
           CASE result WHEN '1-0' THEN black_elo::HUGEINT - white_elo
                       WHEN '0-1' THEN white_elo::HUGEINT - black_elo END AS deficit,
           coalesce(deficit > 300, false) AS upset,
           coalesce(contains(termination, 'Time forfeit'), false) AS forfeit,
           coalesce(contains(termination, 'Time'), false) AS loose_forfeit
    FROM {games}"""


def _counts(upset_forfeit_col: str = "forfeit") -> str:
    return f"""count(*) AS total_games,
       count(*) FILTER (forfeit) AS total_time_forfeit,
       count(*) FILTER (upset) AS upset_total,
       count(*) FILTER (upset AND {upset_forfeit_col}) AS upset_time_forfeit"""


def _parse_integer_sql(text: str, data_type: str) -> str:
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS {data_type}), NULL)"


def upset_summary_sql(games: str) -> str:
    return f"""
    SELECT {_counts("loose_forfeit")},
           coalesce(100 * upset_time_forfeit / nullif(upset_total, 0), 0) AS upset_percentage,
           coalesce(100 * total_time_forfeit / nullif(total_games, 0), 0) AS total_percentage,
           upset_percentage / nullif(total_percentage, 0) AS ratio,
           ratio > 1 AS hypothesis_confirmed
    FROM ({_flagged_games_sql(games)})"""


_FLAGGED_GAMES = f"({_flagged_games_sql('games')})"
_METRICS = "total_games, total_time_forfeit, upset_total, upset_time_forfeit"
_RATIO = """coalesce((upset_time_forfeit / nullif(upset_total, 0))
                     / nullif(total_time_forfeit / nullif(total_games, 0), 0), 0)"""
_DATE = r"""if(regexp_full_match(utcdate, '\d{4}\.\d\d\.\d\d'),
               try_strptime(utcdate, '%Y.%m.%d')::DATE, NULL)"""

EXPORT_FIELDS = r"""
SELECT file_path, line_no, line_text,
       list_transform(
           regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*)?[^,]*)', 1),
           lambda field: if(starts_with(field, '"'),
               replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), field)) AS f
FROM game_lines WHERE ends_with(file_path, '.csv')
"""

VALID_LINES = f"""
SELECT file_path, line_no, f[4] AS result,
       {_parse_integer_sql("trim(f[7], ' ')", "BIGINT")} AS white_elo,
       {_parse_integer_sql("trim(f[8], ' ')", "BIGINT")} AS black_elo,
       f[14] AS termination
FROM ({EXPORT_FIELDS})
WHERE line_no > 1 AND len(f) >= 14 AND white_elo IS NOT NULL AND black_elo IS NOT NULL
"""

REJECTED_LINES = f"""
SELECT file_path, line_no, if(len(f) < 14, 'too_few_fields', 'bad_rating') AS reject_reason,
       line_text
FROM ({EXPORT_FIELDS}) ANTI JOIN ({VALID_LINES}) USING (file_path, line_no)
WHERE line_no > 1
"""

LENIENT_GAMES = f"""
SELECT file_path, g[1] AS event, g[2] AS white, g[3] AS black, g[4] AS result,
       g[5] AS utcdate, g[6] AS utctime,
       {_parse_integer_sql("g[7]", "INT")} AS white_elo,
       {_parse_integer_sql("g[8]", "INT")} AS black_elo,
       {_parse_integer_sql("g[9]", "INT")} AS white_rating_diff,
       {_parse_integer_sql("g[10]", "INT")} AS black_rating_diff,
       g[11] AS eco, g[12] AS opening, g[13] AS time_control, g[14] AS termination, g[15] AS an
FROM (SELECT *, list_transform(f, lambda field: nullif(field, '')) AS g FROM ({EXPORT_FIELDS}))
WHERE line_no > 1 AND trim(line_text, ' ') != ''
"""

UPSET_SUMMARY = upset_summary_sql("games")

UPSET_COUNTERS = f"""
SELECT * FROM (UNPIVOT (SELECT {_counts()} FROM ({_flagged_games_sql(f"({VALID_LINES})")}))
               ON {_METRICS} INTO NAME metric VALUE n)
WHERE n > 0
"""

GAME_FLAGS = f"""
SELECT white, black, utcdate, utctime, result, deficit::BIGINT AS winner_deficit,
       upset AS is_upset, forfeit AS is_time_forfeit
FROM {_FLAGGED_GAMES}
"""

PARSE_MODE_COMPARISON = f"""
WITH strict_counts AS (
    SELECT file_path, {_counts()} FROM ({_flagged_games_sql(f"({VALID_LINES})")}) GROUP BY 1
), lenient_counts AS (
    SELECT file_path, {_counts("loose_forfeit")} FROM ({_flagged_games_sql(f"({LENIENT_GAMES})")}) GROUP BY 1
), grid AS (
    SELECT DISTINCT file_path, unnest(split('{_METRICS}', ', ')) AS metric
    FROM game_lines WHERE ends_with(file_path, '.csv')
)
SELECT file_path, metric, coalesce(s.n, 0) AS strict_n, coalesce(l.n, 0) AS lenient_n,
       lenient_n - strict_n AS difference
FROM grid
LEFT JOIN (UNPIVOT strict_counts ON {_METRICS} INTO NAME metric VALUE n) s USING (file_path, metric)
LEFT JOIN (UNPIVOT lenient_counts ON {_METRICS} INTO NAME metric VALUE n) l
    USING (file_path, metric)
"""

UPSETS_BY_SEGMENT = f"""
SELECT dimension, coalesce(nullif(trim(label, ' '), ''), '(none)') AS segment, {_counts()},
       {_RATIO} AS ratio
FROM (SELECT upset, forfeit, unnest(['event', 'time_control', 'eco']) AS dimension,
             unnest([event, time_control, eco]) AS label FROM {_FLAGGED_GAMES})
GROUP BY 1, 2
"""

UPSETS_BY_RATING_GAP = f"""
SELECT min_gap::INT AS min_gap, upset_total, upset_time_forfeit, {_RATIO} AS ratio
FROM (SELECT min_gap, count(forfeit) AS total_games,
             count(*) FILTER (forfeit) AS total_time_forfeit,
             count(*) FILTER (deficit > min_gap) AS upset_total,
             count(*) FILTER (deficit > min_gap AND forfeit) AS upset_time_forfeit
      FROM range(0, 801, 50) gaps(min_gap) LEFT JOIN {_FLAGGED_GAMES} ON true GROUP BY 1)
"""

UPSETS_BY_DAY = f"""
WITH daily AS (
    SELECT {_DATE} AS game_date, {_counts()} FROM {_FLAGGED_GAMES} WHERE game_date IS NOT NULL GROUP BY 1
), weekly AS (
    SELECT game_date, sum(COLUMNS('total|upset')) OVER (
        ORDER BY game_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
    FROM daily
)
SELECT * FROM daily JOIN (SELECT game_date, {_RATIO} AS ratio_7d FROM weekly) USING (game_date)
"""

UPSETS_BY_HOUR = rf"""
SELECT timezone('UTC', {_DATE} + to_hours(try_cast(utctime[:2] AS INT))) AS hour_start, {_counts()}
FROM {_FLAGGED_GAMES}
WHERE regexp_full_match(utctime, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND hour_start IS NOT NULL
GROUP BY 1
"""

PLAYER_PROFILES = f"""
SELECT player, count(*) AS games_played,
       count(*) FILTER (upset AND won) AS upset_wins,
       count(*) FILTER (upset AND NOT won) AS upset_losses,
       count(*) FILTER (upset AND won AND forfeit) AS upset_wins_on_time,
       count(*) FILTER (upset AND NOT won AND forfeit) AS upset_losses_on_time
FROM (SELECT white AS player, result = '1-0' AS won, upset, forfeit FROM {_FLAGGED_GAMES}
      UNION ALL SELECT black, result = '0-1', upset, forfeit FROM {_FLAGGED_GAMES})
WHERE player IS NOT NULL GROUP BY 1
"""

_CONTINGENCY_COUNTS = """count(*) FILTER (upset AND forfeit) AS a, count(*) FILTER (upset AND NOT forfeit) AS b,
    count(*) FILTER (NOT upset AND forfeit) AS c, count(*) FILTER (NOT upset AND NOT forfeit) AS d,
    count(*) AS n, (a + c) / n AS p"""

UPSET_SIGNIFICANCE = f"""
SELECT a, b, c, d, a * d / nullif(b * c, 0) AS odds_ratio,
       if(least(a + b, c + d, a + c, b + d) > 0,
          (a / (a + b) - c / (c + d)) / sqrt(p * (1 - p) * (1 / (a + b) + 1 / (c + d))),
          NULL) AS z_score,
       (SELECT sum(a * d / n) / nullif(sum(b * c / n), 0)
        FROM (SELECT {_CONTINGENCY_COUNTS} FROM {_FLAGGED_GAMES} GROUP BY time_control)) AS adjusted_odds_ratio
FROM (SELECT {_CONTINGENCY_COUNTS} FROM {_FLAGGED_GAMES})
"""
