"""DuckDB SQL equivalents of the series queries."""

WITH_PREDECESSORS = """
WITH points AS (
    SELECT *, CASE WHEN lag(pos) OVER along = pos - 1 THEN lag(val) OVER along END AS before
    FROM series_points WINDOW along AS (PARTITION BY series_id ORDER BY pos)
)"""

NEGATED_BETWEEN = """
SELECT *, CASE WHEN val BETWEEN 4 AND 7 THEN -val ELSE val END AS new_val FROM series_points"""

MAX_REPLACED = """
SELECT *, CASE WHEN val < max(val) OVER (PARTITION BY series_id) THEN val ELSE 0 END AS new_val FROM series_points"""

MATCHING_MULTISETS = """
SELECT series_id, len(sorted) AS n, min(series_id) OVER alike AS first_match, count(*) OVER alike AS match_count
FROM (SELECT series_id, list(val ORDER BY val) AS sorted FROM series_points GROUP BY ALL)
WINDOW alike AS (PARTITION BY sorted)"""

MAX_AFTER_ZERO = f"""{WITH_PREDECESSORS}
SELECT series_id, max(val) FILTER (before = 0) AS max_after_zero FROM points GROUP BY ALL"""

VALUE_FREQUENCIES = """
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY first_pos) AS appearance_no,
       row_number() OVER (PARTITION BY series_id ORDER BY val) AS value_no
FROM (SELECT series_id, val, count(*) AS occurrences, min(pos) AS first_pos FROM series_points GROUP BY ALL)"""

RUN_LENGTHS = f"""{WITH_PREDECESSORS}
SELECT series_id, run_no, min(pos) AS start_pos, val, count(*) AS run_length FROM (
    SELECT *, count(*) FILTER (before IS DISTINCT FROM val) OVER (PARTITION BY series_id ORDER BY pos) AS run_no
    FROM points
) GROUP BY ALL"""

SORTED_VALUES = """
SELECT row_number() OVER (ORDER BY val, series_id, pos) - 1 AS sorted_pos, val, series_id, pos FROM series_points"""

# Evaluates all 101 percentiles, scaled by 100 for exact integer arithmetic.
FIRST_PERCENTILE_ABOVE = """
WITH sizes AS (
    SELECT series_id, count(*) AS n, quantile_cont(val::DOUBLE, 0.5) AS median,
           100 * avg((val > 60)::INT) AS percent_above
    FROM series_points GROUP BY ALL
), steps AS (
    SELECT series_id, row_number() OVER rising - 1 AS place, val::HUGEINT AS low,
           coalesce(lead(val) OVER rising, val)::HUGEINT AS high
    FROM series_points WINDOW rising AS (PARTITION BY series_id ORDER BY val, pos)
), curve AS (
    SELECT series_id, p, 100 * low + (high - low) * ((n - 1) * p % 100) AS hundredths
    FROM (SELECT *, (n - 1) * p // 100 AS place FROM (SELECT *, unnest(range(101)) AS p FROM sizes))
    JOIN steps USING (series_id, place)
)
SELECT series_id, n, median, (min(p) FILTER (hundredths > 6000))::INT AS first_percentile_above,
       (min(hundredths) FILTER (hundredths > 6000)) / 100 AS percentile_value, percent_above
FROM sizes JOIN curve USING (series_id) GROUP BY ALL"""

AFTER_ZERO_RESULTS = f"""{WITH_PREDECESSORS}
SELECT series_id, count(*) AS n, count(*) FILTER (before = 0) AS after_zero_count,
       max(val) FILTER (before = 0) AS max_after_zero
FROM points GROUP BY ALL"""

NEIGHBOURS_COMPARED = """
WITH pairs AS (
    SELECT series_id AS x_id, lead(series_id) OVER (ORDER BY series_id) AS y_id
    FROM (SELECT DISTINCT series_id FROM series_points) QUALIFY y_id IS NOT NULL
), xs AS (SELECT x_id, val FROM pairs JOIN series_points ON series_id = x_id
), ys AS (SELECT x_id, val FROM pairs JOIN series_points ON series_id = y_id)
SELECT x_id, y_id, coalesce(x.n, 0) AS only_in_x, coalesce(y.n, 0) AS only_in_y,
       coalesce(x.n, y.n) IS NULL AS same_multiset
FROM pairs
LEFT JOIN (SELECT x_id, count(*) AS n FROM (FROM xs EXCEPT ALL FROM ys) GROUP BY ALL) x USING (x_id)
LEFT JOIN (SELECT x_id, count(*) AS n FROM (FROM ys EXCEPT ALL FROM xs) GROUP BY ALL) y USING (x_id)"""
