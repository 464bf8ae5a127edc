"""DuckDB SQL equivalents of the matrix queries."""

NON_CONSTANT_ROWS = "SELECT * FROM matrix_rows WHERE len(list_distinct(vals)) > 1"

UNIQUE_ROWS = """
SELECT set_id, operand, row_number() OVER (PARTITION BY set_id, operand ORDER BY vals) - 1 AS new_row_no, vals, copies
FROM (SELECT set_id, operand, vals, count(*) AS copies FROM matrix_rows GROUP BY ALL)"""

DIAGONAL_PRODUCT = """
SELECT set_id, operand, count(entry) AS factors, coalesce(product(entry), 1) AS diagonal_product
FROM (SELECT *, CASE WHEN row_no >= 0 THEN nullif(vals[row_no + 1], 0) END AS entry FROM matrix_rows) GROUP BY ALL"""

CARTESIAN_PRODUCT = """
WITH RECURSIVE arrays AS (
    SELECT set_id, vals, row_number() OVER (PARTITION BY set_id ORDER BY row_no) AS turn,
           count(*) OVER (PARTITION BY set_id) AS turns
    FROM matrix_rows WHERE operand = 'b'
), elements AS (
    SELECT set_id, turn, len(vals) AS size, unnest(vals) AS element, unnest(range(len(vals))) AS place FROM arrays
), grown(set_id, turns, combination_no, combination) AS (
    SELECT set_id, turns, 0::BIGINT, []::BIGINT[] FROM arrays WHERE turn = 1
    UNION ALL
    SELECT g.set_id, turns, combination_no * size + place, list_append(combination, element)
    FROM grown g JOIN elements e ON g.set_id = e.set_id AND turn = len(combination) + 1
)
SELECT set_id, combination_no, combination FROM grown WHERE len(combination) = turns"""

ROWS_OVERLAPPING_ALL = """
SELECT set_id, row_no, vals FROM matrix_rows x WHERE operand = 'x' AND NOT EXISTS (
    SELECT 1 FROM matrix_rows b WHERE b.operand = 'b' AND b.set_id = x.set_id AND NOT list_has_any(x.vals, b.vals)
)"""

_SQUARED_DISTANCES = """
SELECT x.set_id, x.row_no AS x_row, y.row_no AS y_row,
       coalesce(list_sum([
           (x.vals[i]::HUGEINT - y.vals[i]) * (x.vals[i]::HUGEINT - y.vals[i]) FOR i IN range(1, len(x.vals) + 1)
       ]), 0) AS squared
FROM matrix_rows x JOIN matrix_rows y ON x.set_id = y.set_id AND len(x.vals) = len(y.vals)
WHERE x.operand = 'x' AND y.operand = 'y'"""

PAIRWISE_DISTANCES = f"SELECT set_id, x_row, y_row, sqrt(squared) AS distance FROM ({_SQUARED_DISTANCES})"

NEAREST_ROWS = f"""
SELECT set_id, y_row, (row_number() OVER (PARTITION BY set_id, y_row ORDER BY squared, x_row))::INT AS place,
       x_row, sqrt(squared) AS distance
FROM ({_SQUARED_DISTANCES}) QUALIFY place <= 5"""
