"""DuckDB reference queries for the college jobs. Model fits and tail probabilities have no SQL equivalent."""

from tablemill.plans.colleges.columns import MEASURE_TYPES, MEASURES
from tablemill.plans.shared_sql import DECIMAL_PATTERN, INTEGER_PATTERN, LINES_CTE

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
_CSV_RECORDS_CTE = f"""{LINES_CTE},
records AS (
    SELECT file_id, line_no,
           [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}', 1)] AS fields
    FROM lines WHERE kind = 'college' AND regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN})*'))"""

_CSV_MEASURES = ", ".join(
    f"if(regexp_full_match(trim(f[{position}], ' '), {DECIMAL_PATTERN if dtype == 'double' else INTEGER_PATTERN}), "
    f"try_cast(f[{position}] AS {dtype}), NULL) AS {name}"
    for position, (name, dtype) in enumerate(MEASURE_TYPES.items(), start=3)
)

CSV_COLLEGES_SQL = f"""
WITH {_CSV_RECORDS_CTE},
typed AS (
    SELECT file_id, line_no, f[1] AS college, f[2] AS private, {_CSV_MEASURES}, list_count(f[3:]) AS given
    FROM (SELECT *, [if(field IN ('', 'NA'), NULL, field) FOR field IN fields] AS f
          FROM records WHERE line_no > 1 AND len(fields) = 15))
SELECT * EXCLUDE (given) FROM typed
WHERE list_count([{", ".join(MEASURES)}]) = given AND isfinite(coalesce(s_f_ratio, 0))
"""

CSV_COLUMN_TYPES_SQL = f"""
WITH {_CSV_RECORDS_CTE},
cells AS (
    SELECT r.line_no > 1 AS is_data, (generate_subscripts(h.fields, 1) - 1)::INT AS column_no,
           unnest(h.fields) AS name, unnest(r.fields) AS cell
    FROM records h JOIN records r ON h.file_id = r.file_id AND len(h.fields) = len(r.fields)
    WHERE h.line_no = 1)
SELECT column_no, if(name = '', 'Unnamed: ' || column_no, name) AS column_name,
       CASE WHEN bool_and(regexp_full_match(value, {INTEGER_PATTERN})) THEN 'bigint'
            WHEN NOT bool_and(regexp_full_match(value, {DECIMAL_PATTERN}) AND isfinite(try_cast(value AS DOUBLE)))
            THEN 'string' ELSE 'double' END AS inferred_type,
       count(value) AS value_count, count(*) FILTER (is_data AND value IS NULL) AS missing_count
FROM (SELECT *, if(is_data AND cell NOT IN ('', 'NA'), trim(cell, ' '), NULL) AS value FROM cells)
GROUP BY ALL
"""

_ELITE_EXPR = "CASE WHEN top10perc BETWEEN 1 AND 50 THEN 'No' WHEN top10perc BETWEEN 51 AND 100 THEN 'Yes' END"
_CELLS_CTE = f"""
cells AS (
    SELECT * FROM (SELECT row_no, private, {_ELITE_EXPR} AS elite, unnest({MEASURES}) AS column_name,
                          unnest([{", ".join(MEASURES)}]) AS value FROM colleges)
    WHERE isfinite(value))"""
_QUARTILE_EXPRS = "quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3"

DESCRIBE_SQL = f"""
WITH {_CELLS_CTE}
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, {_QUARTILE_EXPRS}, max(value) AS max_value
FROM (SELECT unnest({MEASURES}) AS column_name) LEFT JOIN cells USING (column_name) GROUP BY column_name
"""

TAIL_QUANTILES_SQL = f"""
WITH {_CELLS_CTE}
SELECT column_name, count(*) AS n, quantile_cont(value, 0.01) AS p1, quantile_cont(value, 0.1) AS p10,
       median(value) AS p50, quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.99) AS p99
FROM cells GROUP BY column_name
"""

CATEGORY_COUNTS_SQL = """
SELECT *, count(*) AS n
FROM (SELECT unnest(['private', 'district']) AS column_name, unnest([private, district]) AS level FROM colleges)
WHERE level IS NOT NULL GROUP BY ALL
"""

ELITE_COUNTS_SQL = f"""
SELECT elite, count(class) AS n, (row_number() OVER (ORDER BY count(class) DESC, elite))::INT AS place
FROM (SELECT unnest(['No', 'Yes']) AS elite)
LEFT JOIN (SELECT {_ELITE_EXPR} AS class FROM colleges) ON class = elite GROUP BY elite
"""

_RANGE_EXPRS = """min(value) - if(min(value) = max(value), 0.5, 0) AS low,
            max(value) + if(min(value) = max(value), 0.5, 0) AS high"""
_BIN_EXPR = "least(floor((value - low) * bins / (high - low)), bins - 1)::INT"
_BIN_COUNTS_CTE = f"""
ranges AS (SELECT comparison, {_RANGE_EXPRS} FROM series JOIN cells USING (column_name) GROUP BY comparison),
grid AS (SELECT *, unnest(range(bins))::INT AS bin FROM series JOIN ranges USING (comparison)),
counts AS (
    SELECT comparison, grid.column_name, bin, low + bin * (high - low) / bins AS lower_edge,
           low + (bin + 1) * (high - low) / bins AS upper_edge, count(value) AS n
    FROM grid LEFT JOIN cells ON cells.column_name = grid.column_name AND bin = {_BIN_EXPR} GROUP BY ALL)"""

HISTOGRAMS_SQL = f"""
WITH {_CELLS_CTE},
series AS (
    SELECT column_name AS comparison, *
    FROM (SELECT unnest(['apps', 'accept', 'grad_rate', 'room_board', 'phd']) AS column_name, 10 AS bins
          UNION ALL SELECT unnest(['top10perc', 'outstate', 'books', 'expend', 'personal']), 15)),
{_BIN_COUNTS_CTE}
SELECT * EXCLUDE (comparison) FROM counts
"""

SHARED_HISTOGRAMS_SQL = f"""
WITH {_CELLS_CTE},
series AS (SELECT comparison, unnest(string_split(comparison, '_')) AS column_name, 10 AS bins
           FROM (SELECT unnest(['apps_accept', 'expend_top10perc']) AS comparison)),
{_BIN_COUNTS_CTE}
SELECT * FROM counts
"""

PAIR_DENSITY_SQL = f"""
WITH {_CELLS_CTE},
ranges AS (SELECT column_name, 10 AS bins, {_RANGE_EXPRS} FROM cells
           WHERE column_name IN ('top10perc', 'apps', 'enroll') GROUP BY column_name),
binned AS (SELECT row_no, column_name, {_BIN_EXPR} AS bin FROM cells JOIN ranges USING (column_name))
SELECT x.column_name AS x_column, y.column_name AS y_column, x.bin AS x_bin, y.bin AS y_bin, count(*) AS n
FROM binned x JOIN binned y USING (row_no) GROUP BY ALL
"""

_BOX_STATS_CTE = f"""
quartiles AS (SELECT box, count(*) AS n, {_QUARTILE_EXPRS} FROM members GROUP BY box),
fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM members JOIN quartiles USING (box))
SELECT box.*, n, q1, median, q3, least(q1, min(value) FILTER (inside)) AS whisker_low,
       greatest(q3, max(value) FILTER (inside)) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY box, n, q1, median, q3"""

BOXES_BY_GROUP_SQL = f"""
WITH {_CELLS_CTE},
members AS (
    SELECT struct_pack(group_column := 'private', group_value := private, column_name) AS box, value FROM cells
    WHERE private IS NOT NULL AND column_name NOT IN ('room_board', 'books', 'personal')
    UNION ALL
    SELECT struct_pack(group_column := 'elite', group_value := elite, column_name), value FROM cells
    WHERE elite IS NOT NULL AND column_name = 'outstate'),
{_BOX_STATS_CTE}
"""

BOXES_BY_COLUMN_SQL = f"""
WITH {_CELLS_CTE},
members AS (SELECT struct_pack(column_name) AS box, value FROM cells
            WHERE column_name IN ('apps', 'accept', 'room_board', 'personal', 'books')),
{_BOX_STATS_CTE}
"""

OUTLIERS_SQL = f"""
WITH {_CELLS_CTE}, quartiles AS (SELECT column_name, {_QUARTILE_EXPRS} FROM cells GROUP BY column_name)
SELECT row_no, college, column_name, value, if(value < q1, 'low', 'high') AS side
FROM cells JOIN quartiles USING (column_name) JOIN colleges USING (row_no)
WHERE value NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
"""

_SECTION_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{section}' AS section, count(*) AS row_count, coalesce(sum(n), 0)::BIGINT AS n_total,
               coalesce(max(n), 0) AS n_max FROM ({sql})"""
    for section, sql in {
        "college_describe": DESCRIBE_SQL,
        "college_elite_counts": ELITE_COUNTS_SQL,
        "college_histograms": HISTOGRAMS_SQL,
        "college_shared_histograms": SHARED_HISTOGRAMS_SQL,
        "college_box_by_group": BOXES_BY_GROUP_SQL,
        "college_box_columns": BOXES_BY_COLUMN_SQL,
        "college_pair_density": PAIR_DENSITY_SQL,
    }.items()
)

REPORT_OVERVIEW_SQL = f"""
WITH colleges AS MATERIALIZED (SELECT (file_id, line_no) AS row_no, * FROM ({CSV_COLLEGES_SQL}))
{_SECTION_COUNTS_SQL}
"""

_COMPLETE_ROWS_CTE = """
complete AS (
    SELECT * FROM colleges
    WHERE isfinite(s_f_ratio) AND COLUMNS('^(grad_rate|top10perc|outstate|books|private|district)$') IS NOT NULL)"""

UNSEEN_LEVELS_SQL = f"""
WITH {_COMPLETE_ROWS_CTE}
SELECT column_name, level, n AS row_count FROM ({CATEGORY_COUNTS_SQL})
WHERE NOT EXISTS (FROM complete WHERE level = if(column_name = 'private', private, district))
"""

DESIGN_MATRIX_SQL = f"""
WITH {_COMPLETE_ROWS_CTE},
levels AS (SELECT list_sort(list(DISTINCT private))[2:] AS privates,
                  list_sort(list(DISTINCT district))[2:] AS districts FROM complete)
SELECT row_no,
       [1, top10perc, outstate, books, s_f_ratio] || [(level = private)::DOUBLE FOR level IN privates]
           || [(level = district)::DOUBLE FOR level IN districts] AS design,
       grad_rate::DOUBLE AS label
FROM complete, levels
"""
