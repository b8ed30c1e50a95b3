"""DuckDB reference queries for the point and vector jobs. Nearest neighbours are computed by brute force."""

from tablemill.plans.shared_sql import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    LINES_CTE,
    STRIP_REGEX_ARGS,
)

_FIELDS_CTE = f"""{LINES_CTE},
split AS (SELECT *, [regexp_replace(field, {STRIP_REGEX_ARGS}) FOR field IN string_split(line, ',')] AS f FROM lines),
fields AS (
    SELECT *, try_cast(f[1] AS DOUBLE) AS x, try_cast(f[2] AS DOUBLE) AS y,
           regexp_full_match(f[1], {DECIMAL_PATTERN}) AND regexp_full_match(f[2], {DECIMAL_PATTERN})
               AND isfinite(x) AND isfinite(y) AS has_point
    FROM split)"""

TRAINING_LINES_SQL = f"""
WITH {_FIELDS_CTE}
SELECT file_id, line_no,
       CASE WHEN len(f) <> 3 THEN 'skipped'
            WHEN has_point AND regexp_full_match(f[3], {INTEGER_PATTERN}) AND try_cast(f[3] AS INT) IS NOT NULL THEN 'ok'
            ELSE 'bad_number' END AS status,
       if(status = 'ok', x, NULL) AS width, if(status = 'ok', y, NULL) AS length,
       if(status = 'ok', try_cast(f[3] AS INT), NULL) AS label
FROM fields WHERE kind = 'datapoints'
"""

TEST_POINTS_SQL = rf"""
WITH {LINES_CTE}
SELECT file_id, line_no, try_cast(pair.a AS DOUBLE) AS x, try_cast(pair.b AS DOUBLE) AS y
FROM (SELECT *, regexp_extract(line, '\(([0-9.]+),[\t-\r\x85\pZ]*([0-9.]+)\)', ['a', 'b']) AS pair
      FROM lines WHERE kind = 'testpoints')
WHERE isfinite(x) AND isfinite(y)
"""

LABELLED_POINTS_SQL = f"""
WITH {_FIELDS_CTE}
SELECT file_id, line_no, x, y, (y + x > 0)::INT AS side, printf('(%.2f,%.1f), %d', x, y, side) AS labelled_line
FROM fields WHERE kind = 'unlabelled' AND len(f) = 2 AND has_point
"""

SIDE_TOTALS_SQL = f"""
SELECT side, count(*) AS point_count, min(x) AS min_x, max(x) AS max_x FROM ({LABELLED_POINTS_SQL}) GROUP BY side
"""

# k-NN majority vote (k = 10). Expects a preceding CTE named pairs with columns (query, neighbour, label, distance).
_VOTES_CTE = """
nearest AS (
    SELECT *, (row_number() OVER (PARTITION BY query ORDER BY round(distance, 9), neighbour))::INT AS place
    FROM pairs QUALIFY place <= 10),
votes AS (
    SELECT query, label AS predicted_label, count(*)::INT AS votes FROM nearest GROUP BY query, label
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY count(*) DESC, min(place)) = 1)"""

_TRAINING_CTE = f"""
training AS (SELECT dense_rank() OVER (ORDER BY file_id, line_no) AS id, *
             FROM ({TRAINING_LINES_SQL}) WHERE status = 'ok')"""

_TEST_VOTES_CTE = f"""{_TRAINING_CTE},
tests AS (SELECT dense_rank() OVER (ORDER BY file_id, line_no) AS query, * FROM ({TEST_POINTS_SQL})),
pairs AS (SELECT query, id AS neighbour, label, sqrt((x - width) ** 2 + (y - length) ** 2) AS distance
          FROM tests, training),
{_VOTES_CTE}"""

CLASSIFIED_POINTS_SQL = f"WITH {_TEST_VOTES_CTE} SELECT * EXCLUDE (query) FROM tests JOIN votes USING (query)"

NEAREST_TRAINING_POINTS_SQL = f"""
WITH {_TEST_VOTES_CTE}
SELECT tests.file_id, tests.line_no, place, training.file_id AS training_file_id,
       training.line_no AS training_line_no, training.label, distance
FROM tests JOIN nearest USING (query) JOIN training ON id = neighbour
"""

CONFUSION_COUNTS_SQL = f"""
WITH {_TRAINING_CTE},
pairs AS (SELECT a.id AS query, b.id AS neighbour, b.label,
                 sqrt((a.width - b.width) ** 2 + (a.length - b.length) ** 2) AS distance
          FROM training a JOIN training b ON a.id <> b.id),
{_VOTES_CTE}
SELECT label, predicted_label, count(*) AS point_count,
       sum(if(label = predicted_label, count(*), 0)) OVER () / sum(count(*)) OVER () AS accuracy
FROM training JOIN votes ON id = query GROUP BY label, predicted_label
"""

_VECTOR_PAIRS_CTE = """
vectors AS (SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
            WHERE len(embedding) = 64 AND len([value FOR value IN embedding IF isfinite(value)]) = 64),
all_pairs AS (SELECT a.vec_id AS query, b.vec_id AS neighbour, b.label, list_distance(a.vector, b.vector) AS distance
              FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id)"""

NEAREST_VECTORS_SQL = f"""
WITH {_VECTOR_PAIRS_CTE}, pairs AS (FROM all_pairs), {_VOTES_CTE}
SELECT query AS vec_id, place, neighbour AS neighbour_id, distance FROM nearest
"""

CLASSIFIED_VECTORS_SQL = f"""
WITH {_VECTOR_PAIRS_CTE}, pairs AS (FROM all_pairs WHERE label IS NOT NULL), {_VOTES_CTE}
SELECT vec_id, label, predicted_label, coalesce(votes, 0) AS votes FROM vectors LEFT JOIN votes ON vec_id = query
"""
