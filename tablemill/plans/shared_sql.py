"""DuckDB SQL fragments shared by the ``sql`` modules of several domains.

Those modules define a simple reference query for each job. The tests compare job output against those queries.
"""

# The regexp_replace arguments that trim leading and trailing Unicode whitespace.
STRIP_REGEX_ARGS = r"'^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'"
INTEGER_PATTERN = "'[+-]?[0-9]+'"
DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

LINES_CTE = r"""
lines AS (
    SELECT file_id, kind, line_no::INT AS line_no, line
    FROM (SELECT file_id, kind, len(pieces) AS piece_count, unnest(pieces) AS line,
                 generate_subscripts(pieces, 1) AS line_no
          FROM (SELECT file_id, kind, regexp_split_to_array(body, '\r?\n') AS pieces FROM input_files))
    WHERE line_no < piece_count OR line <> '')"""
