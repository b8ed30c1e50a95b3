"""DuckDB reference queries for the mission jobs."""

from tablemill.plans.shared_sql import LINES_CTE

SUCCESSFUL_MISSIONS_SQL = f"""
WITH {LINES_CTE},
missions AS (SELECT *, [nullif(field, '') FOR field IN string_split(line, chr(9))] AS f
             FROM lines WHERE kind = 'missions')
SELECT file_id, line_no, string_split(f[1], '(')[1] AS spacecraft,
       CASE WHEN regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND f[2] >= '0001'
            THEN try_cast(f[2] AS DATE) END AS launch_date,
       f[3] AS carrier_rocket, trim(f[4], ' ') AS operator_name, f[5] AS mission_type
FROM missions WHERE len(f) = 6 AND f[6] ILIKE 'success%'
"""

MISSION_COUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, lower(operator) NULLS FIRST, lower(kind) NULLS FIRST) AS place,
       min(operator) AS operator_name, min(kind) AS mission_type, count(*) AS mission_count
FROM (SELECT operator_name AS operator, rtrim(mission_type, ' ') AS kind FROM ({SUCCESSFUL_MISSIONS_SQL}))
GROUP BY lower(operator), lower(kind) HAVING count(*) > 1
"""
