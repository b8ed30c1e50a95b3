"""DuckDB reference queries for the company jobs."""

DECODED_ACCOUNTS_SQL = """
SELECT *, first_name || ' ' || last_name AS full_name,
       if(id[-2] IN ('0', '2', '4', '6', '8'), 'Female', 'Male') AS gender,
       CASE WHEN length(id) >= 12 THEN if(regexp_matches(id, '^[0-9]{4}'), try_cast(id[:4] AS INT), NULL)
            WHEN regexp_matches(id, '^[0-9]{2}') THEN id[:2]::INT + if(id[:2]::INT > 26, 1900, 2000)
       END AS birth_year
FROM (SELECT *, rtrim(national_id, ' ') AS id FROM user_accounts)
"""

DECODED_IDS_SQL = (
    f"SELECT account_id, full_name, gender, birth_year FROM ({DECODED_ACCOUNTS_SQL})"
)

DUPLICATE_USER_NAMES_SQL = """
SELECT row_number() OVER (ORDER BY folded DESC NULLS LAST) AS place, min(user_name) AS user_name,
       count(*) AS account_count
FROM (SELECT user_name, lower(rtrim(user_name, ' ')) AS folded FROM user_accounts)
GROUP BY folded HAVING count(*) > 1
"""

UNIQUE_USER_NAMES_SQL = """
WITH RECURSIVE passes(account_id, user_name, renames, changed) AS (
    SELECT account_id, user_name, 0, true FROM user_accounts
    UNION ALL
    SELECT account_id, if(nth > 1, user_name || nth, user_name), renames + (nth > 1)::INT, max(nth) OVER () > 1
    FROM (SELECT *, if(user_name IS NULL, 1,
                       row_number() OVER (PARTITION BY lower(rtrim(user_name, ' ')) ORDER BY account_id)) AS nth
          FROM passes WHERE changed))
SELECT account_id, user_name, renames FROM passes WHERE NOT changed
"""

PRODUCT_CATALOG_SQL = """
SELECT DISTINCT p_partkey AS product_id, s_suppkey AS supplier_id, p_name AS product, s_name AS company,
       p_type AS category
FROM lineitem JOIN part ON l_partkey = p_partkey JOIN supplier ON l_suppkey = s_suppkey
WHERE p_type IS NOT NULL
"""

EMPLOYEES_PER_REGION_SQL = """
SELECT r_regionkey AS region_id, r_name AS region_name, count(DISTINCT c_custkey) AS employee_count
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY ALL
"""

MANAGERS_SQL = """
SELECT e.account_id, e.first_name, e.last_name, e.job_title,
       e.courtesy_title || ' ' || e.first_name || ' ' || e.last_name AS employee_name,
       if(e.reports_to IS NULL, 'Nobody', m.job_title || ' ' || m.first_name || ' ' || m.last_name)
           AS manager_name
FROM user_accounts e LEFT JOIN user_accounts m ON e.reports_to = m.account_id
"""

MANAGEMENT_CHAIN_SQL = """
WITH RECURSIVE below(account_id, status, top_id, depth) AS (
    SELECT account_id, if(reports_to IS NULL, 'rooted', 'dangling'), account_id, 0 FROM user_accounts
    WHERE reports_to IS NULL OR reports_to NOT IN (SELECT account_id FROM user_accounts)
    UNION ALL
    SELECT e.account_id, status, top_id, depth + 1
    FROM user_accounts e JOIN below ON e.reports_to = below.account_id)
SELECT account_id, coalesce(status, 'loop') AS status, top_id, depth
FROM user_accounts LEFT JOIN below USING (account_id)
"""
