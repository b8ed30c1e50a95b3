"""DuckDB reference queries that define the expected output of the bookstore jobs."""

from tablemill.plans.shared_sql import STRIP_REGEX_ARGS

_ORDER_LINES_CTE = """
distinct_orders AS (SELECT DISTINCT * FROM book_orders),
lines AS (
    SELECT order_id, store_id, order_date, line_no::INT AS line_no, line.isbn, line.quantity, line.price
    FROM (SELECT *, unnest(order_lines) AS line, generate_subscripts(order_lines, 1) AS line_no
          FROM distinct_orders))"""

STORE_SALES_SQL = f"""
WITH {_ORDER_LINES_CTE}
SELECT s.store_id, store_name, count(DISTINCT o.order_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(quantity::DECIMAL(20, 0) * price), 0)::DECIMAL(38, 2) AS revenue
FROM stores s LEFT JOIN distinct_orders o USING (store_id) LEFT JOIN lines USING (order_id)
GROUP BY ALL
"""

AUTHOR_INVENTORY_SQL = """
WITH a AS (SELECT DISTINCT ON (author_id) * FROM authors WHERE author_id IS NOT NULL ORDER BY row_no),
     b AS (SELECT DISTINCT ON (isbn) * FROM books ORDER BY row_no),
     s AS (SELECT DISTINCT ON (store_id, isbn) * FROM stock WHERE store_id IS NOT NULL ORDER BY row_no),
     written AS (SELECT DISTINCT author_id, unnest(isbns) AS isbn FROM a)
SELECT author_id, first_name || ' ' || last_name AS author_name, count(DISTINCT b.isbn) AS titles,
       (2026 - year(birth_date))::INT AS age, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity::DECIMAL(20, 0) * price), 0)::DECIMAL(38, 2) AS stock_value
FROM a LEFT JOIN written USING (author_id) LEFT JOIN b ON b.isbn = written.isbn LEFT JOIN s ON s.isbn = b.isbn
GROUP BY ALL
"""

AUTHORS_PER_PUBLISHER_SQL = """
WITH a AS (SELECT DISTINCT ON (author_id) * FROM authors WHERE author_id IS NOT NULL ORDER BY row_no),
     b AS (SELECT DISTINCT ON (isbn) * FROM books ORDER BY row_no)
SELECT publisher_id, count(DISTINCT author_id) AS author_count, count(*) AS link_count
FROM (SELECT DISTINCT author_id, unnest(isbns) AS isbn FROM a) JOIN b USING (isbn)
WHERE publisher_id IS NOT NULL GROUP BY publisher_id
"""

PRIMARY_KEY_VIOLATIONS_SQL = f"""
WITH {_ORDER_LINES_CTE},
keys(table_name, key_id, key_isbn, incomplete) AS (
    SELECT 'authors', author_id, NULL::VARCHAR, false FROM authors WHERE author_id IS NOT NULL
    UNION ALL SELECT 'books', NULL, isbn, isbn IS NULL FROM books
    UNION ALL SELECT 'stores', store_id, NULL, store_id IS NULL FROM stores
    UNION ALL SELECT 'stock', store_id, isbn, store_id IS NULL OR isbn IS NULL FROM stock
    UNION ALL SELECT 'book_orders', order_id, NULL, order_id IS NULL FROM book_orders
    UNION ALL SELECT 'order_lines', order_id, isbn, isbn IS NULL FROM lines
    UNION ALL SELECT 'book_authors', author_id, isbn, isbn IS NULL
              FROM (SELECT author_id, unnest(isbns) AS isbn FROM authors WHERE author_id IS NOT NULL))
SELECT table_name, key_id, key_isbn, if(incomplete, 'null_key', 'duplicate') AS problem, count(*) AS row_count
FROM keys GROUP BY table_name, key_id, key_isbn, incomplete HAVING incomplete OR count(*) > 1
"""

FOREIGN_KEY_VIOLATIONS_SQL = f"""
WITH {_ORDER_LINES_CTE},
store_ids(name, store_id) AS (
    SELECT 'stock.store_id', store_id FROM stock
    UNION ALL SELECT 'book_orders.store_id', store_id FROM distinct_orders),
book_ids(name, isbn) AS (
    SELECT 'stock.isbn', isbn FROM stock
    UNION ALL SELECT 'order_lines.isbn', isbn FROM lines
    UNION ALL SELECT 'book_authors.isbn', unnest(isbns) FROM authors),
dangling(reference_name, missing_value) AS (
    SELECT name, store_id::VARCHAR FROM store_ids ANTI JOIN stores USING (store_id)
    UNION ALL SELECT name, isbn FROM book_ids ANTI JOIN books USING (isbn))
SELECT *, count(*) AS row_count FROM dangling WHERE missing_value IS NOT NULL GROUP BY ALL
"""

RULE_VIOLATIONS_SQL = f"""
WITH {_ORDER_LINES_CTE},
texts(table_name, row_ref, column_name, value, required, shortest, longest) AS (
    SELECT 'authors', row_no, 'first_name', first_name, true, 0, 50 FROM authors
    UNION ALL SELECT 'authors', row_no, 'last_name', last_name, true, 0, 50 FROM authors
    UNION ALL SELECT 'books', row_no, 'isbn', isbn, true, 13, 13 FROM books
    UNION ALL SELECT 'books', row_no, 'title', title, true, 0, 100 FROM books
    UNION ALL SELECT 'books', row_no, 'book_language', book_language, false, 0, 50 FROM books
    UNION ALL SELECT 'stores', store_id, 'store_name', store_name, true, 0, 100 FROM stores
    UNION ALL SELECT 'stores', store_id, 'address', address, true, 0, 100 FROM stores),
numbers(table_name, row_ref, line_no, column_name, value, required) AS (
    SELECT 'books', row_no, 0, 'price', price::DOUBLE, false FROM books
    UNION ALL SELECT 'stock', row_no, 0, 'quantity', quantity, true FROM stock
    UNION ALL SELECT 'order_lines', order_id, line_no, 'quantity', quantity, true FROM lines
    UNION ALL SELECT 'order_lines', order_id, line_no, 'price', price, false FROM lines)
SELECT table_name, row_ref, 0 AS line_no, column_name, if(value IS NULL, 'missing', 'length') AS problem
FROM texts WHERE (required AND value IS NULL) OR length(rtrim(value, ' ')) NOT BETWEEN shortest AND longest
UNION ALL
SELECT table_name, row_ref, line_no, column_name, if(value IS NULL, 'missing', 'negative')
FROM numbers WHERE (required AND value IS NULL) OR value < 0
UNION ALL
SELECT 'book_orders', order_id, 0, 'order_date', 'missing' FROM distinct_orders WHERE order_date IS NULL
"""

_LOAD_STATUS_SQL = """
    SELECT *, CASE WHEN bad THEN 'bad_value' WHEN dangling THEN 'bad_reference'
                   WHEN row_number() OVER (PARTITION BY key, bad, dangling IS TRUE ORDER BY nth) > 1
                   THEN 'duplicate' ELSE 'loaded' END AS fate"""

_VALIDATED_FEEDS_CTE = f"""
broken AS (SELECT DISTINCT (table_name, row_ref, line_no) AS place FROM ({RULE_VIOLATIONS_SQL})),
a AS ({_LOAD_STATUS_SQL} FROM (
    SELECT isbns, coalesce(author_id::VARCHAR, 'new ' || row_no) AS key, row_no AS nth,
           ('authors', row_no, 0) IN (FROM broken) AS bad, false AS dangling FROM authors)),
b AS ({_LOAD_STATUS_SQL} FROM (
    SELECT price, isbn AS key, row_no AS nth, ('books', row_no, 0) IN (FROM broken) AS bad, false AS dangling
    FROM books)),
s AS ({_LOAD_STATUS_SQL} FROM (
    SELECT store_name, store_id AS key, 0 AS nth, ('stores', store_id, 0) IN (FROM broken) AS bad, false AS dangling
    FROM stores)),
good_books AS (SELECT key FROM b WHERE fate = 'loaded'),
good_stores AS (SELECT key FROM s WHERE fate = 'loaded'),
k AS ({_LOAD_STATUS_SQL} FROM (
    SELECT *, (store_id, isbn) AS key, row_no AS nth,
           store_id IS NULL OR isbn IS NULL OR ('stock', row_no, 0) IN (FROM broken) AS bad,
           store_id NOT IN (FROM good_stores) OR isbn NOT IN (FROM good_books) AS dangling FROM stock)),
o AS ({_LOAD_STATUS_SQL} FROM (
    SELECT store_id, order_lines, order_id AS key, 0 AS nth, order_date IS NULL AS bad,
           store_id IS NOT NULL AND store_id NOT IN (FROM good_stores) AS dangling FROM book_orders)),
w AS ({_LOAD_STATUS_SQL} FROM (
    SELECT (owner, isbn) AS key, 0 AS nth, isbn IS NULL AS bad,
           orphan OR isbn NOT IN (FROM good_books) AS dangling
    FROM (SELECT key AS owner, fate <> 'loaded' AS orphan, unnest(isbns) AS isbn FROM a))),
l AS ({_LOAD_STATUS_SQL} FROM (
    SELECT store_id, line, (owner, line.isbn) AS key, nth,
           (line.isbn IS NULL OR line.quantity IS NULL OR line.quantity < 0 OR line.price < 0) IS TRUE AS bad,
           orphan OR line.isbn NOT IN (FROM good_books) AS dangling
    FROM (SELECT store_id, key AS owner, fate <> 'loaded' AS orphan, unnest(order_lines) AS line,
                 generate_subscripts(order_lines, 1) AS nth FROM o)))"""

LOAD_OUTCOMES_SQL = f"""
WITH {_VALIDATED_FEEDS_CTE},
fates(table_name, fates) AS (
    SELECT 'authors', list(fate) FROM a UNION ALL SELECT 'books', list(fate) FROM b
    UNION ALL SELECT 'stores', list(fate) FROM s UNION ALL SELECT 'stock', list(fate) FROM k
    UNION ALL SELECT 'book_orders', list(fate) FROM o UNION ALL SELECT 'book_authors', list(fate) FROM w
    UNION ALL SELECT 'order_lines', list(fate) FROM l)
SELECT table_name, count(fate) AS rows_read, count(*) FILTER (fate = 'loaded') AS loaded,
       count(*) FILTER (fate = 'bad_value') AS bad_value,
       count(*) FILTER (fate = 'bad_reference') AS bad_reference,
       count(*) FILTER (fate = 'duplicate') AS duplicate
FROM (SELECT table_name, unnest(coalesce(fates, [NULL])) AS fate FROM fates) GROUP BY table_name
"""

APPENDED_AUTHORS_SQL = """
SELECT * FROM (SELECT DISTINCT ON (author_id) author_id, row_no, first_name, last_name, birth_date,
                      false AS is_new
               FROM authors WHERE author_id IS NOT NULL ORDER BY row_no)
UNION ALL
SELECT (SELECT coalesce(max(author_id), 0) FROM authors) + row_number() OVER (ORDER BY row_no),
       row_no, first_name, last_name, birth_date, true
FROM authors WHERE author_id IS NULL
"""

ORDER_LINE_STATUS_SQL = f"""
WITH {_ORDER_LINES_CTE},
judged AS (
    SELECT *, CASE WHEN order_date IS NULL THEN 'no_date'
                   WHEN store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores)
                   THEN 'unknown_store'
                   WHEN (isbn IN (SELECT isbn FROM books)) IS NOT TRUE THEN 'unknown_book'
                   WHEN quantity IS NULL OR quantity < 0 THEN 'bad_quantity'
                   WHEN price < 0 THEN 'bad_price' END AS fault
    FROM lines)
SELECT order_id, line_no, isbn, quantity, price,
       coalesce(fault, if(row_number() OVER (PARTITION BY order_id, isbn, fault ORDER BY line_no) > 1,
                          'duplicate_line', 'accepted')) AS status
FROM judged
"""

_TRANSFER_INPUTS_CTE = f"""
opening AS (
    SELECT DISTINCT ON (store_id, isbn) store_id, isbn, coalesce(quantity, 0)::BIGINT AS quantity
    FROM stock WHERE store_id IS NOT NULL AND isbn IS NOT NULL ORDER BY row_no),
requests AS (
    SELECT DISTINCT request_id, from_store_id, to_store_id, regexp_replace(isbn, {STRIP_REGEX_ARGS}) AS isbn,
           coalesce(quantity, 1) AS quantity,
           (to_store_id IN (SELECT store_id FROM stores)) IS TRUE AS deliverable
    FROM transfer_requests)"""

# Each recursive step validates the next request for each ISBN against that ISBN's journal of stock movements.
_RECEIPTS_CTE = f"""
{_TRANSFER_INPUTS_CTE},
queue AS (SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY request_id) AS turn FROM requests),
replay(isbn, turn, request_id, status, journal) AS (
    SELECT isbn, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, list({{store: store_id, units: opening.quantity}})
    FROM (SELECT DISTINCT isbn FROM requests) LEFT JOIN opening USING (isbn) GROUP BY isbn
    UNION ALL
    SELECT isbn, turn, request_id, status,
           if(status = 'ok', journal || [{{store: from_store_id, units: -quantity}},
                                         {{store: to_store_id, units: quantity}}], journal)
    FROM (SELECT queue.*, journal,
                 CASE WHEN quantity < 0 THEN 'invalid_quantity'
                      WHEN coalesce(list_sum([e.units FOR e IN journal IF e.store = from_store_id]), -1)
                           < quantity THEN 'insufficient_stock'
                      WHEN NOT deliverable THEN 'unknown_store' ELSE 'ok' END AS status
          FROM replay JOIN queue
            ON queue.isbn IS NOT DISTINCT FROM replay.isbn AND queue.turn = replay.turn + 1)),
receipts AS (SELECT requests.*, status FROM requests JOIN replay USING (request_id))"""

TRANSFER_RECEIPTS_SQL = f"""
WITH RECURSIVE {_RECEIPTS_CTE}
SELECT request_id, receipts.isbn, quantity,
       if(b.isbn IS NULL, 'Okänd titel (felaktig ISBN)', title) AS title, status
FROM receipts LEFT JOIN (SELECT DISTINCT ON (isbn) * FROM books ORDER BY row_no) b ON b.isbn = receipts.isbn
"""

STOCK_AFTER_TRANSFERS_SQL = f"""
WITH RECURSIVE {_RECEIPTS_CTE}
SELECT store_id, isbn, max(opening_quantity) AS opening_quantity, sum(quantity)::BIGINT AS quantity
FROM (SELECT store_id, isbn, quantity AS opening_quantity, quantity FROM opening
      UNION ALL SELECT from_store_id, isbn, NULL, -quantity FROM receipts WHERE status = 'ok'
      UNION ALL SELECT to_store_id, isbn, NULL, quantity FROM receipts WHERE status = 'ok')
GROUP BY store_id, isbn
"""

CLOSING_STOCK_SQL = (
    f"SELECT store_id, isbn, quantity FROM ({STOCK_AFTER_TRANSFERS_SQL})"
)

STOCK_AFTER_DELIVERIES_SQL = f"""
WITH {_TRANSFER_INPUTS_CTE},
delivered AS (SELECT to_store_id AS store_id, isbn, sum(quantity) AS units FROM requests
              WHERE deliverable AND isbn IS NOT NULL AND quantity >= 0 GROUP BY ALL)
SELECT store_id, isbn, (coalesce(quantity, 0) + coalesce(units, 0))::BIGINT AS quantity,
       CASE WHEN opening.quantity IS NULL THEN 'inserted' WHEN units IS NULL THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM opening FULL JOIN delivered USING (store_id, isbn)
"""

UNFILLABLE_TRANSFERS_SQL = f"""
WITH {_TRANSFER_INPUTS_CTE}
SELECT request_id, from_store_id, r.isbn, r.quantity, o.quantity::INT AS available
FROM requests r LEFT JOIN opening o ON o.store_id = r.from_store_id AND o.isbn = r.isbn
WHERE (o.quantity >= r.quantity) IS NOT TRUE
"""

CLOSING_REPORT_SQL = f"""
WITH {_VALIDATED_FEEDS_CTE},
moved AS (
    WITH stock AS (FROM k WHERE fate = 'loaded'), stores AS (SELECT key AS store_id FROM good_stores)
    FROM (WITH RECURSIVE {_RECEIPTS_CTE} FROM receipts WHERE status = 'ok')),
entries AS (
    SELECT store_id, 1 AS orders FROM o WHERE fate = 'loaded'
    UNION ALL BY NAME
    SELECT store_id, line.quantity AS sold, line.quantity::DECIMAL(20, 0) * line.price AS paid
    FROM l WHERE fate = 'loaded'
    UNION ALL BY NAME SELECT store_id, isbn, quantity AS held, quantity AS units FROM k WHERE fate = 'loaded'
    UNION ALL BY NAME SELECT to_store_id AS store_id, isbn, quantity AS received, quantity AS units FROM moved
    UNION ALL BY NAME SELECT from_store_id AS store_id, isbn, quantity AS sent, -quantity AS units FROM moved)
SELECT s.key AS store_id, store_name, count(orders) AS order_count, coalesce(sum(sold), 0)::BIGINT AS units_sold,
       coalesce(sum(paid), 0)::DECIMAL(38, 2) AS revenue, coalesce(sum(held), 0)::BIGINT AS opening_units,
       coalesce(sum(received), 0)::BIGINT AS units_in, coalesce(sum(sent), 0)::BIGINT AS units_out,
       coalesce(sum(units), 0)::BIGINT AS closing_units,
       coalesce(sum(units::DECIMAL(20, 0) * price), 0)::DECIMAL(38, 2) AS closing_value
FROM s LEFT JOIN entries ON entries.store_id = s.key LEFT JOIN b ON b.key = isbn AND b.fate = 'loaded'
WHERE s.fate = 'loaded' GROUP BY s.key, store_name
"""

PREDICTED_DEMAND_SQL = """
WITH lines AS (
    SELECT line.isbn, line.price::DOUBLE AS price, line.quantity::DOUBLE AS quantity
    FROM (SELECT unnest(order_lines) AS line FROM (SELECT DISTINCT order_id, order_lines FROM book_orders))
    WHERE line.isbn IS NOT NULL AND line.price IS NOT NULL AND line.quantity IS NOT NULL),
levels AS (
    SELECT isbn, count(*) AS line_count, avg(price) AS mean_price, avg(quantity) AS mean_quantity,
           min(price) < max(price) AS varies
    FROM lines GROUP BY isbn),
centred AS (SELECT *, price - mean_price AS x, quantity - mean_quantity AS y FROM lines JOIN levels USING (isbn)),
fit AS (
    SELECT sum(x * y) / sum(x * x) AS slope, sum(x * x) AS spread, count(*) - count(DISTINCT isbn) - 1 AS freedom
    FROM centred HAVING bool_or(varies) AND freedom > 0),
judged AS (
    SELECT slope, sqrt(sum((y - slope * x) ** 2) / freedom / spread) AS std_error
    FROM centred, fit GROUP BY slope, spread, freedom)
SELECT row_no,
       CASE WHEN isbn IS NULL OR price IS NULL THEN 'missing_feature'
            WHEN line_count IS NULL THEN 'unseen_level' ELSE 'ok' END AS status,
       coalesce(line_count, 0) AS line_count, mean_quantity - slope * mean_price AS book_intercept, slope, std_error,
       if(abs(book_intercept + slope * price) < 1e-7, 0, book_intercept + slope * price) AS prediction
FROM books LEFT JOIN levels USING (isbn), judged
"""
