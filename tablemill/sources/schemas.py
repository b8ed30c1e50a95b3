"""Explicit schemas for all input tables, so jobs avoid scanning file footers for schema inference."""

SCHEMAS = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp",
    "movie_tags": "row_no bigint, user_id bigint, movie_id bigint, tag string, tagged_at timestamp",
    "authors": (
        "row_no bigint, author_id bigint, first_name string, last_name string, birth_date date, "
        "isbns array<string>"
    ),
    "books": (
        "row_no bigint, isbn string, title string, price decimal(10,2), book_language string, "
        "published_year int, publisher_id bigint"
    ),
    "stores": "store_id bigint, store_name string, address string",
    "stock": "row_no bigint, store_id bigint, isbn string, quantity int",
    "book_orders": (
        "order_id bigint, customer_id bigint, store_id bigint, order_date date, "
        "order_lines array<struct<isbn: string, quantity: int, price: decimal(10,2)>>"
    ),
    "transfer_requests": (
        "request_id bigint, requested_at timestamp, from_store_id bigint, to_store_id bigint, "
        "isbn string, quantity int"
    ),
    "user_accounts": (
        "account_id bigint, national_id string, user_name string, user_password string, "
        "first_name string, last_name string, email string, phone string, job_title string, "
        "courtesy_title string, reports_to bigint"
    ),
    "colleges": (
        "row_no bigint, college string, private string, district string, apps int, accept int, "
        "enroll int, top10perc int, outstate int, room_board int, books int, personal int, phd int, "
        "terminal int, s_f_ratio double, expend int, grad_rate int"
    ),
    "input_files": "file_id bigint, kind string, file_name string, body string, workbook binary",
    "search_replies": "row_no bigint, file_id bigint, line_no int, reply string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double"
    ),
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "customer": "c_custkey bigint, c_name string, c_nationkey int",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}
