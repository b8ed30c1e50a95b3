"""Process stock transfers between stores, validating each request against the balances left by earlier ones.

Rejected requests do not change balances, so a running sum is not enough: each book's requests must be evaluated
in order. Different books are independent. A single aggregation collects each book's requests and balances, then a
JVM-side fold iterates over the sorted requests with the source store balances as its state. The aggregation also
deduplicates, so requests are shuffled only once. After evaluation, accepted transfers are simply summed.

Books with more than ``leg_rows`` requests are split into batches (legs) of that size. Each batch is a separate job
that starts from the previous batch's materialized balances, so no task processes or recomputes an unbounded history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.text import strip
from tablemill.operators.ordering import first_per_key, number_rows
from tablemill.operators.relational import flag_known_keys, union_all
from tablemill.operators.skew import find_hot_keys
from tablemill.sources.tables import save_table
from tablemill.workspace import materialize, new_shared_path

BALANCE_KEY = ["store_id", "isbn"]
REQUEST_COLUMNS = ["request_id", "from_store_id", "to_store_id", "isbn", "quantity"]
DEFAULT_QUANTITY = 1
MAX_BATCH_ROWS = 250_000

# Fold over one book's sorted requests (``asked``). The state holds a nullable balance per store in ``sources`` and
# whether each request so far had sufficient stock (``covered``). These flags are packed into one long bitmask per 64
# requests to avoid copying the array at every step.
_UPDATE_BALANCES_EXPR = """transform(state.balances, (balance, slot) ->
    if(sources[slot] = asked[place].to_store_id, coalesce(balance, 0) + asked[place].quantity, balance)
    - if(sources[slot] = asked[place].from_store_id, asked[place].quantity, 0))"""
_FOLD_STEP_EXPR = f"""if(
    element_at(state.balances, int(array_position(sources, asked[place].from_store_id))) >= asked[place].quantity,
    named_struct(
        'balances', if(asked[place].deliverable, {_UPDATE_BALANCES_EXPR}, state.balances),
        'covered', state.covered | shiftleft(1L, place % 64)),
    state)"""
_FOLD_CHUNK_EXPR = f"""aggregate(
    sequence(head, least(head + 64, size(asked)) - 1),
    named_struct('balances', so_far.balances, 'covered', 0L),
    (state, place) -> {_FOLD_STEP_EXPR},
    state -> named_struct('balances', state.balances, 'covered', array_append(so_far.covered, state.covered)))"""
_STATUS_EXPR = """CASE WHEN getbit(whole.covered[int(place div 64)], place % 64) = 0 THEN 'insufficient_stock'
    WHEN request.deliverable THEN 'ok' ELSE 'unknown_store' END"""
_FOLD_EXPR = f"""aggregate(
    sequence(0, size(asked) - 1, 64),
    named_struct('balances', transform(sources, store -> held[store]), 'covered', CAST(array() AS array<bigint>)),
    (so_far, head) -> {_FOLD_CHUNK_EXPR},
    whole -> transform(asked, (request, place) -> named_struct('request', request, 'status', {_STATUS_EXPR})))"""


def opening_balances(stock: DataFrame) -> DataFrame:
    """Return the first ``(store_id, isbn, quantity)`` per store and book in a raw feed. Null quantities become 0."""
    valid_df = stock.filter("store_id IS NOT NULL AND isbn IS NOT NULL")
    return first_per_key(valid_df, BALANCE_KEY, "row_no").selectExpr(
        *BALANCE_KEY, "bigint(coalesce(quantity, 0)) AS quantity"
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse raw requests by trimming ISBNs and defaulting missing quantities. Duplicates are kept."""
    return (
        requests.withColumn("isbn", strip("isbn"))
        .fillna({"quantity": DEFAULT_QUANTITY})
        .select(*REQUEST_COLUMNS)
    )


def clean_requests(requests: DataFrame) -> DataFrame:
    """Parse and deduplicate raw requests."""
    return parse_requests(requests).distinct()


def evaluate_transfers(
    balances: DataFrame,
    requests: DataFrame,
    stores: DataFrame,
    leg_rows: int = MAX_BATCH_ROWS,
) -> DataFrame:
    """Deduplicate parsed requests and assign each a ``status`` by applying them in ``request_id`` order.

    The first matching status is used: 'invalid_quantity' for a negative quantity; 'insufficient_stock' if the source
    balance is missing or too low; 'unknown_store' if the destination does not exist; otherwise 'ok'.

    ``requests`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    prechecked = requests.selectExpr(
        *REQUEST_COLUMNS,
        """CASE WHEN quantity < 0 THEN 'invalid_quantity'
                WHEN isbn IS NULL OR from_store_id IS NULL THEN 'insufficient_stock' END AS status""",
    )
    results = [prechecked.filter("status IS NOT NULL").distinct()]
    pending = prechecked.filter("status IS NULL")
    hot_keys = find_hot_keys(pending, ["isbn"], leg_rows, requests.count())
    pending = flag_known_keys(
        pending, "to_store_id", stores.select("store_id"), "deliverable"
    )
    if hot_keys:
        hot_balances, balances = hot_keys.split(balances, ["isbn"])
        hot_requests, pending = hot_keys.split(pending, ["isbn"])
        results.append(
            _evaluate_in_batches(
                hot_balances, materialize(hot_requests.distinct()), leg_rows
            )
        )
    results.append(_evaluate_in_order(balances, pending))
    return union_all(results).select(*REQUEST_COLUMNS, "status")


def stock_movements(transfers: DataFrame) -> DataFrame:
    """Return an outbound and an inbound ``(request_id, isbn, store_id, quantity)`` row for each 'ok' transfer."""
    stack_expr = "stack(2, from_store_id, -bigint(quantity), to_store_id, bigint(quantity)) AS (store_id, quantity)"
    return transfers.filter("status = 'ok'").selectExpr(
        "request_id", "isbn", stack_expr
    )


def apply_transfers(balances: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return the ``(store_id, isbn, quantity)`` balances after applying the transfers with status 'ok'."""
    return (
        union_all([balances, stock_movements(transfers)])
        .groupBy(*BALANCE_KEY)
        .agg(F.sum("quantity").alias("quantity"))
    )


def _evaluate_in_batches(
    balances: DataFrame, requests: DataFrame, leg_rows: int
) -> DataFrame:
    spark = requests.sparkSession
    staging_dir = new_shared_path(spark, "transfer-legs")
    numbered_df = number_rows(requests, ["isbn"], "request_id", "leg")
    batched_df = numbered_df.withColumn(
        "leg", F.expr(f"(leg - 1) div {leg_rows}")
    ).hint("rebalance", "leg")
    batched_df = save_table(batched_df, f"{staging_dir}/requests", partition_by=["leg"])
    for batch_id in range(batched_df.selectExpr("max(leg)").first()[0] + 1):
        balances = materialize(balances)
        evaluated_df = _evaluate_in_order(
            balances, batched_df.filter(F.col("leg") == batch_id).drop("leg")
        )
        balances = apply_transfers(
            balances, save_table(evaluated_df, f"{staging_dir}/judged/leg={batch_id}")
        )
    return (
        spark.read.schema(batched_df.schema)
        .parquet(f"{staging_dir}/judged")
        .drop("leg")
    )


def _evaluate_in_order(balances: DataFrame, requests: DataFrame) -> DataFrame:
    """Evaluate requests in order, given at most one batch per book. The fold tracks only source store balances."""
    request = F.struct(
        "request_id", "from_store_id", "to_store_id", "quantity", "deliverable"
    )
    request_df = requests.select("isbn", request.alias("asked"))
    stock_df = balances.filter("quantity IS NOT NULL").selectExpr(
        "isbn", "struct(store_id, bigint(quantity)) AS held"
    )
    aggs = F.sort_array(F.collect_set("asked")).alias("asked"), F.collect_list(
        "held"
    ).alias("held")
    books = (
        union_all([request_df, stock_df])
        .repartition("isbn")
        .groupBy("isbn")
        .agg(*aggs)
        .filter("size(asked) > 0")
    )
    books = books.withColumns(
        {
            "sources": F.array_distinct("asked.from_store_id"),
            "held": F.map_from_entries("held"),
        }
    )
    return (
        books.selectExpr("isbn", f"inline({_FOLD_EXPR})")
        .select("isbn", "request.*", "status")
        .select(*requests.columns)
    )
