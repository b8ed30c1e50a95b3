"""Stock transfers between stores and delivery upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.maintenance import sum_entries
from tablemill.operators.ordering import first_per_key
from tablemill.operators.relational import lookup, lookup_or_default, union_all
from tablemill.operators.transfers import (
    BALANCE_KEY,
    REQUEST_COLUMNS,
    clean_requests,
    evaluate_transfers,
    stock_movements,
    opening_balances,
    parse_requests,
)
from tablemill.sources.batches import AppendTable, UpsertTable
from tablemill.sources.bucketed import BucketedTable
from tablemill.sources.tables import read_tables
from tablemill.workspace import materialize, materialize_with_metrics, new_shared_path

# Fallback receipt title for an ISBN that is not in the catalogue, in the bookstore's language (Swedish).
UNKNOWN_TITLE = "Okänd titel (felaktig ISBN)"

# ``first_moved`` is the ID of the first request to change a balance, or to create it if it has no opening quantity.
_STOCK_SCHEMA = "store_id bigint, isbn string, opening_quantity bigint, quantity bigint, first_moved bigint"
_RECEIPT_SCHEMA = (
    "request_id bigint, from_store_id bigint, to_store_id bigint, isbn string, quantity int, status string, "
    "revision bigint"
)


class StockLedger:
    """A persisted stock table, seeded from a stock feed, with a log of the transfer requests applied to it.

    Each ``transfer`` call is one atomic batch. Its receipts are written first and become visible only after its
    stock changes are committed, so an interrupted run never leaves a partially applied batch.
    """

    def __init__(self, stock_feed: DataFrame, stores: DataFrame, folder: str):
        self.folder, self._stores = folder, stores
        opening = opening_balances(stock_feed)
        self._opening = opening.selectExpr(
            *BALANCE_KEY, "quantity AS opening_quantity", "quantity"
        )
        self._stock = UpsertTable(
            stores.sparkSession, f"{folder}/stock", _STOCK_SCHEMA, BALANCE_KEY
        )
        self._receipts = AppendTable(
            stores.sparkSession, f"{folder}/receipts", _RECEIPT_SCHEMA
        )

    def transfer(self, requests: DataFrame) -> None:
        """Apply unprocessed requests as if all requests had arrived in ``request_id`` order.

        Each ISBN resumes from its current balances. A late-arriving request rolls that ISBN's balances back to just
        before the request and replays the subsequent ones, which can revise their receipts.
        """
        batch_id = self._stock.next_batch()
        requests = parse_requests(requests)
        start_balances, requests = (
            self._resume(requests, batch_id) if batch_id else (self._opening, requests)
        )
        receipts = evaluate_transfers(start_balances, requests, self._stores)
        self._receipts.write(
            batch_id, receipts.selectExpr("*", f"{batch_id}L AS revision")
        )
        movements = stock_movements(
            self._receipts.read_batch(batch_id)
        ).withColumnRenamed("request_id", "first_moved")
        self._stock.write(batch_id, _merge_balances(start_balances, movements))

    def balances(self) -> DataFrame:
        """Return the current stock balances. ``opening_quantity`` is null for balances created by a transfer."""
        if not self._stock.batches():
            return self._opening
        return self._stock.read().filter("quantity IS NOT NULL").drop("first_moved")

    def receipts(self) -> DataFrame:
        """Return the latest receipt for each processed request. ``status`` is 'ok' or the rejection reason."""
        return _latest(self._receipts.read(before=self._stock.next_batch()))

    def _resume(
        self, incoming: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the balances just before each ISBN's earliest new request, and all requests from that point on."""
        incoming, metrics = materialize_with_metrics(
            incoming, earliest="min(request_id)"
        )
        # Older requests cannot be duplicates or need replaying, and file statistics let the scan skip them.
        recent_receipts = self._receipts.read(before=batch_id).filter(
            F.col("request_id") >= metrics["earliest"]
        )
        new_requests = materialize(
            incoming.join(recent_receipts, "request_id", "left_anti")
        )
        resume_points = new_requests.groupBy("isbn").agg(
            F.min("request_id").alias("resume_at")
        )
        to_replay = _latest(
            lookup(recent_receipts, resume_points, "isbn", "inner").filter(
                "request_id > resume_at"
            )
        )

        reversals = stock_movements(to_replay).selectExpr(
            *BALANCE_KEY, "-quantity AS quantity"
        )
        rolled_back = _merge_balances(
            self._stock.read_for(resume_points, "isbn"), reversals
        )
        # Balances created after the resume point are reset to null, which acts as a tombstone unless recreated.
        existed = F.expr("opening_quantity IS NOT NULL OR first_moved < resume_at")
        balances = rolled_back.withColumns(
            {name: F.when(existed, F.col(name)) for name in ("quantity", "first_moved")}
        )
        pending_requests = new_requests.unionByName(to_replay.select(*REQUEST_COLUMNS))
        return materialize(balances.drop("resume_at")), materialize(pending_requests)


def _latest(receipts: DataFrame) -> DataFrame:
    return first_per_key(receipts, ["request_id"], -F.col("revision")).drop("revision")


def _merge_balances(balances: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into balances by key, summing ``quantity`` and taking the minimum of every other column."""
    entries = union_all([balances, changes])
    min_exprs = [
        F.min(name).alias(name)
        for name in entries.drop(*BALANCE_KEY, "quantity").columns
    ]
    return entries.groupBy(*BALANCE_KEY).agg(
        F.sum("quantity").alias("quantity"), *min_exprs
    )


def transfer_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each transfer request atomically and in order, and save the updated stock and the receipts.

    A rerun with the same ``output_dir`` applies only new requests.
    """
    stock, stores, requests = read_tables(
        spark, data_dir, "stock", "stores", "transfer_requests"
    )
    ledger = StockLedger(stock, stores, output_dir or new_shared_path(spark, "stock"))
    ledger.transfer(requests)
    return ledger.balances()


def transfer_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a receipt for each transfer request, with the book title and either 'ok' or the rejection reason."""
    stock, stores, books, requests = read_tables(
        spark, data_dir, "stock", "stores", "books", "transfer_requests"
    )
    receipts = evaluate_transfers(
        opening_balances(stock), parse_requests(requests), stores
    )
    enriched = lookup_or_default(
        receipts,
        first_per_key(books, ["isbn"], "row_no"),
        "isbn",
        "title",
        UNKNOWN_TITLE,
    )
    return enriched.select("request_id", "isbn", "quantity", "title", "status")


def unfillable_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfer requests that the opening stock cannot cover, evaluating each independently."""
    stock, requests = read_tables(spark, data_dir, "stock", "transfer_requests")
    source_stock = opening_balances(stock).selectExpr(
        "store_id AS from_store_id", "isbn", "int(quantity) AS available"
    )
    joined = lookup(clean_requests(requests), source_stock, ["from_store_id", "isbn"])
    unfillable = joined.filter("available IS NULL OR available < quantity")
    return unfillable.select(
        "request_id", "from_store_id", "isbn", "quantity", "available"
    )


def stock_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert deliveries into a persisted stock table by store and ISBN, adding to any existing quantity.

    Each request is treated as a delivery to its destination, unless its ISBN is missing, its quantity is negative or
    the store is unknown. ``merge_action`` records how the latest merge affected the row.

    The table is bucketed by store and ISBN, and each merge appends only its aggregated deltas. Existing stock is
    neither shuffled nor rewritten, except for a compaction every fifteen merges to limit read amplification.
    Merged request IDs are also saved, which makes reruns idempotent.
    """
    stock, stores, requests = read_tables(
        spark, data_dir, "stock", "stores", "transfer_requests"
    )
    output_dir = output_dir or new_shared_path(spark, "deliveries")
    schema = "store_id bigint, isbn string, quantity bigint"
    table = BucketedTable.open(
        spark, f"{output_dir}/delivered_stock", schema, BALANCE_KEY
    )
    merged_ids = AppendTable(
        spark, f"{output_dir}/merged_deliveries", "request_id bigint"
    )
    if not table.batches():
        table.write(0, opening_balances(stock))

    batch_id = table.next_batch()
    valid_requests = clean_requests(requests).filter(
        "isbn IS NOT NULL AND quantity >= 0"
    )
    deliverable = lookup(
        valid_requests.withColumnRenamed("to_store_id", "store_id"),
        stores,
        "store_id",
        "left_semi",
    )
    deliveries, metrics = materialize_with_metrics(
        deliverable, count="count(*)", earliest="min(request_id)"
    )
    if batch_id > 1:
        # Older deliveries cannot be duplicates of these, and file statistics let the scan skip them.
        recent = merged_ids.read(before=batch_id).filter(
            F.col("request_id") >= metrics["earliest"]
        )
        deliveries, metrics = materialize_with_metrics(
            deliveries.join(recent, "request_id", "left_anti"), count="count(*)"
        )
    if metrics["count"]:
        batch_id = table.begin_batch()
        merged_ids.write(batch_id, deliveries.select("request_id"))
        table.write(
            batch_id,
            deliveries.groupBy(*BALANCE_KEY).agg(F.sum("quantity").alias("quantity")),
        )
    return sum_entries(
        table.by_bucket(),
        BALANCE_KEY,
        "quantity",
        F.col("batch") < max(1, *table.batches()),
    )
