"""Streaming jobs for orders and transfer requests.

Duplicate orders can arrive arbitrarily late, so a watermark cannot bound the deduplication state. Previously
processed order IDs are therefore looked up in the stored output instead of being held in executor state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablemill.operators.constraints import explode_with_duplicate_flag
from tablemill.operators.relational import flag_known_keys, union_all
from tablemill.plans.bookstore.reports import order_totals, sales_per_store
from tablemill.plans.bookstore.stock import StockLedger
from tablemill.plans.bookstore.tables import one_copy, sound_isbn
from tablemill.sources.batches import AppendTable, SnapshotTable
from tablemill.sources.replay import DEFAULT_BATCHES, replay_as_stream
from tablemill.sources.tables import read_table, read_tables
from tablemill.streaming.running import run_available_now, build_foreach_batch_writer
from tablemill.workspace import materialize, new_shared_path, run_concurrently

_SALES_SCHEMA = (
    "store_id bigint, order_count bigint, units_sold bigint, revenue decimal(38,2)"
)


class StoreSalesAggregator:
    """Incrementally aggregates sales per store."""

    def __init__(self, stores: DataFrame, folder: str):
        self._stores, self._folder = stores, folder
        self._orders = AppendTable(
            stores.sparkSession,
            f"{folder}/order_totals",
            f"order_id bigint, {_SALES_SCHEMA}",
        )
        self._report = SnapshotTable(
            stores.sparkSession,
            f"{folder}/store_sales",
            f"store_name string, {_SALES_SCHEMA}",
        )

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of ``book_orders`` rows."""
        return build_foreach_batch_writer(orders, self._folder, self.add)

    def add(self, orders: DataFrame, batch_id: int) -> None:
        """Merge new orders into the previous batch's report, skipping those already processed."""
        self._orders.write(
            batch_id,
            _filter_new_orders(
                order_totals(orders), self._orders.read(before=batch_id)
            ),
        )
        totals = union_all(
            [self._report.read(before=batch_id), self._orders.read_batch(batch_id)]
        )
        self._report.write(batch_id, sales_per_store(self._stores, totals))

    def report(self) -> DataFrame:
        """Return the current report, with zeros for stores that have no orders yet."""
        return sales_per_store(self._stores, self._report.read())


class OrderIngestor:
    """Validates order lines, appending valid lines to the output table and invalid lines to a quarantine table."""

    def __init__(self, books: DataFrame, stores: DataFrame, folder: str):
        schema = "order_id bigint, line_no int, isbn string, quantity int, price decimal(10,2), status string"
        self._isbns = materialize(books.select("isbn").distinct())
        self._stores = stores
        self._folder = folder
        self.accepted = AppendTable(books.sparkSession, f"{folder}/order_lines", schema)
        self.quarantine = AppendTable(
            books.sparkSession, f"{folder}/order_line_quarantine", schema
        )

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of ``book_orders`` rows."""
        return build_foreach_batch_writer(orders, self._folder, self.add)

    def add(self, orders: DataFrame, batch_id: int) -> None:
        """Deduplicate orders within and across batches, then validate and write their lines."""
        lines = materialize(
            self._judge(
                _filter_new_orders(one_copy(orders), self.lines(before=batch_id))
            )
        )
        run_concurrently(
            orders.sparkSession,
            lambda: self.accepted.write(batch_id, lines.filter("status = 'accepted'")),
            lambda: self.quarantine.write(
                batch_id, lines.filter("status != 'accepted'")
            ),
        )

    def lines(self, before: int | None = None) -> DataFrame:
        """Return all accepted and quarantined lines with their ``status``."""
        return self.accepted.read(before).union(self.quarantine.read(before))

    def _judge(self, orders: DataFrame) -> DataFrame:
        orders = flag_known_keys(
            orders, "store_id", self._stores.select("store_id"), "known_store"
        )
        lines = explode_with_duplicate_flag(orders, "order_lines", sound_isbn).select(
            "*", "element.*"
        )
        return flag_known_keys(lines, "isbn", self._isbns, "known_book").selectExpr(
            "order_id",
            "line_no",
            "isbn",
            "quantity",
            "price",
            """CASE WHEN order_date IS NULL THEN 'no_date'
                    WHEN store_id IS NOT NULL AND NOT known_store THEN 'unknown_store'
                    WHEN NOT known_book THEN 'unknown_book'
                    WHEN quantity IS NULL OR quantity < 0 THEN 'bad_quantity'
                    WHEN price < 0 THEN 'bad_price'
                    WHEN is_repeat THEN 'duplicate_line'
                    ELSE 'accepted' END AS status""",
        )


def build_transfer_writer(ledger: StockLedger, requests: DataFrame) -> DataStreamWriter:
    """Build the writer that applies a stream of ``transfer_requests`` rows to a ledger.

    The ledger skips requests it has already processed, so retries are idempotent without batch IDs.
    """
    return build_foreach_batch_writer(
        requests, ledger.folder, lambda batch_df, _: ledger.transfer(batch_df)
    )


def store_sales_stream(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream orders into a per-store sales report that is updated after every micro-batch."""
    output_dir = output_dir or new_shared_path(spark, "sales-stream")
    aggregator = StoreSalesAggregator(read_table(spark, data_dir, "stores"), output_dir)
    run_available_now(
        aggregator.writer(
            replay_as_stream(spark, data_dir, "book_orders", output_dir, batches)
        )
    )
    return aggregator.report()


def order_intake_stream(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate streamed orders against the bookstore's constraints, accepting or quarantining each line."""
    output_dir = output_dir or new_shared_path(spark, "intake-stream")
    ingestor = OrderIngestor(
        *read_tables(spark, data_dir, "books", "stores"), output_dir
    )
    run_available_now(
        ingestor.writer(
            replay_as_stream(spark, data_dir, "book_orders", output_dir, batches)
        )
    )
    return ingestor.lines()


def transfer_stock_stream(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream transfer requests into a stock table. The result matches applying them in event-time order."""
    output_dir = output_dir or new_shared_path(spark, "transfer-stream")
    ledger = StockLedger(*read_tables(spark, data_dir, "stock", "stores"), output_dir)
    run_available_now(
        build_transfer_writer(
            ledger,
            replay_as_stream(spark, data_dir, "transfer_requests", output_dir, batches),
        )
    )
    return ledger.balances().drop("opening_quantity")


def _filter_new_orders(orders: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return orders whose IDs are not in ``existing_df``, skipping files entirely below the minimum incoming ID."""
    if not existing_df.inputFiles():
        return orders
    min_order_id = orders.select(F.min("order_id")).scalar()
    return orders.join(
        existing_df.filter(F.col("order_id") >= min_order_id), "order_id", "left_anti"
    )
