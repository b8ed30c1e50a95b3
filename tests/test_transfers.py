"""Test stock transfers against a sequential reference, and the ledger under reruns, failures and late requests."""

import random
import re

import pytest
from tablemill.operators.transfers import apply_transfers, evaluate_transfers
from tablemill.plans.bookstore.stock import StockLedger, stock_upsert
from tablemill.sources.batches import UpsertTable
from tablemill.sources.bucketed import BucketedTable
from tablemill.sources.schemas import SCHEMAS
from tablemill.sources.tables import from_rows
from tests.compare import assert_rows
from tests.data import write_tables

REQUESTS_SCHEMA = "request_id bigint, from_store_id bigint, to_store_id bigint, isbn string, quantity int"
STORES = [1, 2, 3]


def apply_transfers_sequentially(
    opening_stock: dict, requests: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    balances, receipts = dict(opening_stock), []
    for request in sorted(set(requests)):
        _, source, target, isbn, quantity = request
        violations = {
            "invalid_quantity": quantity < 0,
            "insufficient_stock": (source, isbn) not in balances
            or balances[source, isbn] < quantity,
            "unknown_store": target not in STORES,
        }
        receipts.append(
            (
                *request,
                next(
                    (status for status, violated in violations.items() if violated),
                    "ok",
                ),
            )
        )
        if not any(violations.values()):
            balances[source, isbn] -= quantity
            balances[target, isbn] = balances.get((target, isbn), 0) + quantity
    return [(*key, quantity) for key, quantity in balances.items()], receipts


def generate_transfer_history(num_requests: int) -> tuple[dict, list[tuple]]:
    rng = random.Random(0)
    isbns = ["hot"] * 5 + ["warm"] * 3 + ["a", "b", "unstocked", None]
    store_ids = [*STORES * 4, 99, None]
    opening_stock = {
        (store, isbn): rng.randint(-1, 9)
        for store in (1, 2, 99)
        for isbn in ("hot", "warm", "a", "b")
    }
    field_choices = (store_ids, store_ids, isbns, [-1, 0, 1, 1, 2, 3, 5])
    return opening_stock, [
        (request_id, *map(rng.choice, field_choices))
        for request_id in rng.sample(range(9999), num_requests)
    ]


@pytest.fixture
def stores(spark):
    return from_rows(spark, zip(STORES), "store_id bigint")


@pytest.fixture
def open_ledger(spark, stores, tmp_path):
    def build_ledger(opening_stock: dict) -> StockLedger:
        stock_rows = [
            (row_no, *key, quantity)
            for row_no, (key, quantity) in enumerate(opening_stock.items())
        ]
        return StockLedger(
            from_rows(spark, stock_rows, SCHEMAS["stock"]), stores, str(tmp_path)
        )

    return build_ledger


@pytest.mark.parametrize("leg_rows", [1000, 200, 45])
def test_transfers_match_sequential_reference_for_any_chunk_size(
    spark, stores, leg_rows
):
    opening_stock, requests = generate_transfer_history(300)
    expected_balances, expected_receipts = apply_transfers_sequentially(
        opening_stock, requests
    )
    balance_rows = [(*key, quantity) for key, quantity in opening_stock.items()]
    balances_df = from_rows(
        spark, balance_rows, "store_id bigint, isbn string, quantity bigint"
    )
    receipts_df = evaluate_transfers(
        balances_df, from_rows(spark, requests, REQUESTS_SCHEMA), stores, leg_rows
    )
    assert_rows(receipts_df, expected_receipts)
    assert_rows(apply_transfers(balances_df, receipts_df), expected_balances)


def test_deduplicates_requests_even_when_duplicates_create_a_hot_key(spark, stores):
    opening_stock, requests = generate_transfer_history(60)
    raw_requests = requests * 2 + [(10_000, 1, 2, "a", 1)] * 200
    balance_rows = [(*key, quantity) for key, quantity in opening_stock.items()]
    balances_df = from_rows(
        spark, balance_rows, "store_id bigint, isbn string, quantity bigint"
    )
    receipts_df = evaluate_transfers(
        balances_df,
        from_rows(spark, raw_requests, REQUESTS_SCHEMA),
        stores,
        leg_rows=150,
    )
    assert_rows(
        receipts_df, apply_transfers_sequentially(opening_stock, raw_requests)[1]
    )


def test_long_history_with_stock_contention_is_evaluated_without_python_udfs(
    spark, stores, capsys
):
    rng = random.Random(0)
    opening_stock = {(1, "book"): 6}
    requests = [
        (n, rng.choice(STORES), rng.choice([*STORES, 99]), "book", rng.randint(0, 4))
        for n in range(50_000)
    ]
    balances_df = from_rows(
        spark, [(1, "book", 6)], "store_id bigint, isbn string, quantity bigint"
    )
    receipts_df = evaluate_transfers(
        balances_df, from_rows(spark, requests, REQUESTS_SCHEMA), stores
    )
    receipts_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert (
        sorted(map(tuple, receipts_df.collect()))
        == apply_transfers_sequentially(opening_stock, requests)[1]
    )


def test_late_request_reprocesses_only_subsequent_requests(
    spark, open_ledger, tmp_path
):
    opening_stock = {(1, "book"): 5}
    late_requests = [(25, 3, 1, "book", 0), (26, 2, 1, "book", 1)]
    requests = [
        (10, 1, 2, "book", 1),
        (20, 1, 2, "book", 1),
        (30, 2, 3, "book", 2),
        (40, 3, 1, "book", 0),
    ]
    ledger = open_ledger(opening_stock)
    for request_batch in (requests, late_requests):
        ledger.transfer(from_rows(spark, request_batch, REQUESTS_SCHEMA))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/receipts/batch=1").select("request_id"),
        zip([25, 26, 30, 40]),
    )
    expected_balances, expected_receipts = apply_transfers_sequentially(
        opening_stock, requests + late_requests
    )
    assert_rows(ledger.balances().drop("opening_quantity"), expected_balances)
    assert_rows(ledger.receipts(), expected_receipts)


def test_ledger_handles_out_of_order_and_duplicate_requests(spark, open_ledger):
    opening_stock, requests = generate_transfer_history(90)
    ledger = open_ledger(opening_stock)
    for request_batch in (
        sorted(requests)[:20],
        sorted(requests)[20:40],
        requests[:60],
        [],
        requests[50:],
    ):
        ledger.transfer(from_rows(spark, request_batch, REQUESTS_SCHEMA))
    expected_balances, expected_receipts = apply_transfers_sequentially(
        opening_stock, requests
    )
    assert_rows(ledger.balances().drop("opening_quantity"), expected_balances)
    assert_rows(ledger.receipts(), expected_receipts)


def test_late_request_can_roll_back_an_inserted_balance(spark, open_ledger):
    ledger = open_ledger({(1, "book"): 5})
    ledger.transfer(from_rows(spark, [(2, 1, 2, "book", 5)], REQUESTS_SCHEMA))
    assert_rows(ledger.balances(), [(1, "book", 5, 0), (2, "book", None, 5)])
    ledger.transfer(from_rows(spark, [(1, 1, 3, " book\t", None)], REQUESTS_SCHEMA))
    assert_rows(ledger.balances(), [(1, "book", 5, 4), (3, "book", None, 1)])
    assert_rows(
        ledger.receipts().select("request_id", "status"),
        [(1, "ok"), (2, "insufficient_stock")],
    )


def test_transfer_is_atomic_and_retryable_on_failure_between_receipt_and_stock_writes(
    spark, open_ledger, stop_once
):
    ledger = open_ledger({(1, "book"): 5})
    requests_df = from_rows(spark, [(1, 1, 2, "book", 2)], REQUESTS_SCHEMA)
    stop_once(UpsertTable, batch=0)
    with pytest.raises(InterruptedError):
        ledger.transfer(requests_df)
    assert_rows(ledger.balances(), [(1, "book", 5, 5)])
    assert ledger.receipts().isEmpty()
    for _ in range(2):
        ledger.transfer(requests_df)
        assert_rows(ledger.balances(), [(1, "book", 5, 3), (2, "book", None, 2)])


def test_deliveries_are_upserted_exactly_once_across_failure_and_reruns(
    spark, tmp_path, stop_once
):
    tables = {
        "stores": list(zip(STORES)),
        "stock": [(1, 1, "book", 5), (2, 3, "book", 1)],
    }
    deliveries = [(1, None, None, 1, "book", 2), (2, None, None, 2, "book", None)]
    data_dir = write_tables(tmp_path / "first", transfer_requests=deliveries, **tables)
    output_dir = f"{tmp_path}/out"
    stop_once(BucketedTable, batch=1)
    with pytest.raises(InterruptedError):
        stock_upsert(spark, data_dir, output_dir)
    for _ in range(2):
        merged_df = stock_upsert(spark, data_dir, output_dir).drop("isbn")
        assert_rows(
            merged_df, [(1, 7, "updated"), (2, 1, "inserted"), (3, 1, "unchanged")]
        )

    updated_dir = write_tables(
        tmp_path / "second",
        transfer_requests=[*deliveries, (3, None, None, 2, "book", 4)],
        **tables,
    )
    assert_rows(
        stock_upsert(spark, updated_dir, output_dir).select("store_id", "quantity"),
        [(1, 7), (2, 5), (3, 1)],
    )


@pytest.mark.parametrize(
    "stopped_at", [3, 4], ids=["in_the_totals", "after_the_totals"]
)
def test_repeated_upserts_are_read_from_latest_compacted_totals(
    spark, tmp_path, monkeypatch, stop_once, stopped_at
):
    monkeypatch.setattr("tablemill.sources.bucketed.TOTALS_EVERY", 3)
    stop_once(BucketedTable, batch=stopped_at)
    tables = {
        "stores": list(zip(STORES)),
        "stock": [(1, 1, "book", 5), (2, 3, "book", 1)],
    }
    expected_stock = {1: 5, 3: 1}
    deliveries = []
    output_dir = f"{tmp_path}/out"
    for request_id, store_id in enumerate([1, 1, 2, 1, 3], start=1):
        deliveries.append((request_id, None, None, store_id, "book", 10**request_id))
        data_dir = write_tables(
            tmp_path / f"feed{request_id}", transfer_requests=deliveries, **tables
        )
        if request_id == 3:
            with pytest.raises(InterruptedError):
                stock_upsert(spark, data_dir, output_dir)
        actions = {store_id: "updated" if store_id in expected_stock else "inserted"}
        expected_stock[store_id] = expected_stock.get(store_id, 0) + 10**request_id
        merged_df = stock_upsert(spark, data_dir, output_dir).drop("isbn")
        assert_rows(
            merged_df,
            [
                (key, units, actions.get(key, "unchanged"))
                for key, units in expected_stock.items()
            ],
        )

    schema = "store_id bigint, isbn string, quantity bigint"
    table = BucketedTable.open(
        spark, f"{output_dir}/delivered_stock", schema, ["store_id", "isbn"]
    )
    assert_rows(table.by_bucket().groupBy("batch").count(), [(6, 3), (7, 1)])
