"""Tests for loading orders into the warehouse. All customer data is synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from kitledger.plans.bootstrap import warehouse_bootstrap
from kitledger.plans.catalog_loads import catalog_load
from kitledger.plans.extracts import stage_customers, stage_lines
from kitledger.plans.integrity import IntegrityError, verify
from kitledger.plans.loading import LoadOptions, RejectedRowsError
from kitledger.plans.order_loads import (
    incomplete_fetches_table,
    load_complete_fetches,
    load_day,
    load_history,
    load_staging_area,
    select_pages_to_decode,
    staged_load_with_restart,
    with_customer_details,
)
from kitledger.schemas import KITS, ORDER_LINES, ORDER_PAGES
from kitledger.sources.warehouse import Warehouse
from tests.builders import (
    WEEK_1,
    WEEK_2,
    WEEK_3,
    make_data_dir,
    make_df,
    order,
    page,
    collect_sorted,
    make_staged_customer,
    make_staged_line,
    make_stored_line,
)
from tests.interruptions import snapshot_warehouse, stopped_before_writing

RUN_DATE = date(2021, 3, 1)
LONG_EMAIL = "e" * 51

# Pages arrive out of order: week 3 is ingested first, and week 2 has no orders.
PAGES = [
    page(
        1,
        [order(31, WEEK_3, "A", "c@x", phone=None), order(32, WEEK_3, "A", "d@x")],
        WEEK_3,
    ),
    page(2, [], WEEK_2),
    page(
        3,
        [
            order(10, cpf="EMPTY", items=()),
            order(
                11,
                cpf="B",
                email="c@x",
                items=[("007", 1), ("007", 2), ("BAD", 0), (None, 1)],
            ),
            order(12, cpf="A", email="a@x", payments=[]),
            order(13, cpf="A", email="b@x", transactions={"data": []}),
            order(14, cpf="LONG", email=LONG_EMAIL),
            order(None, cpf="A"),
        ],
    ),
    page(4, [order(12, cpf="A", items=[("KIT1", 9)])]),
    page(5, body="<html>502</html>"),
]


def run_backfill(warehouse: Warehouse, **options) -> None:
    load_history(
        warehouse,
        make_df(warehouse.spark, ORDER_PAGES, PAGES),
        WEEK_1,
        RUN_DATE,
        LoadOptions(**options),
    )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    run_backfill(warehouse)
    return warehouse


def test_customer_ids_use_first_seen_order_and_details_use_first_row_of_latest_window(
    loaded,
):
    assert collect_sorted(loaded.customers.read(), "id", "cpf", "email", "phone") == [
        (1, "B", "c@x", "00000001001"),
        (2, "A", "c@x", None),
    ]


def test_valid_lines_are_deduplicated_and_get_consecutive_ids_in_window_order(loaded):
    assert collect_sorted(
        loaded.orders.read(),
        "id",
        "order_id",
        "item_pos",
        "kit_sku",
        "quantity",
        "payment_method",
    ) == [
        (1, 11, 0, "007", 1, "Pix"),
        (2, 11, 1, "007", 2, "Pix"),
        (3, 11, 3, None, 1, "Pix"),
        (4, 12, 0, "KIT1", 1, None),
        (5, 31, 0, "KIT1", 1, "Pix"),
        (6, 32, 0, "KIT1", 1, "Pix"),
    ]


def test_placeholder_kits_are_created_only_for_loaded_skus(loaded):
    assert collect_sorted(loaded.kits.read()) == [("007", ""), ("KIT1", "")]


def test_rejected_rows_and_pages_are_reported_with_key_and_rule(loaded):
    assert collect_sorted(
        loaded.rejects.read(), "table_name", "row_key", "column_name", "rule"
    ) == [
        ("customers", "LONG", "email", "too_long"),
        ("orders", "11|2", "quantity", "range"),
        ("orders", "13|0", "order_date", "not_null"),
        ("orders", "13|0", "transaction_value", "not_null"),
        ("orders", "14|0", "cpf", "unknown_customer"),
        ("orders", "|0", "order_id", "not_null"),
    ]
    assert collect_sorted(loaded.quarantine.read(), "page_id", "reason") == [
        (5, "not_json")
    ]


@pytest.mark.parametrize(
    "table",
    ["wh_customers", "wh_kits", "wh_order_lines", "rejects", "quarantined_pages"],
)
def test_rerun_after_failure_at_any_write_matches_uninterrupted_load(
    warehouse, loaded, table
):
    with stopped_before_writing(table):
        run_backfill(warehouse)
    verify(warehouse)
    run_backfill(warehouse)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(loaded)


def test_incremental_loads_match_full_backfill(spark, warehouse, loaded, as_if_large):
    pages = make_df(spark, ORDER_PAGES, PAGES)
    load_history(warehouse, pages, WEEK_1, run_date=WEEK_2)
    load_history(warehouse, pages, WEEK_2, RUN_DATE)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(loaded)


def test_strict_load_fails_on_invalid_input_without_writing(spark, warehouse):
    with pytest.raises(RejectedRowsError, match="Page 5"):
        run_backfill(warehouse, strict=True)
    with pytest.raises(RejectedRowsError, match="breaks rule"):
        load_history(
            warehouse,
            make_df(spark, ORDER_PAGES, PAGES[:-1]),
            WEEK_1,
            RUN_DATE,
            LoadOptions(strict=True),
        )
    assert not any(snapshot_warehouse(warehouse).values())


def test_daily_load_reads_previous_day_and_appends_duplicates_without_skip_loaded(
    spark, warehouse
):
    leap_day = date(2024, 2, 29)
    pages = make_df(
        spark, ORDER_PAGES, [page(1, [order(1, leap_day), order(2, date(2024, 3, 1))])]
    )
    assert load_day(warehouse, pages, leap_day).isEmpty()
    assert not any(snapshot_warehouse(warehouse).values())

    load_day(warehouse, pages, date(2024, 3, 1))
    load_day(
        warehouse,
        pages,
        date(2024, 3, 1),
        LoadOptions(skip_loaded=False, source_zone="America/Sao_Paulo"),
    )
    assert collect_sorted(
        warehouse.orders.read().select("id", "order_id", F.hour("order_date"))
    ) == [(1, 1, 12), (2, 1, 15)]


def test_restarted_bootstrap_does_not_leak_daily_load_customers_into_backfill(
    spark, tmp_path
):
    yesterday = date(2021, 2, 28)
    data_dir = make_data_dir(
        tmp_path / "data",
        order_pages=[
            page(
                1,
                [
                    order(1, cpf="A", email=LONG_EMAIL),
                    order(2, yesterday, "A"),
                    order(3, cpf="B"),
                ],
            )
        ],
        kit_sheet=[(1, "alfa", "KIT1", "Starter", "2 ABC")],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    with stopped_before_writing("wh_order_lines", earlier_writes=2):
        warehouse_bootstrap(
            spark, data_dir, run_date=RUN_DATE, output_dir=warehouse_dir
        )
    assert collect_sorted(
        Warehouse(spark, warehouse_dir).customers.read(), "id", "cpf"
    ) == [(1, "B"), (2, "A")]

    row_counts = warehouse_bootstrap(
        spark, data_dir, run_date=RUN_DATE, output_dir=warehouse_dir
    )
    assert collect_sorted(
        Warehouse(spark, warehouse_dir).orders.read(), "id", "order_id"
    ) == [(1, 3), (2, 2)]
    expected = {
        "customers": 2,
        "kits": 1,
        "kits_content": 1,
        "orders": 2,
        "products": 2,
    }
    assert dict(collect_sorted(row_counts, "table_name", "row_count")) == expected


def test_staged_load_matches_direct_load_from_pages(spark, warehouse, loaded, tmp_path):
    pages = make_df(spark, ORDER_PAGES, PAGES)
    staging_dir = str(tmp_path / "staging")
    with pytest.raises(FileNotFoundError):
        load_staging_area(warehouse, staging_dir)
    for batch, expected_count in ((pages.limit(0), 0), (pages, 6)):
        stage_customers(batch, staging_dir)
        stage_lines(batch, staging_dir)
        assert load_staging_area(warehouse, staging_dir).count() == expected_count

    def collect_lines_with_customers(source: Warehouse) -> list[tuple]:
        lines = with_customer_details(
            source.orders.read(), source, "cpf", "name", "email", "phone"
        )
        return collect_sorted(lines.drop("customer_id"))

    assert collect_lines_with_customers(warehouse) == collect_lines_with_customers(
        loaded
    )


def test_verify_reports_duplicate_keys_and_foreign_key_violations(spark, warehouse):
    warehouse.kits.append(make_df(spark, KITS, [("KIT1", "a"), ("KIT1", "b")]))
    warehouse.orders.append(
        make_df(
            spark,
            ORDER_LINES,
            [make_stored_line(1, 1), make_stored_line(2, 2, kit_sku=None)],
        )
    )
    with pytest.raises(IntegrityError) as exc_info:
        verify(warehouse)
    assert str(exc_info.value) == "1 missing in customers(id); 1 repeated in kits(sku)"


def test_bootstrap_and_catalog_load_are_idempotent(spark, tmp_path):
    sheet = [(1, "alfa", "KIT1", "n" * 301, "2 ABC"), (2, "alfa", "KIT2", "Two", "ABC")]
    data_dir = make_data_dir(
        tmp_path / "data", order_pages=[page(1, [order(1)])], kit_sheet=sheet
    )
    results = [
        collect_sorted(
            warehouse_bootstrap(
                spark, data_dir, run_date=RUN_DATE, output_dir=str(tmp_path / "built")
            )
        )
        for _ in range(2)
    ]
    assert results[0] == results[1]
    assert [
        catalog_load(spark, data_dir, output_dir=str(tmp_path / "loaded")).count()
        for _ in range(2)
    ] == [3, 0]


def test_daily_load_decodes_only_new_pages_and_pages_covering_target_day(
    spark, warehouse
):
    initial_pages = [
        page(1, [order(1)]),
        page(2, week=WEEK_3, body="cut off"),
        page(3, [order(2, WEEK_2)], WEEK_3),
    ]
    load_day(warehouse, make_df(spark, ORDER_PAGES, initial_pages), date(2021, 2, 2))
    assert collect_sorted(warehouse.quarantine.read(), "page_id") == [(2,)]

    pages = make_df(
        spark, ORDER_PAGES, [*initial_pages, page(900, [order(3, WEEK_2)], WEEK_2)]
    )
    assert collect_sorted(
        select_pages_to_decode(warehouse.page_index, pages, WEEK_2), "page_id"
    ) == [(3,), (900,)]
    assert collect_sorted(load_day(warehouse, pages, date(2021, 2, 9)), "order_id") == [
        (2,),
        (3,),
    ]
    assert select_pages_to_decode(warehouse.page_index, pages, WEEK_3).isEmpty()


def test_complete_fetches_load_without_status_alias_or_created_at(spark, warehouse):
    overrides = dict(status={"data": {"name": "Pago"}}, created_at=None)
    page_rows = [
        page(
            1,
            [
                order(1, email="week@x", **overrides),
                order(2, email="ignored@x", **overrides),
            ],
        ),
        page(2, [order(3, email="day@x", **overrides)], batch_end=WEEK_1),
        page(3, [order(4, email="partial@x")], WEEK_2, total_pages=2),
        page(4, week=WEEK_2, fetch_id=3, page=2, body=""),
    ]
    pages = make_df(spark, ORDER_PAGES, page_rows)
    with stopped_before_writing("wh_order_lines"):
        load_complete_fetches(warehouse, pages)
    assert collect_sorted(
        load_complete_fetches(warehouse, pages), "id", "fetch_id"
    ) == [(1, 1), (2, 1), (3, 2)]
    assert collect_sorted(warehouse.customers.read(), "id", "email") == [(1, "day@x")]
    assert collect_sorted(incomplete_fetches_table(warehouse).read()) == [(3, 2, 1, 2)]
    assert collect_sorted(warehouse.quarantine.read(), "page_id") == [(4,)]


def test_staged_load_resumes_after_failed_order_lines_write(spark, tmp_path):
    lines = [
        make_staged_line(2, 7, quantity="9"),
        make_staged_line(1, 7),
        make_staged_line(3, 8, cpf="NOBODY"),
    ]
    data_dir = make_data_dir(
        tmp_path / "data",
        staged_customers=[make_staged_customer(1)],
        staged_lines=lines,
    )
    with stopped_before_writing("wh_order_lines"):
        staged_load_with_restart(spark, data_dir, str(tmp_path / "out"))
    appended = staged_load_with_restart(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted(appended, "id", "order_id", "customer_id", "quantity") == [
        (1, 7, 1, 1)
    ]
