"""Test reports against hand-computed results for a small dataset. All customer data is synthetic.

order  customer  day     total  goods  freight  coupon  utm   lines
10     1         Jan 30  100    90     20       10      mail  2 DUO, 1 SOLO; its first line was loaded twice
11     2         Jan 30  50     50     0        -       -     3 SOLO
12     1         Feb 2   31     20     10       -       -     1 DUO
13     1         Feb 6   45     40     5        0       ads   1 SOLO, 1 without a SKU
14     2         Feb 6   47     17     30       -       mail  1 BARE
"""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from kitledger.schemas import ORDER_FILE_COLUMNS
from tests.builders import (
    make_data_dir,
    order,
    page,
    collect_sorted,
    make_staged_customer,
    make_staged_line,
    make_stored_line,
)
from tests.sql_comparison import ENTRY_POINTS

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
JAN_30 = date(2024, 1, 30)
FEB_2 = date(2024, 2, 2)
FEB_6 = date(2024, 2, 6)


def header(
    customer_id: int, day: date, total: int, goods: int, freight: int, **overrides
) -> dict:
    amounts = dict(
        total=str(total), total_product=Decimal(goods), total_shipment=Decimal(freight)
    )
    return {
        "customer_id": customer_id,
        "day": day,
        "delivery_state": "SP",
        **amounts,
        **overrides,
    }


FIRST_ORDER_HEADER = header(
    1,
    JAN_30,
    100,
    90,
    20,
    coupom_code=" off",
    coupom_value=Decimal(10),
    utm_source="Mail ",
)
FIRST_ORDER_HEADER |= dict(
    payment_method="Card",
    transaction_installments=6,
    transaction_value=Decimal(104),
    delivery_state=" sp",
)
FOURTH_ORDER_HEADER = header(
    1, FEB_6, 45, 40, 5, coupom_code="OFF", utm_source="ads", transaction_installments=7
)
CSV_RECORD = make_staged_line(
    0, "x1", total_value="1.005", total_product="-2", quantity="2.5", kit_sku="007"
)
ORDER_CSV_TEXT = (
    ",".join(ORDER_FILE_COLUMNS)
    + "\n"
    + ",".join(CSV_RECORD.get(name, "") for name in ORDER_FILE_COLUMNS)
)
INPUT_TABLES = dict(
    wh_customers=[
        (1, "Ana", "a@example.com", "1", "(11) 5"),
        (2, "Bia", "b@example.com", "115", None),
        (3, "Cid", " B@example.com", "3", None),
    ],
    wh_products=[("A", "Apple"), ("B", None), ("C", "Cocoa"), ("D", "Date")],
    wh_kits=[("DUO", "Duo"), ("SOLO", ""), ("BARE", "Bare"), ("IDLE", "Idle")],
    wh_kits_content=[
        ("DUO", "A", 1),
        ("DUO", "B", 3),
        ("SOLO", "A", 1),
        ("IDLE", "C", 1),
    ],
    wh_order_lines=[
        make_stored_line(1, 10, kit_sku="DUO", quantity=2, **FIRST_ORDER_HEADER),
        make_stored_line(2, 10, 1, kit_sku="SOLO", **FIRST_ORDER_HEADER),
        make_stored_line(
            3,
            11,
            kit_sku="SOLO",
            quantity=3,
            **header(2, JAN_30, 50, 50, 0, delivery_state=" ")
        ),
        make_stored_line(
            4,
            12,
            kit_sku="DUO",
            transaction_installments=1,
            **header(1, FEB_2, 31, 20, 10)
        ),
        make_stored_line(5, 13, kit_sku="SOLO", **FOURTH_ORDER_HEADER),
        make_stored_line(6, 13, 1, kit_sku=None, **FOURTH_ORDER_HEADER),
        make_stored_line(
            7,
            14,
            kit_sku="BARE",
            utm_source="mail",
            utm_medium="cpc",
            **header(2, FEB_6, 47, 17, 30)
        ),
        make_stored_line(
            8, 10, kit_sku="DUO", quantity=50, **{**FIRST_ORDER_HEADER, "total": "999"}
        ),
        make_stored_line(9, None, kit_sku="BARE", **header(3, FEB_6, 500, 500, 0)),
    ],
    order_pages=[
        page(
            1,
            [
                order(11, alias="waiting"),
                order(12),
                order(14, value_total=47),
                order(20),
            ],
            date(2024, 1, 29),
        ),
        page(
            2, [order(11, value_total=50), order(11, alias=None), order(21, items=())]
        ),
    ],
    staged_customers=[
        make_staged_customer(1, "1", name="n" * 100),
        make_staged_customer(2, "1", name="NA", phone="🎁" * 21),
    ],
    staged_lines=[
        make_staged_line(1, 5, cpf="1", kit_sku="NULL"),
        make_staged_line(2, 5, cpf="1", kit_sku=None),
        make_staged_line(3, None, cpf="9", kit_sku="duo"),
        make_staged_line(4, None, cpf="10", kit_sku="SOLO"),
    ],
    kit_sheet=[
        (1, "alfa", "DUO", "Duo", "2 A, C, 9 A"),
        (2, "alfa", "SOLO", "", "0 A"),
        (3, "beta", "NEW", "", "A"),
    ],
    csv_files=[(1, "orders", "orders.csv", ORDER_CSV_TEXT)],
)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = make_data_dir(tmp_path_factory.mktemp("shop"), **INPUT_TABLES)
    return lambda name: ENTRY_POINTS[name](spark, data_dir)


def test_headers_count_totals_once_and_flag_conflicting_duplicates(report):
    assert collect_sorted(
        report("order_headers"),
        "order_id",
        "total_value",
        "lines",
        "units",
        "kits",
        "conflicting",
    ) == [
        *[(10, 100, 2, 3, 2, True), (11, 50, 1, 3, 1, False), (12, 31, 1, 1, 1, False)],
        *[(13, 45, 2, 2, 1, False), (14, 47, 1, 1, 1, False)],
    ]
    assert collect_sorted(report("order_total_mismatches").drop("order_date")) == [
        (12, 31, 30, 1)
    ]


def test_profile_distinguishes_nulls_from_null_markers_and_breaks_ties_by_code_point(
    report,
):
    profile = {
        name: tuple(stats) for name, *stats in collect_sorted(report("staging_profile"))
    }
    assert len(profile) == 18
    assert (profile["kit_sku"], profile["kit_name"]) == (
        (1, 1, 2, 4, "SOLO", 1),
        (4, 0, 0, None, None, 0),
    )


def test_weekly_batches_count_pages_lines_and_empty_days(report):
    windows = {
        start: tuple(stats)
        for start, *stats in collect_sorted(
            report("weekly_batches").drop("batch_label")
        )
    }
    assert len(windows) == 204
    assert windows[date(2024, 1, 29)] == (date(2024, 2, 4), 1, 5, 5)
    assert windows[date(2024, 12, 23)] == (date(2024, 12, 27), 0, 0, 5)


def test_order_file_import_rounds_amounts_and_lists_unparseable_columns(report):
    records = collect_sorted(
        report("import_order_files"),
        "total_value",
        "total_product",
        "kit_sku",
        "unreadable",
    )
    assert records == [(Decimal("1.01"), -2, "007", "order_id,quantity")]


def test_status_changes_include_ingestion_timestamps(report):
    changes = report("order_status_changes").toArrow().sort_by("change_no").to_pylist()
    first_ts, second_ts = (
        datetime(2021, 3, 1, 0, minute, tzinfo=UTC) for minute in (1, 2)
    )
    assert [tuple(change.values()) for change in changes] == [
        (11, 1, "waiting", "paid", first_ts, second_ts),
        (11, 2, "paid", None, second_ts, second_ts),
    ]


def test_outliers_exceed_ten_median_absolute_deviations_using_lower_medians(
    spark, tmp_path
):
    totals_by_day = {
        JAN_30: ["7", "8", "10", "11", "30", "30.01"],
        FEB_2: ["5", "5", "900"],
    }
    orders = [(day, total) for day, totals in totals_by_day.items() for total in totals]
    lines = [
        make_stored_line(order_id, order_id, day=day, total=total)
        for order_id, (day, total) in enumerate(orders)
    ]
    outliers_df = ENTRY_POINTS["order_value_outliers"](
        spark, make_data_dir(tmp_path, wh_order_lines=lines)
    )
    assert collect_sorted(outliers_df) == [(5, JANUARY, Decimal("30.01"), 10, 2)]


def test_contact_history_is_versioned_by_window_not_arrival_order(spark, tmp_path):
    contacts = [
        (FEB_6, "a@x"),
        (JANUARY, "a@x"),
        (JANUARY, "second@x"),
        (JAN_30, "a@x"),
        (FEB_2, "b@x"),
    ]
    staged_rows = [
        make_staged_customer(row_id, week=week, email=email)
        for row_id, (week, email) in enumerate(contacts)
    ]
    history_df = ENTRY_POINTS["customer_contact_history"](
        spark, make_data_dir(tmp_path, staged_customers=staged_rows)
    )
    assert collect_sorted(history_df, "version", "email", "valid_from", "valid_to") == [
        (1, "a@x", JANUARY, FEB_2),
        (2, "b@x", FEB_2, FEB_6),
        (3, "a@x", FEB_6, None),
    ]
