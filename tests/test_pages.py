import pytest

from kitledger.operators.pages import (
    decode_pages,
    explode_order_lines,
    orders_of,
    paid_lines,
)
from kitledger.plans.extracts import quarantine_pages, read_fetches
from kitledger.plans.loading import validate_lines
from kitledger.schemas import ORDER_PAGES
from kitledger.sources.datasets import read_pages
from kitledger.sources.warehouse import quarantine_table
from tests.builders import (
    WEEK_1,
    WEEK_2,
    make_data_dir,
    make_df,
    order,
    page,
    make_page_body,
    collect_sorted,
)


def test_decode_requires_single_json_object_with_data_array(spark):
    # These bodies are synthetic, and the malformed ones are intentional.
    expected_reasons = {
        '{"data": []}': None,
        ' {"data": [1, null], "meta": 3}\n': None,
        None: "empty",
        " \t\r\n": "empty",
        '{"data": [': "not_json",
        '{"data": []} x': "not_json",
        '{"data": []},{"data": []}': "not_json",
        '{"data": []}]': "not_json",
        "{'data': []}": "not_json",
        '{"data": [NaN]}': "not_json",
        "<html>502</html>": "not_json",
        '{"data": {}}': "no_data",
        '{"data": "[]"}': "no_data",
        '{"Data": []}': "no_data",
        '[{"data": []}]': "no_data",
        "null": "no_data",
    }
    pages = make_df(
        spark, ORDER_PAGES, [page(1, body=body) for body in expected_reasons]
    )
    assert (
        dict(decode_pages(pages).select("body", "reason").collect()) == expected_reasons
    )


def test_schema_mismatch_nulls_only_the_affected_field(spark):
    malformed_order = order(
        "0012",
        payments=["Pix"],
        utm_source={"a": 1},
        utm_medium="{}",
        promocode=[],
        value_total=12345678.9,
    )
    malformed_order["spreadsheet"]["data"].insert(0, 7)
    body = make_page_body([None, malformed_order]).replace(
        '"shipment_cost": 10.0', '"shipment_cost": 1.5e7'
    )
    lines = explode_order_lines(
        orders_of(decode_pages(make_df(spark, ORDER_PAGES, [page(1, body=body)])))
    )
    assert collect_sorted(lines, "order_pos", "item_pos", "kit_sku") == [
        (1, 0, None),
        (1, 1, "KIT1"),
    ]
    line = lines.first()
    assert (line.order_id, line.total_value, line.total_shipment) == (
        "0012",
        "12345678.9",
        "15000000",
    )
    assert (
        line.payment_method,
        line.utm_source,
        line.utm_medium,
        line.coupom_code,
    ) == (None, None, "{}", None)


def test_floats_keep_decimal_point_to_stay_distinct_from_integers(spark):
    pages = make_df(
        spark, ORDER_PAGES, [page(1, [order(1, items=[(7, 2), (10**20, 2.0)])])]
    )
    assert collect_sorted(paid_lines(pages), "quantity", "kit_sku") == [
        ("2", "7"),
        ("2.0", str(10**20)),
    ]


def test_coupon_code_is_extracted_only_from_non_empty_object(spark):
    orders = [order(1, promocode={"data": data}) for data in ([], {}, {"code": "X"})]
    decoded = decode_pages(make_df(spark, ORDER_PAGES, [page(1, orders)]))
    assert collect_sorted(orders_of(decoded), "order_pos", "coupom_code") == [
        (0, None),
        (1, None),
        (2, "X"),
    ]


def test_paid_lines_window_bounds_are_inclusive(spark):
    orders = [
        order(1, created_at={"date": "2021-02-01 00:00:00"}),
        order(2, created_at={"date": "2021-02-07 23:59:59.999999"}),
        order(3, WEEK_2),
        order(4, alias="PAID"),
        order(5, created_at=None),
        order(6, items=()),
    ]
    assert collect_sorted(
        paid_lines(make_df(spark, ORDER_PAGES, [page(1, orders)])), "order_id"
    ) == [("1",), ("2",)]


def test_parses_duplicate_keys_and_large_strings_regardless_of_session_config(
    spark, configure
):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    duplicate_key_body = make_page_body([order(1)]).replace(
        '"number": 1', '"number": 9, "number": 1'
    )
    pages = make_df(
        spark,
        ORDER_PAGES,
        [page(1, body=duplicate_key_body), page(2, [order(2, notes="n" * 21_000_000)])],
    )
    assert collect_sorted(paid_lines(pages), "order_id") == [("1",), ("2",)]


def test_unparseable_body_above_size_limit_fails_the_job(spark, monkeypatch):
    monkeypatch.setattr("kitledger.operators.pages.LARGEST_JUDGED_BYTES", 100)
    assert paid_lines(make_df(spark, ORDER_PAGES, [page(6, [order(1)])])).count() == 1
    with pytest.raises(Exception, match="Page 7 is too large"):
        decode_pages(make_df(spark, ORDER_PAGES, [page(7, body="x" * 200)])).collect()


def test_overflowing_number_is_kept_as_string_and_rejected(spark):
    lines = validate_lines(
        paid_lines(
            make_df(spark, ORDER_PAGES, [page(1, [order(1, value_discount=1e25)])])
        )
    )
    assert collect_sorted(lines.selectExpr("inline(violations)")) == [
        ("coupom_value", "unreadable", str(10**25))
    ]


def test_read_fetches_returns_all_pages_or_reports_first_failed_page(spark):
    pages = [
        page(1, fetch_id=1, body="cut off"),
        page(2, [order(10)], total_pages=2, fetch_id=1),
        page(3, [order(11)], total_pages=9, fetch_id=1),
        page(4, [order(12)], total_pages=9, fetch_id=1, page=2),
        page(5, [order(13)], fetch_id=1, page=3),
        page(6, [order(20)], total_pages=2**31 - 1, fetch_id=2),
        page(7, [order(21)], fetch_id=2, page=3),
        page(8, [order(30)], total_pages=0, fetch_id=3),
    ]
    orders, incomplete = read_fetches(make_df(spark, ORDER_PAGES, pages))
    assert collect_sorted(orders, "fetch_id", "page", "order_id") == [
        (1, 1, 10),
        (1, 2, 12),
    ]
    assert collect_sorted(incomplete, "fetch_id", "first_failed_page") == [
        (2, 2),
        (3, 1),
    ]


def test_quarantine_pages_is_idempotent(spark, tmp_path):
    pages = make_df(
        spark,
        ORDER_PAGES,
        [page(1, body="é🎁"), page(2, fetch_id=1), page(3, body=None)],
    )
    quarantine_pages(pages, str(tmp_path))
    summary = quarantine_pages(pages, str(tmp_path))
    assert collect_sorted(summary, "page_id", "body_length", "recovered") == [
        (1, 2, True),
        (3, 0, False),
    ]
    quarantined = quarantine_table(spark, str(tmp_path)).read()
    assert collect_sorted(quarantined, "page_id", "body", "reason") == [
        (1, "é🎁", "not_json"),
        (3, None, "empty"),
    ]


def test_json_page_files_are_read_in_fetch_and_page_order(spark, tmp_path):
    fetch_dir = tmp_path / "page_files" / "2021-02-01_to_2021-02-07" / "fetch-7"
    fetch_dir.mkdir(parents=True)
    for number in (2, 10):
        (fetch_dir / f"page-{number}.json").write_text(make_page_body([order(number)]))
    (fetch_dir / "notes.txt").write_text("not a page")
    lines = paid_lines(read_pages(spark, str(tmp_path))).orderBy("page_id")
    assert [(line.batch_start, line.order_id) for line in lines.collect()] == [
        (WEEK_1, "2"),
        (WEEK_1, "10"),
    ]

    (fetch_dir / "page-2 (copy).json").write_text(make_page_body([order(3)]))
    with pytest.raises(Exception, match="not named like one"):
        read_pages(spark, str(tmp_path)).collect()
    with pytest.raises(ValueError, match="two data folders"):
        read_pages(spark, make_data_dir(tmp_path))
