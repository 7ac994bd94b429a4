"""Test the persisted output and idempotency of the staging and repair jobs. All customer data is synthetic."""

from datetime import date

from kitledger.plans import repairs, staged
from kitledger.plans.integrity import verify
from kitledger.schemas import (
    CUSTOMERS,
    KIT_SHEET,
    KITS,
    KITS_CONTENT,
    ORDER_LINES,
    PRODUCT_SHEET,
    PRODUCTS,
    STAGED_CUSTOMERS,
    STAGED_LINES,
)
from tests.builders import (
    WEEK_2,
    make_data_dir,
    make_df,
    collect_sorted,
    make_staged_customer,
    make_staged_line,
    make_stored_line,
)
from tests.interruptions import stopped_before_writing

STORED_CUSTOMERS = [
    (5, "Ana", "a@example.com", "001", "11"),
    (9, "Ana", "a@example.com", "0.0-1", None),
]


def test_upsert_overwrites_with_nulls_preserves_ids_and_recovers_from_failed_write(
    spark, warehouse
):
    warehouse.customers.replace(make_df(spark, CUSTOMERS, STORED_CUSTOMERS))
    updates = [
        make_staged_customer(1, "001", WEEK_2),
        make_staged_customer(2, "001", phone="22"),
        make_staged_customer(3, "002"),
    ]
    updates = make_df(
        spark, STAGED_CUSTOMERS, [*updates, make_staged_customer(4, None)]
    )
    with stopped_before_writing("wh_customers"):
        staged.merge_customers(warehouse, updates)
    assert collect_sorted(warehouse.customers.read()) == STORED_CUSTOMERS

    outcomes_df = staged.merge_customers(warehouse, updates)
    assert collect_sorted(outcomes_df, "id", "outcome") == [
        (5, "updated"),
        (9, "unchanged"),
        (10, "inserted"),
    ]
    assert (
        collect_sorted(staged.merge_customers(warehouse, updates), "outcome")
        == [("unchanged",)] * 3
    )
    assert collect_sorted(warehouse.customers.read(), "id", "phone") == [
        (5, None),
        (9, None),
        (10, None),
    ]
    assert collect_sorted(warehouse.rejects.read(), "source_row", "rule") == [
        ('{"row_id":4}', "not_null")
    ]


def test_unmatched_lines_are_reported_and_every_line_is_valid_or_rejected(
    spark, tmp_path
):
    lines = [
        make_staged_line(1, 1, cpf="001"),
        make_staged_line(2, 2, cpf="001 "),
        make_staged_line(3, 3, cpf="001", quantity="0"),
    ]
    data_dir = make_data_dir(
        tmp_path / "data", staged_lines=lines, wh_customers=STORED_CUSTOMERS
    )

    staged.resolve_customer_ids(spark, data_dir, str(tmp_path / "staging"))
    unmatched_df = staged.unmatched_lines_table(spark, str(tmp_path / "staging")).read()
    assert collect_sorted(unmatched_df, "row_id", "cpf") == [(2, "001 ")]

    staged.line_reject_report(spark, data_dir, str(tmp_path / "screened"))
    validated_df = spark.read.parquet(str(tmp_path / "screened"))
    assert collect_sorted(validated_df, "row_id", "outcome") == [
        (1, "valid"),
        (2, "rejected"),
        (3, "rejected"),
    ]


def test_missing_kits_are_inserted_once_and_names_are_backfilled(spark, warehouse):
    warehouse.kits.append(make_df(spark, KITS, [("OLD", "Listed")]))
    ordered_kits = [
        ("OLD", "Other"),
        ("NEW", "b"),
        ("NEW", "a"),
        ("MUTE", None),
        ("S" * 101, "Long"),
        (None, "None"),
    ]
    lines_df = make_df(
        spark,
        STAGED_LINES,
        [
            make_staged_line(1, 1, kit_sku=sku, kit_name=name)
            for sku, name in ordered_kits
        ],
    )
    assert collect_sorted(
        staged.insert_missing_kits(warehouse, lines_df), "sku", "lines"
    ) == [("MUTE", 1), ("NEW", 2)]
    assert staged.insert_missing_kits(warehouse, lines_df).isEmpty()
    repairs.backfill_kit_names(warehouse, lines_df)
    assert collect_sorted(warehouse.kits.read()) == [
        ("MUTE", ""),
        ("NEW", "a"),
        ("OLD", "Listed"),
    ]


def test_deduplication_moves_duplicates_to_removed_lines_table(spark, warehouse):
    march = date(2021, 3, 1)
    lines = [
        make_stored_line(1, 7),
        make_stored_line(2, 7, 1),
        make_stored_line(3, None),
        make_stored_line(4, None),
    ]
    warehouse.orders.append(
        make_df(
            spark, ORDER_LINES, [*lines, make_stored_line(5, 7, day=march, quantity=3)]
        )
    )
    with stopped_before_writing("wh_order_lines"):
        repairs.deduplicate_order_lines(warehouse)
    assert collect_sorted(repairs.deduplicate_order_lines(warehouse)) == [
        (date(2021, 2, 1), 4, 4, 0, 0),
        (march, 0, 0, 1, 3),
    ]
    assert collect_sorted(repairs.deduplicate_order_lines(warehouse)) == [
        (date(2021, 2, 1), 4, 4, 0, 0)
    ]
    assert collect_sorted(repairs.removed_lines_table(warehouse).read(), "id") == [(5,)]


def test_merging_cpf_variants_preserves_referential_integrity(spark, warehouse):
    warehouse.customers.replace(make_df(spark, CUSTOMERS, STORED_CUSTOMERS))
    lines = [
        make_stored_line(line_id, line_id, customer_id=customer_id, kit_sku=None)
        for line_id, customer_id in enumerate([5, 9, 9])
    ]
    warehouse.orders.append(make_df(spark, ORDER_LINES, lines))
    with stopped_before_writing("wh_customers"):
        repairs.merge_variant_customers(warehouse)
    verify(warehouse)

    repairs.merge_variant_customers(warehouse)
    assert collect_sorted(warehouse.orders.read(), "id", "customer_id") == [
        (0, 5),
        (1, 5),
        (2, 5),
    ]
    assert collect_sorted(warehouse.customers.read()) == STORED_CUSTOMERS[:1]
    assert repairs.merge_variant_customers(warehouse).isEmpty()


def test_typo_merge_only_applies_to_unlisted_skus_with_unique_best_match(
    spark, warehouse
):
    ordered_skus = ["box ", "KIT", "kit1", "BOX2"]
    kits = [
        ("KIT1", "One"),
        ("KIT2", "Two"),
        ("BOX", "Box"),
        *((sku, "") for sku in ordered_skus),
    ]
    lines = [
        make_stored_line(n, n, customer_id=5, kit_sku=sku)
        for n, sku in enumerate([*ordered_skus, None])
    ]
    sheets = make_df(spark, KIT_SHEET, [(1, "alfa", "BOX2", "New", "A")]), make_df(
        spark, PRODUCT_SHEET, []
    )
    warehouse.customers.replace(make_df(spark, CUSTOMERS, STORED_CUSTOMERS))
    warehouse.kits.append(make_df(spark, KITS, kits))
    warehouse.orders.append(make_df(spark, ORDER_LINES, lines))
    assert collect_sorted(repairs.merge_typo_kits(warehouse, *sheets)) == [
        ("box ", "BOX", 1),
        ("kit1", "KIT1", 1),
    ]
    assert collect_sorted(warehouse.orders.read(), "id", "kit_sku") == list(
        enumerate(["BOX", "KIT", "KIT1", "BOX2", None])
    )
    verify(warehouse)
    assert repairs.merge_typo_kits(warehouse, *sheets).isEmpty()
    assert collect_sorted(repairs.moved_lines_table(warehouse).read()) == [
        (0, "box ", "BOX"),
        (2, "kit1", "KIT1"),
    ]


def test_contents_sync_updates_changed_kits_and_preserves_kits_missing_from_sheet(
    spark, warehouse
):
    warehouse.kits.append(make_df(spark, KITS, [("K", "Kit"), ("DROPPED", "Old")]))
    warehouse.products.append(make_df(spark, PRODUCTS, [("A", "a"), ("B", "b")]))
    warehouse.kits_content.append(
        make_df(
            spark, KITS_CONTENT, [("K", "A", 1), ("K", "B", 1), ("DROPPED", "B", 2)]
        )
    )
    kit_sheet_df = make_df(spark, KIT_SHEET, [(1, "alfa", "K", "Kit", "3 A, NEW")])
    sheets = kit_sheet_df, make_df(spark, PRODUCT_SHEET, [(1, "alfa", "NEW", "New")])
    assert collect_sorted(repairs.sync_contents_from_sheet(warehouse, *sheets)) == [
        ("K", None, 3, 2, 4)
    ]
    assert collect_sorted(warehouse.kits_content.read()) == [
        ("DROPPED", "B", 2),
        ("K", "A", 3),
        ("K", "NEW", 1),
    ]
    verify(warehouse)
    assert repairs.sync_contents_from_sheet(warehouse, *sheets).isEmpty()
    assert collect_sorted(repairs.replaced_contents_table(warehouse).read()) == [
        ("K", "A", 1),
        ("K", "B", 1),
    ]


def test_contents_sync_skips_kits_with_invalid_components(spark, warehouse):
    reasons_by_typo = {
        "2x ABC": "bad_quantity",
        "0 ABC": "range",
        "2ABC": "unlisted_component",
        "2 ACB": "unlisted_component",
    }
    sheet_rows = [
        (index, "alfa", f"K{index}", "Kit", f"{typo}, DEF")
        for index, typo in enumerate(reasons_by_typo)
    ]
    stored_contents = [
        (row[2], product, quantity)
        for row in sheet_rows
        for product, quantity in (("ABC", 2), ("DEF", 1))
    ]
    warehouse.kits_content.append(make_df(spark, KITS_CONTENT, stored_contents))
    report_df = repairs.sync_contents_from_sheet(
        warehouse,
        make_df(spark, KIT_SHEET, sheet_rows),
        make_df(spark, PRODUCT_SHEET, []),
    )
    assert [
        reason for _, reason in collect_sorted(report_df, "kit_sku", "held_back")
    ] == list(reasons_by_typo.values())
    assert collect_sorted(warehouse.kits_content.read()) == stored_contents
