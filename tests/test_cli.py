import pytest

from kitledger.cli import main
from kitledger.schemas import ORDER_LINES, ORDER_PAGES, STAGED_CUSTOMERS, STAGED_LINES
from kitledger.sources.warehouse import Warehouse
from tests.builders import (
    make_data_dir,
    write_to_inbox,
    order,
    page,
    make_page_body,
    collect_sorted,
    make_staged_customer,
    make_staged_line,
    make_stored_line,
)


def test_daily_load_and_report_end_to_end(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path / "data",
        order_pages=[page(1, [order(7)])],
        kit_sheet=[(1, "beta", "KIT1", "Starter", "2 ABC")],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    report_dir = str(tmp_path / "report")
    main(
        ["catalog", "--data", data_dir, "--warehouse", warehouse_dir, "--store", "beta"]
    )
    main(
        [
            "daily",
            "--data",
            data_dir,
            "--warehouse",
            warehouse_dir,
            "--run-date",
            "2021-02-02",
        ]
    )
    main(["compact", "--warehouse", warehouse_dir])
    main(["verify", "--warehouse", warehouse_dir])
    main(
        ["run", "monthly_product_demand", "--data", warehouse_dir, "--save", report_dir]
    )

    assert collect_sorted(Warehouse(spark, warehouse_dir).kits.read()) == [
        ("KIT1", "Starter")
    ]
    assert collect_sorted(spark.read.parquet(report_dir), "product_sku", "units") == [
        ("ABC", 2)
    ]


def test_fetched_pages_are_streamed_from_landing_directory(
    spark, tmp_path, monkeypatch
):
    # Use dummy credentials and stub the endpoint with local files named after the requests.
    monkeypatch.setenv("KITLEDGER_FEED_TOKEN", "made-up-token")
    monkeypatch.setenv("KITLEDGER_FEED_SECRET_KEY", "made-up-key")
    for page_number in (1, 2):
        request = f"orders?status_id[]=paid&limit=5000&date=created_at:2021-02-01|2021-02-01&page={page_number}"
        (tmp_path / request).write_text(
            make_page_body([order(page_number)], total_pages=2)
        )
    data_dir = str(tmp_path / "data")
    warehouse_dir = str(tmp_path / "warehouse")
    main(
        [
            "fetch",
            "--url",
            (tmp_path / "orders").as_uri(),
            "--data",
            data_dir,
            "--run-date",
            "2021-02-02",
        ]
    )
    main(
        [
            "fetch",
            "--url",
            "unused:",
            "--data",
            data_dir,
            "--run-date",
            "2021-02-02",
            "--gaps-only",
        ]
    )
    main(["stream", "--inbox", f"{data_dir}/order_pages", "--warehouse", warehouse_dir])
    assert collect_sorted(
        Warehouse(spark, warehouse_dir).orders.read(), "id", "order_id"
    ) == [(1, 1), (2, 2)]


def test_auxiliary_streams_can_share_output_directory(spark, tmp_path):
    tables_dir = str(tmp_path / "tables")
    write_to_inbox(tmp_path / "pages", ORDER_PAGES, [page(1)])
    write_to_inbox(
        tmp_path / "staged" / "customers", STAGED_CUSTOMERS, [make_staged_customer(1)]
    )
    write_to_inbox(
        tmp_path / "staged" / "lines", STAGED_LINES, [make_staged_line(1, 7)]
    )
    write_to_inbox(tmp_path / "sold", ORDER_LINES, [make_stored_line(1, 7)])
    main(["stream-fetches", "--inbox", str(tmp_path / "pages"), "--tables", tables_dir])
    main(["stream-staged", "--inbox", str(tmp_path / "staged"), "--tables", tables_dir])
    main(
        [
            "stream-totals",
            "--inbox",
            str(tmp_path / "sold"),
            "--tables",
            tables_dir,
            "--warehouse",
            str(tmp_path),
        ]
    )
    tables = (
        "fetch_status",
        "current_customers",
        "passed_lines",
        "released_lines",
        "daily_revenue",
        "weekly_demand",
    )
    assert [spark.read.parquet(f"{tables_dir}/{name}").count() for name in tables] == [
        1
    ] * len(tables)


def test_repair_is_dry_run_unless_output_is_warehouse(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path / "data",
        wh_order_lines=[make_stored_line(1, 7), make_stored_line(2, 7)],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    report_dir = str(tmp_path / "report")
    main(["adopt", "--data", data_dir, "--warehouse", warehouse_dir])
    main(
        ["run", "remove_reloaded_lines", "--data", warehouse_dir, "--save", report_dir]
    )
    assert collect_sorted(spark.read.parquet(report_dir), "removed_lines") == [(1,)]
    assert collect_sorted(Warehouse(spark, warehouse_dir).orders.read(), "id") == [
        (1,),
        (2,),
    ]

    main(
        [
            "run",
            "remove_reloaded_lines",
            "--data",
            warehouse_dir,
            "--output",
            warehouse_dir,
        ]
    )
    assert collect_sorted(Warehouse(spark, warehouse_dir).orders.read(), "id") == [(1,)]


def test_list_prints_entry_point_descriptions(capsys):
    main(["list"])
    assert (
        "Orders, buyers and revenue for every calendar day." in capsys.readouterr().out
    )


def test_rejects_unknown_entry_point(spark, tmp_path):
    with pytest.raises(SystemExit, match="no entry point"):
        main(["run", "daily_revenu", "--data", str(tmp_path)])
