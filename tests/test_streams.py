"""Test streaming jobs with late data, mid-batch failures and restarts. All customer data is synthetic."""

from decimal import Decimal
from pathlib import Path

import pytest

from kitledger.schemas import (
    KITS_CONTENT,
    ORDER_LINES,
    ORDER_PAGES,
    STAGED_CUSTOMERS,
    STAGED_LINES,
)
from kitledger.sources.warehouse import rejects_table
from kitledger.streaming import orders, staged, totals
from kitledger.streaming.runner import TriggerConfig, await_queries
from tests.builders import (
    WEEK_1,
    WEEK_2,
    write_to_inbox,
    make_df,
    order,
    page,
    collect_sorted,
    make_staged_customer,
    make_staged_line,
    make_stored_line,
)
from tests.interruptions import stopped_before_writing

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "stream")


def delete_last_checkpoint_commits(tmp_path) -> None:
    """Delete each checkpoint's last commit to simulate a crash after the write and force a batch replay."""
    commit_dirs = list(tmp_path.glob("*/checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(entry.name) for entry in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "pace", [TriggerConfig(), ONE_FILE_PER_BATCH], ids=["together", "apart"]
)
def test_order_load_does_not_match_lines_to_customers_from_later_windows(
    warehouse, inbox, tmp_path, pace
):
    write_to_inbox(
        inbox,
        ORDER_PAGES,
        [page(1, [order(1, cpf="A", email=None), order(2, cpf="B")])],
    )
    write_to_inbox(
        inbox,
        ORDER_PAGES,
        [page(2, [order(3, WEEK_2, "A"), order(2, WEEK_2, "B", "new@x")], WEEK_2)],
    )
    with stopped_before_writing("wh_order_lines"):
        await_queries(orders.start_order_load(warehouse, str(inbox), pace))
    await_queries(orders.start_order_load(warehouse, str(inbox), pace))
    delete_last_checkpoint_commits(tmp_path)
    await_queries(orders.start_order_load(warehouse, str(inbox), pace))

    assert collect_sorted(warehouse.orders.read(), "id", "order_id", "customer_id") == [
        (1, 2, 1),
        (2, 3, 2),
    ]
    assert collect_sorted(warehouse.customers.read(), "id", "email") == [
        (1, "new@x"),
        (2, "one@example.com"),
    ]
    assert collect_sorted(warehouse.rejects.read(), "row_key", "rule") == [
        ("1|0", "unknown_customer"),
        ("A", "not_null"),
    ]


def test_fetch_completes_when_all_pages_arrive_and_lower_page_id_replaces_response(
    spark, inbox, folder
):
    def ingest_and_get_status(*pages: dict) -> list[tuple]:
        write_to_inbox(inbox, ORDER_PAGES, pages)
        await_queries(orders.start_fetch_tracking(spark, str(inbox), folder))
        return collect_sorted(
            orders.fetch_status_table(spark, folder).read(),
            "landings",
            "missing_pages",
            "orders",
        )

    assert ingest_and_get_status(
        page(5, [order(1)], fetch_id=1, page=2), page(1, fetch_id=1, body="")
    ) == [(2, None, None)]
    with stopped_before_writing("fetch_status"):
        ingest_and_get_status(page(6, [order(2), order(3)], total_pages=2, fetch_id=1))
    assert ingest_and_get_status() == [(3, 0, 3)]
    assert ingest_and_get_status(page(2, total_pages=4, fetch_id=1)) == [(4, 2, None)]


def test_late_data_does_not_overwrite_newer_customer_details(
    spark, inbox, folder, tmp_path
):
    write_to_inbox(
        inbox,
        STAGED_CUSTOMERS,
        [
            make_staged_customer(5, week=WEEK_2, email="b@x"),
            make_staged_customer(6, "NULL"),
        ],
    )
    await_queries(staged.start_customer_upsert(spark, str(inbox), folder))
    delete_last_checkpoint_commits(tmp_path)
    write_to_inbox(
        inbox, STAGED_CUSTOMERS, [make_staged_customer(9, email="late@x", phone="11")]
    )
    write_to_inbox(
        inbox, STAGED_CUSTOMERS, [make_staged_customer(4, week=WEEK_2, email="a@x")]
    )
    await_queries(
        staged.start_customer_upsert(spark, str(inbox), folder, ONE_FILE_PER_BATCH)
    )

    current_df = staged.current_customers_table(spark, folder).read()
    assert collect_sorted(current_df.drop("cpf", "name")) == [
        ("a@x", None, WEEK_2, WEEK_1, 3)
    ]
    assert collect_sorted(
        rejects_table(spark, folder).read(), "source_row", "rule"
    ) == [('{"row_id":6}', "not_null")]


def test_line_dedup_emits_each_line_once(spark, inbox, folder):
    write_to_inbox(
        inbox,
        STAGED_LINES,
        [make_staged_line(2, 7), make_staged_line(1, 7), make_staged_line(3, None)],
    )
    with stopped_before_writing("quarantined_lines"):
        await_queries(staged.start_line_dedup(spark, str(inbox), folder))
    write_to_inbox(
        inbox,
        STAGED_LINES,
        [make_staged_line(4, 7, quantity="9"), make_staged_line(5, 7, item_pos=1)],
    )
    await_queries(staged.start_line_dedup(spark, str(inbox), folder))
    assert collect_sorted(
        staged.deduplicated_lines_table(spark, folder).read(), "row_id"
    ) == [(1,), (5,)]
    assert collect_sorted(
        staged.quarantined_lines_table(spark, folder).read(), "row_id"
    ) == [(3,)]


def test_customer_join_buffers_unmatched_lines_across_restarts(
    spark, inbox, folder, tmp_path
):
    def ingest_and_get_released_lines(
        lines: list[dict], customers: list[dict]
    ) -> list[tuple]:
        write_to_inbox(inbox / "lines", STAGED_LINES, lines)
        write_to_inbox(inbox / "customers", STAGED_CUSTOMERS, customers)
        await_queries(
            staged.start_line_customer_join(
                spark, str(inbox / "lines"), str(inbox / "customers"), folder
            )
        )
        return collect_sorted(
            staged.released_lines_table(spark, folder).read(),
            "row_id",
            "customer_row_id",
        )

    with stopped_before_writing("waiting_lines"):
        ingest_and_get_released_lines(
            [make_staged_line(1, 1), make_staged_line(2, 2, cpf=None)],
            [make_staged_customer(1, week=WEEK_2)],
        )
    assert ingest_and_get_released_lines([], []) == []
    with stopped_before_writing("released_lines"):
        ingest_and_get_released_lines(
            [],
            [
                make_staged_customer(2),
                make_staged_customer(3),
                make_staged_customer(4, None),
            ],
        )
    assert ingest_and_get_released_lines([], [make_staged_customer(5)]) == [(1, 2)]
    delete_last_checkpoint_commits(tmp_path)
    assert ingest_and_get_released_lines(
        [make_staged_line(3, 3), make_staged_line(4, 4, week=WEEK_2)], []
    ) == [(1, 2), (3, 2), (4, 1)]
    assert len(list(Path(folder, "waiting_lines").iterdir())) == 1


def test_daily_revenue_counts_order_once_when_its_lines_span_batches(
    spark, inbox, folder, tmp_path
):
    write_to_inbox(
        inbox,
        ORDER_LINES,
        [
            make_stored_line(1, 7, total="10"),
            make_stored_line(2, 8, day=WEEK_2, total="5"),
        ],
    )
    with stopped_before_writing("daily_revenue"):
        await_queries(totals.start_daily_revenue(spark, str(inbox), folder))
    write_to_inbox(
        inbox,
        ORDER_LINES,
        [
            make_stored_line(3, 7, 1, total="99"),
            make_stored_line(4, 9, total="20"),
            make_stored_line(5, None),
        ],
    )
    await_queries(totals.start_daily_revenue(spark, str(inbox), folder))
    delete_last_checkpoint_commits(tmp_path)
    await_queries(totals.start_daily_revenue(spark, str(inbox), folder))
    assert collect_sorted(totals.daily_revenue_table(spark, folder).read()) == [
        (WEEK_1, None, 2, Decimal(30), Decimal(20)),
        (WEEK_2, None, 1, Decimal(5), Decimal(5)),
    ]


def test_weekly_demand_accumulates_across_batches_and_is_idempotent_on_replay(
    spark, inbox, folder, tmp_path
):
    contents_df = make_df(spark, KITS_CONTENT, [("KIT1", "A", 2), ("KIT1", "B", 1)])
    write_to_inbox(
        inbox,
        ORDER_LINES,
        [make_stored_line(2, 7, quantity=3), make_stored_line(3, 8, kit_sku="EMPTY")],
    )
    write_to_inbox(inbox, ORDER_LINES, [make_stored_line(1, None)])
    await_queries(
        totals.start_weekly_demand(contents_df, str(inbox), folder, ONE_FILE_PER_BATCH)
    )
    delete_last_checkpoint_commits(tmp_path)
    await_queries(totals.start_weekly_demand(contents_df, str(inbox), folder))
    demand_df = totals.weekly_demand_table(spark, folder).read()
    assert collect_sorted(demand_df) == [
        (WEEK_1, "A", 8, 2),
        (WEEK_1, "B", 4, 2),
        (WEEK_1, None, 1, 1),
    ]


def test_uncommitted_writes_and_compaction_do_not_change_totals(
    spark, warehouse, folder
):
    def run_weekly_demand() -> list[tuple]:
        contents_df = make_df(spark, KITS_CONTENT, [("KIT1", "A", 2)])
        await_queries(
            totals.start_weekly_demand(contents_df, warehouse.orders.folder, folder)
        )
        return collect_sorted(
            totals.weekly_demand_table(spark, folder).read(), "units", "lines"
        )

    lines_df = make_df(spark, ORDER_LINES, [make_stored_line(1, 7)])
    warehouse.orders.append(lines_df)
    (success_marker,) = Path(warehouse.orders.folder.removeprefix("file:")).glob(
        "*/_SUCCESS"
    )
    success_marker.unlink()
    assert run_weekly_demand() == []
    warehouse.orders.append(lines_df)
    assert run_weekly_demand() == [(2, 1)]
    warehouse.orders.compact()
    assert run_weekly_demand() == [(2, 1)]


def test_batch_without_changes_writes_nothing(warehouse, inbox, tmp_path):
    writes = []
    for page_id in (1, 2):
        write_to_inbox(
            inbox, ORDER_PAGES, [page(page_id, [order(1), order(2, alias="waiting")])]
        )
        await_queries(orders.start_order_load(warehouse, str(inbox)))
        writes.append(sorted(tmp_path.glob("warehouse/*/write=*")))
    assert writes[0] == writes[1] != []
