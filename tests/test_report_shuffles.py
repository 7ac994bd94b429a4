"""Test that order line reports minimize shuffles and handle skew and edge cases. All data is synthetic."""

import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitledger.operators.products import (
    SALT_COLUMN,
    repartition_by_product,
    compute_product_salt_counts,
)
from kitledger.reports.products import (
    monthly_product_demand,
    product_repurchase_intervals,
)
from kitledger.reports.sales import order_headers
from tests.builders import (
    LARGE_DATA_CONF,
    make_data_dir,
    make_df,
    collect_sorted,
    make_stored_line,
)
from tests.sql_comparison import assert_matches_sql

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
JAN_30 = date(2024, 1, 30)
FEB_2 = date(2024, 2, 2)
HOT_KEY_ROWS = 6_000


def collect_shuffle_stats(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute `df` and return the partitioning columns and row count of each shuffle."""
    df.collect()
    stats = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            keys = set(re.findall(r"(\w+)#", node.outputPartitioning().toString()))
            stats.append((keys, node.metrics().apply("shuffleRecordsWritten").value()))
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return stats


@pytest.fixture
def fixed_plans(configure) -> None:
    configure(
        {
            **LARGE_DATA_CONF,
            "spark.sql.adaptive.enabled": "false",
            "spark.kitledger.hotKeyRows": "500",
        }
    )


@pytest.fixture(
    params=["1", "3", "1000"], ids=["all_keys_hot", "some_keys_hot", "no_key_hot"]
)
def any_skew(request, configure) -> None:
    configure({**LARGE_DATA_CONF, "spark.kitledger.hotKeyRows": request.param})


def shop(path, hot_key_rows: int = 0) -> str:
    """Build a dataset of three-line orders for two-product kits and return its directory.

    `hot_key_rows` adds that many lines with the same order, customer and kit to simulate skew.
    """
    lines = [
        make_stored_line(
            n,
            n // 3,
            n % 3,
            (JAN_30, FEB_2)[n // 600],
            customer_id=n // 3 % 200,
            kit_sku=f"K{n % 40}",
        )
        for n in range(1_200)
    ]
    lines += [
        make_stored_line(-1 - n, -1, n, JAN_30, customer_id=-1, kit_sku="K0")
        for n in range(hot_key_rows)
    ]
    contents = [
        (f"K{kit}", f"P{kit + offset}", 1 + offset)
        for kit in range(40)
        for offset in (0, 1)
    ]
    return make_data_dir(
        path,
        wh_order_lines=lines,
        wh_kits_content=contents,
        wh_products=[("P0", "Apple")],
    )


def test_headers_shuffle_lines_once(spark, tmp_path, fixed_plans):
    assert collect_shuffle_stats(order_headers(spark, shop(tmp_path))) == [
        ({"order_id"}, 1_200)
    ]


def test_headers_do_not_shuffle_hot_order_lines_to_one_partition(
    spark, tmp_path, fixed_plans
):
    data_dir = shop(tmp_path, HOT_KEY_ROWS)
    assert (
        max(
            count
            for keys, count in collect_shuffle_stats(order_headers(spark, data_dir))
            if keys == {"order_id"}
        )
        == 1_200
    )
    assert_matches_sql("order_headers", spark, data_dir)


def test_headers_handle_nulls_duplicates_and_empty_input(spark, tmp_path, any_skew):
    lines = [
        *[make_stored_line(1, 10, quantity=2)] * 2,
        make_stored_line(2, 10, 1, kit_sku=None, payment_method="Pix"),
        make_stored_line(3, 10, 1, kit_sku="LATE", quantity=9),
        make_stored_line(4, 11, kit_sku="", payment_method=""),
        make_stored_line(
            5, 11, None, kit_sku=" ", quantity=None, coupom_value=Decimal(0)
        ),
        make_stored_line(6, None),
        make_stored_line(None, 12),
        make_stored_line(None, 12, 1, total="5"),
    ]
    headers_df = order_headers(
        spark, make_data_dir(tmp_path / "odd", wh_order_lines=lines)
    )
    assert collect_sorted(
        headers_df,
        "order_id",
        "payment_method",
        "total_value",
        "lines",
        "units",
        "kits",
        "conflicting",
    ) == [
        (10, None, 110, 2, 3, 1, False),
        (11, "", 110, 2, 1, 2, True),
        (12, None, None, 2, None, 0, True),
    ]
    assert order_headers(spark, make_data_dir(tmp_path / "empty")).collect() == []


@pytest.mark.parametrize("crowd", [0, HOT_KEY_ROWS])
def test_demand_shuffles_only_non_hot_lines_by_order_id(
    spark, tmp_path, fixed_plans, crowd
):
    data_dir = shop(tmp_path, crowd)
    assert ({"order_id"}, 1_200) in collect_shuffle_stats(
        monthly_product_demand(spark, data_dir)
    )
    assert_matches_sql("monthly_product_demand", spark, data_dir)


@pytest.mark.parametrize(("crowd", "summed"), [(0, 0), (HOT_KEY_ROWS, 2)])
def test_demand_shuffles_by_product_once_and_preaggregates_hot_orders(
    spark, tmp_path, fixed_plans, crowd, summed
):
    shuffles = collect_shuffle_stats(
        monthly_product_demand(spark, shop(tmp_path, crowd))
    )
    assert (
        max(count for keys, count in shuffles if keys == {"product_sku", SALT_COLUMN})
        == 2_400 + summed
    )
    assert sum(count for keys, count in shuffles if "order_month" in keys) <= 8 * summed


def test_repartition_by_product_salts_only_hot_and_null_keys(spark, fixed_plans):
    kit_sku_expr = "CASE id % 3 WHEN 0 THEN 'K' || id % 999 WHEN 1 THEN 'S' || id % 9999 END AS kit_sku"
    lines_df = spark.range(30_000).selectExpr("id", kit_sku_expr)
    content_rows = [(f"K{n}", "HOT") for n in range(999)] + [
        (f"S{n}", f"P{n}") for n in range(9_999)
    ]
    contents_df = make_df(spark, "kit_sku string, product_sku string", content_rows)
    repartitioned_df = repartition_by_product(
        lines_df.join(contents_df, "kit_sku", "left"),
        compute_product_salt_counts(lines_df, contents_df),
        spread_by="id",
    )
    sku_partitions = repartitioned_df.select(
        "product_sku", F.spark_partition_id()
    ).collect()
    assert len(sku_partitions) == 30_000
    assert (
        max(Counter(partition_id for _, partition_id in sku_partitions).values())
        < 30_000 / 4
    )
    assert {
        sku
        for sku, num_partitions in Counter(
            sku for sku, _ in set(sku_partitions)
        ).items()
        if num_partitions > 1
    } == {"HOT", None}


def test_demand_handles_nulls_duplicates_and_empty_input(spark, tmp_path, any_skew):
    lines = [
        *[make_stored_line(1, 10, day=JAN_30, kit_sku="DUO", quantity=2)] * 2,
        make_stored_line(2, 10, day=FEB_2, kit_sku="SOLO", quantity=50),
        make_stored_line(3, 10, 1, JAN_30, kit_sku="SOLO"),
        make_stored_line(4, 10, 2, FEB_2, kit_sku="SOLO"),
        make_stored_line(5, 11, None, JAN_30, kit_sku="SOLO", quantity=0),
        make_stored_line(6, 11, 1, JAN_30, kit_sku=None),
        make_stored_line(7, 11, 2, JAN_30, kit_sku=""),
        make_stored_line(8, 12, kit_sku="SOLO", order_date=None, quantity=None),
        make_stored_line(9, None, kit_sku="SOLO"),
    ]
    catalog = dict(
        wh_kits_content=[
            ("DUO", "A", 1),
            *[("DUO", "B", 3)] * 2,
            ("SOLO", "A", 1),
            (None, "C", 1),
        ],
        wh_products=[("B", "Berry"), ("B", "Berry"), (None, "Nothing")],
    )
    assert collect_sorted(
        monthly_product_demand(
            spark, make_data_dir(tmp_path / "odd", wh_order_lines=lines, **catalog)
        )
    ) == [
        *[
            (JANUARY, "A", None, 3, 2),
            *[(JANUARY, "B", "Berry", 12, 1)] * 2,
            (JANUARY, None, None, 2, 1),
        ],
        *[(FEBRUARY, "A", None, 1, 1), (None, "A", None, None, 1)],
    ]
    assert (
        monthly_product_demand(
            spark, make_data_dir(tmp_path / "empty", **catalog)
        ).collect()
        == []
    )


@pytest.mark.parametrize(("crowd", "distinct"), [(0, 0), (HOT_KEY_ROWS, 2)])
def test_intervals_shuffle_purchases_once_and_deduplicate_hot_customers_by_day(
    spark, tmp_path, fixed_plans, crowd, distinct
):
    data_dir = shop(tmp_path, crowd)
    shuffles = collect_shuffle_stats(product_repurchase_intervals(spark, data_dir))
    assert [
        count for keys, count in shuffles if keys == {"product_sku", SALT_COLUMN}
    ] == [2_400 + distinct]
    assert (
        sum(count for keys, count in shuffles if "customer_id" in keys) <= 8 * distinct
    )
    assert_matches_sql("product_repurchase_intervals", spark, data_dir)


def test_intervals_handle_nulls_duplicates_and_empty_input(spark, tmp_path, any_skew):
    lines = [
        *[make_stored_line(1, 10, day=JAN_30, kit_sku="DUO")] * 2,
        make_stored_line(2, 11, day=JAN_30, kit_sku="SOLO"),
        *[make_stored_line(3, None, day=FEB_2, kit_sku="SOLO")] * 2,
        make_stored_line(4, 12, day=JANUARY, kit_sku="SOLO", customer_id=None),
        make_stored_line(5, 13, day=JAN_30, kit_sku="SOLO", customer_id=None),
        *[make_stored_line(6, 14, kit_sku="DUO", customer_id=2, order_date=None)] * 2,
        make_stored_line(7, 15, kit_sku="SOLO", customer_id=2),
        make_stored_line(8, 16, kit_sku=None),
        make_stored_line(9, 17, kit_sku="BARE"),
        make_stored_line(10, 18, kit_sku=""),
    ]
    contents = [
        ("DUO", "A", 1),
        *[("DUO", "B", 3)] * 2,
        ("SOLO", "A", 1),
        (None, "C", 1),
        ("", None, 1),
    ]
    data_dir = make_data_dir(
        tmp_path / "odd", wh_order_lines=lines, wh_kits_content=contents
    )
    assert collect_sorted(product_repurchase_intervals(spark, data_dir)) == [
        ("A", 3, 3, 2, 16.0, 3),
        ("B", 2, 0, 0, None, None),
        (None, 1, 0, 0, None, None),
    ]
    assert (
        product_repurchase_intervals(spark, make_data_dir(tmp_path / "empty")).collect()
        == []
    )
