"""Tests that sketch-based estimates stay within their documented error bounds."""

import math
from datetime import date, timedelta

from kitledger.reports import sketches
from kitledger.schemas import ORDER_LINES
from kitledger.sql_fragments import STORED_LINES_CTE
from tests.builders import make_df, collect_sorted, make_stored_line
from tests.sql_comparison import query


def test_active_buyer_estimates_are_within_five_percent(spark, sample_dir, tmp_path):
    sql = f"WITH {STORED_LINES_CTE} SELECT order_date::DATE AS day, customer_id FROM stored_lines"
    lines = query(sample_dir, sql).to_pandas()
    buyers_by_day = lines.groupby("day").customer_id.agg(list).to_dict()
    estimates = collect_sorted(
        sketches.approx_active_buyers(spark, sample_dir, str(tmp_path / "sketches"))
    )
    assert [row[:2] for row in estimates] == [
        (day, len(buyers)) for day, buyers in buyers_by_day.items()
    ]

    buyers_to_date = set()
    for day, _, *approx_counts in estimates:
        buyers_to_date.update(buyers_by_day[day])
        buyers_30d = {
            buyer
            for offset in range(30)
            for buyer in buyers_by_day.get(day - timedelta(offset), ())
        }
        for estimate, exact in zip(
            approx_counts,
            (len(set(buyers_by_day[day])), len(buyers_30d), len(buyers_to_date)),
            strict=True,
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)

    start_date = date(2022, 11, 5)
    end_date = date(2023, 6, 7)
    exact = lines[lines.day.between(start_date, end_date)].customer_id.nunique()
    sketches_df = spark.read.parquet(str(tmp_path / "sketches"))
    assert math.isclose(
        sketches.estimate_buyers_between(sketches_df, start_date, end_date),
        exact,
        rel_tol=0.05,
    )


def test_rolling_window_crosses_year_boundary_and_excludes_older_days(spark):
    days = [
        date(2020, 5, 5),
        date(2023, 12, 2),
        date(2023, 12, 3),
        date(2024, 1, 1),
        date(2024, 1, 2),
    ]
    lines = make_df(
        spark,
        ORDER_LINES,
        [
            make_stored_line(n, None, day=day, customer_id=n)
            for n, day in enumerate(days)
        ],
    )
    estimates = sketches.estimate_active_buyers(
        sketches.build_daily_buyer_sketches(lines)
    )
    assert collect_sorted(estimates, "buyers_to_date", "buyers_30d") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
        (5, 2),
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, sample_dir):
    sql = f"""WITH {STORED_LINES_CTE} SELECT date_trunc('month', order_date)::DATE AS month, payment_method,
        list(total_value ORDER BY total_value) AS totals FROM stored_orders GROUP BY ALL"""
    groups = {
        (row["month"], row["payment_method"]): row["totals"]
        for row in query(sample_dir, sql).to_pylist()
    }
    estimates = sketches.approx_order_value_quantiles(spark, sample_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        totals = groups[row.order_month, row.payment_method]
        assert row.orders == len(totals)
        for name, q in sketches.QUANTILES.items():
            min_rank = math.floor((q - 0.005) * len(totals))
            max_rank = math.ceil((q + 0.005) * len(totals))
            assert row[name] in totals[max(min_rank - 1, 0) : max_rank]


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    lines = spark.range(200_000).selectExpr(
        "TIMESTAMP '2024-06-01 00:00:00' AS order_date",
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 300 IN (1, 2, 4) THEN 'ONE PERCENT'"
        " WHEN id % 300 = 5 THEN 'TOO RARE' ELSE CAST(id AS STRING) END AS kit_sku",
        "IF(id >= 180000, -7, id) AS customer_id",
    )
    heavy_hitters = {
        (row.column_name, row.key_value): row
        for row in sketches.find_heavy_hitters(lines).collect()
    }
    exact_counts = {("kit_sku", "ONE PERCENT"): 2_001, ("customer_id", "-7"): 20_000}
    assert heavy_hitters.keys() == exact_counts.keys()
    for key, row in heavy_hitters.items():
        assert row.year_lines == 200_000
        assert abs(row.estimated_lines - exact_counts[key]) <= 0.005 * row.year_lines
