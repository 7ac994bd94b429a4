"""Physical plan checks that catch performance regressions that would go unnoticed on small data."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from kitledger.operators.pages import created_between, extract_lines_and_pages, is_paid
from kitledger.plans.loading import validate_lines
from kitledger.reports.sales import payment_installment_mix
from kitledger.sources.datasets import read_pages
from kitledger.sources.warehouse import Warehouse
from tests.builders import make_df
from tests.sql_comparison import ENTRY_POINTS


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "500",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_page_json_is_parsed_once_regardless_of_downstream_filters(
    spark, sample_dir, plan_of
):
    predicate = is_paid() & created_between(date(2024, 1, 1), date(2024, 1, 31))
    plan = plan_of(
        validate_lines(
            extract_lines_and_pages(read_pages(spark, sample_dir), predicate)
        ).filter("size(violations) = 0")
    )
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_report_prunes_unused_columns(spark, sample_dir, plan_of):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(payment_installment_mix(spark, sample_dir))
    )
    assert "total_value" in schema
    assert "utm_campaign" not in schema


def test_small_batch_lookup_pushes_down_key_range_without_shuffling_fact_table(
    spark, sample_dir, as_if_large, plan_of
):
    incoming = make_df(spark, "order_id bigint", [(5,), (9,)])
    plan = plan_of(Warehouse.adopt(spark, sample_dir).orders.matching(incoming))
    assert "GreaterThanOrEqual(order_id,5), LessThanOrEqual(order_id,9)" in plan
    assert "hashpartitioning" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        plan_of(ENTRY_POINTS["top_kits_per_state"](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name", ["daily_revenue", "kit_abc_classes", "customer_rfm", "approx_active_buyers"]
)
def test_rankings_and_running_aggregates_avoid_single_partition_sorts_and_cross_joins(
    spark, sample_dir, plan_of, monkeypatch, name
):
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: plans.append(plan_of(df)) or checkpoint(df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(plan_of(writer._df))
        or write_parquet(writer, path),
    )
    plans.append(plan_of(ENTRY_POINTS[name](spark, sample_dir)))
    assert len(plans) > 1
    assert not re.search(
        r"Sort .*\n.*Exchange SinglePartition|CartesianProduct|NestedLoopJoin",
        "".join(plans),
    )


def test_late_arriving_key_gets_its_own_range_filter(
    spark, sample_dir, as_if_large, plan_of
):
    incoming = make_df(
        spark, "order_id bigint", [(5,), (900_000,), (900_001,), (900_002,)]
    )
    plan = plan_of(Warehouse.adopt(spark, sample_dir).orders.matching(incoming))
    assert "And(GreaterThanOrEqual(order_id,5),LessThanOrEqual(order_id,5))" in plan
