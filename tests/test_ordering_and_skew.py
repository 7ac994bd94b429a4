"""Tests that the skew-resistant operators match naive reference implementations."""

import math
import random
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from kitledger.operators import keys
from kitledger.operators.ordered import (
    earliest,
    last_non_null,
    row_count,
    with_lookbacks,
    with_running_total,
    with_row_numbers,
)
from kitledger.operators.quantiles import exact_quantiles, value_counts
from kitledger.operators.skew import salted_join
from tests.builders import make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def events() -> list[tuple]:
    """Return (key, place, value) rows in random order. One hot key has about half the rows; most values are null."""
    rng = random.Random(7)
    return [
        (
            rng.choice(["hot"] * 4 + ["a", "b", "z", None]),
            position,
            rng.choice([None] * 30 + [1, 2, 3]),
        )
        for position in rng.sample(range(-(10**6), 10**6), 800)
    ]


@pytest.fixture
def event_rows(spark, events):
    return make_df(spark, "key string, place bigint, value int", events)


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "key string, place int, value string",
        [("a", 2, "x"), ("a", 1, None), (None, 5, "y")],
    )
    assert collect_sorted(keys.first_per_key(df, ["key"], ["place"])) == [
        ("a", 1, None),
        (None, 5, "y"),
    ]


def test_row_numbers_are_consecutive_across_partitions(event_rows, events):
    numbered = with_row_numbers(event_rows, ["place"], "id", after=40)
    assert numbered.rdd.getNumPartitions() > 1
    assert collect_sorted(numbered, "id", "place") == list(
        enumerate(sorted(event[1] for event in events), start=41)
    )


def test_running_totals_accumulate_across_partitions(event_rows, events):
    amounts = sorted((event[1] for event in events), reverse=True)
    totals = with_running_total(
        event_rows.select(F.col("place").alias("amount")), [F.desc("amount")], "amount"
    )
    expected = [
        (rank, running_total, sum(amounts))
        for rank, running_total in enumerate(accumulate(amounts), start=1)
    ]
    assert collect_sorted(totals, "place", "running_total", "grand_total") == expected


def test_lookbacks_aggregate_preceding_rows_per_key_across_partitions(
    event_rows, events
):
    expected, values_by_key = [], defaultdict(list)
    for key, position, value in sorted(events, key=lambda event: event[1]):
        non_null_values = [
            previous for previous in values_by_key[key] if previous is not None
        ] or [None]
        expected.append(
            (position, non_null_values[0], non_null_values[-1], len(values_by_key[key]))
        )
        values_by_key[key].append(value)
    value = F.col("value")
    result = with_lookbacks(
        event_rows,
        "key",
        ["place"],
        first=earliest(value),
        last=last_non_null(value),
        n=row_count(),
    )
    assert collect_sorted(result, "place", "first", "last", "n") == expected


@pytest.mark.parametrize("parts", [2, 5])
def test_exact_quantiles_match_nearest_rank_method(spark, parts):
    rng = random.Random(parts)
    sizes = {"one": 1, "two": 2, "even": 10, "large": 501, None: 7}
    groups = {
        name: sorted(Decimal(rng.randrange(-99, 99)) * 37 / 2 for _ in range(n))
        for name, n in sizes.items()
    }
    df = make_df(
        spark,
        "name string, value decimal(10,2)",
        [(n, v) for n, values in groups.items() for v in values],
    )
    quantiles = exact_quantiles(
        value_counts(df, ["name"], "value"), ["name"], "value", parts
    )
    assert {(name, cut): value for name, cut, value in quantiles.collect()} == {
        (name, cut): values[math.ceil(len(values) * cut / parts) - 1]
        for name, values in groups.items()
        for cut in range(1, parts)
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, event_rows, how):
    dimension = make_df(
        spark,
        "key string, label string",
        [("hot", "1"), ("hot", "2"), ("a", "3"), (None, "4")],
    )
    salted = salted_join(event_rows, dimension, "key", how, spread_by=["place"])
    assert collect_sorted(salted) == collect_sorted(
        event_rows.join(dimension, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(spark):
    facts = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    joined = salted_join(
        facts, spark.range(30_000).toDF("key"), "key", "left", spread_by=["id"]
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 4


def test_salted_join_rejects_mismatched_join_key_types(event_rows):
    with pytest.raises(TypeError, match="same types"):
        salted_join(
            event_rows,
            event_rows.select(F.col("value").alias("place")),
            "place",
            "inner",
            spread_by=["key"],
        )


@pytest.mark.parametrize(("limit", "expected"), [(10, [3, 7]), (1, [3, 4, 5, 6, 7])])
def test_key_prefilter_broadcasts_only_below_threshold(
    spark, monkeypatch, limit, expected
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", limit)
    prefilter = keys.build_key_prefilter(
        make_df(spark, "id bigint", [(3,), (7,)]), ["id"]
    )
    assert collect_sorted(prefilter(spark.range(10))) == [
        (value,) for value in expected
    ]
