"""Tests that compare the models with simple baselines on holdout orders and check for data leakage."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kitledger.defaults import FORECAST_START, MODEL_CUTOFF
from kitledger.functions.dates import utc_day
from kitledger.models import recommendations
from kitledger.models.forecast import forecast_demand, product_demand_forecast
from kitledger.models.prices import kit_price_estimates, estimate_unit_prices
from kitledger.models.recommendations import kit_recommendations, recommend
from kitledger.models.repeat_purchases import repeat_purchase_scores, repeat_scores
from kitledger.models.segments import RFM_COLUMNS, customer_segments, assign_segments
from kitledger.reports.products_sql import DEMAND_CTE
from kitledger.schemas import ORDER_LINES
from kitledger.sources.datasets import read_order_lines, read_table
from kitledger.sql_fragments import STORED_LINES_CTE
from tests.builders import make_df, collect_sorted, make_stored_line
from tests.sql_comparison import query

CUTOFF = pd.Timestamp(MODEL_CUTOFF)


def stored(data_dir: str, view: str) -> pd.DataFrame:
    return query(
        data_dir, f"WITH {STORED_LINES_CTE} FROM {view} ORDER BY id"
    ).to_pandas()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_price_estimates_halve_holdout_error_of_flat_price_baseline(spark, sample_dir):
    prices = kit_price_estimates(spark, sample_dir).toPandas().set_index("kit_sku")
    lines = stored(sample_dir, "distinct_lines")
    lines["price"] = lines.kit_sku.map(prices.unit_price) * lines.quantity
    orders = lines.groupby("order_id").agg(
        day=("order_date", "first"),
        goods=("total_product", "first"),
        units=("quantity", "sum"),
        predicted=("price", "sum"),
        lines=("id", "count"),
        named=("kit_sku", "count"),
        priced=("price", "count"),
    )
    orders = orders.astype({"goods": float}).query("goods > 0 and named == lines")
    train = orders[orders.day < CUTOFF]
    holdout = orders[orders.day >= CUTOFF].query("priced == lines")
    train_order_counts = (
        lines[lines.order_id.isin(train.index)].groupby("kit_sku").order_id.nunique()
    )
    assert prices.train_orders.to_dict() == train_order_counts.to_dict()

    baseline = holdout.units * train.goods.sum() / train.units.sum()
    assert (holdout.predicted / holdout.goods - 1).abs().median() <= (
        baseline / holdout.goods - 1
    ).abs().median() / 2


def test_kit_never_sold_alone_is_priced_from_order_residuals(spark):
    orders = {
        1: ("20", ["A", "A"]),
        2: ("10", ["A"]),
        3: ("1000", ["A"]),
        4: ("45", ["A", "B"]),
        5: ("5", ["A", "FREE"]),
        6: ("7", ["A", None]),
        7: ("0", ["ZERO"]),
    }
    lines = [
        make_stored_line(
            10 * order_id + position, order_id, position, total=total, kit_sku=kit
        )
        for order_id, (total, kits) in orders.items()
        for position, kit in enumerate(kits)
    ]
    assert collect_sorted(estimate_unit_prices(make_df(spark, ORDER_LINES, lines))) == [
        ("A", 5, 10.0),
        ("B", 1, 35.0),
        ("FREE", 1, 0.0),
    ]


def test_repeat_score_auc_is_near_or_above_recency_baseline(spark, sample_dir):
    scores = (
        repeat_purchase_scores(spark, sample_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    orders = stored(sample_dir, "stored_orders")
    train_dates = orders[orders.order_date < CUTOFF].groupby("customer_id").order_date
    repeat_buyers = orders[
        orders.order_date.between(CUTOFF, CUTOFF + pd.Timedelta(days=180), "left")
    ].customer_id
    assert scores.orders_before.to_dict() == train_dates.count().to_dict()
    assert list(scores.bought_again) == list(scores.index.isin(repeat_buyers))
    assert scores.score.between(0, 1).all()
    recency_auc = roc_auc(train_dates.max(), scores.bought_again)
    assert roc_auc(scores.score, scores.bought_again) >= recency_auc - 0.03


def test_segments_are_compact_and_converged(spark, sample_dir):
    customers = customer_segments(spark, sample_dir).toPandas()
    features = np.log1p(customers[list(RFM_COLUMNS)].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.spend.sort_values().index) == [0, 1, 2, 3, 4]
    assert (
        distances[customers.index, customers.segment].sum()
        <= 0.35 * (features**2).to_numpy().sum()
    )
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95


def test_models_handle_zero_variance_features(spark):
    lines = make_df(
        spark,
        ORDER_LINES,
        [make_stored_line(n, n, total="0", customer_id=n) for n in range(3)],
    )
    assert (
        collect_sorted(assign_segments(lines), "spend", "segment")
        == [(Decimal(0), 0)] * 3
    )
    assert (
        collect_sorted(repeat_scores(lines), "bought_again", "score")
        == [(False, 0.2)] * 3
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, sample_dir):
    lines = stored(sample_dir, "stored_lines").dropna(subset="kit_sku")
    train = lines[lines.order_date < CUTOFF]
    train_kits = train.groupby("customer_id").kit_sku.agg(set)
    holdout_kits = (
        lines[lines.order_date >= CUTOFF].groupby("customer_id").kit_sku.agg(set)
    )
    popular_kits = list(
        train.groupby("kit_sku")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    recommended = (
        kit_recommendations(spark, sample_dir)
        .toPandas()
        .sort_values("place")
        .groupby("customer_id")
        .agg(list)
    )
    assert list(recommended.index) == list(train_kits.index)
    hits = baseline_hits = 0
    for customer, ranks, kits, scores in recommended.itertuples():
        candidates = [kit for kit in popular_kits if kit not in train_kits[customer]]
        assert ranks == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(kits) & set(candidates)) == len(kits)
        assert scores == sorted(scores, reverse=True)
        hits += not holdout_kits.get(customer, set()).isdisjoint(kits)
        baseline_hits += not holdout_kits.get(customer, set()).isdisjoint(
            candidates[:10]
        )
    assert hits > baseline_hits


def test_heavy_buyer_is_recommended_exactly_the_unpurchased_kits(spark, as_if_large):
    customer_ids = [1] * 597 + [2] * 3
    lines = [
        make_stored_line(n, None, customer_id=customer, kit_sku=f"K{n}")
        for n, customer in enumerate(customer_ids)
    ]
    recommended = recommend(
        make_df(
            spark,
            ORDER_LINES,
            [*lines, make_stored_line(600, None, customer_id=3, kit_sku=None)],
        )
    )
    assert collect_sorted(recommended.where("customer_id = 1"), "kit_sku") == [
        ("K597",),
        ("K598",),
        ("K599",),
    ]
    assert collect_sorted(recommended.groupBy("customer_id").count()) == [
        (1, 3),
        (2, 10),
    ]


def test_recommendations_match_brute_force_markov_chain_for_any_history_length(
    spark, as_if_large
):
    rng = random.Random(1)
    skus = [f"K{number}" for number in range(2_100)]
    histories = [rng.sample(skus, length) for length in (256, 257, 2_000)]
    histories += [
        [rng.choice(skus[1:150]), "K0", rng.choice(skus[150:300])] for _ in range(200)
    ]
    purchases = [
        (customer, sku) for customer, history in enumerate(histories) for sku in history
    ]
    buyer_counts = Counter(sku for _, sku in purchases)
    transitions = Counter(
        pair
        for history in histories
        for a, b in pairwise(history)
        for pair in ((a, b), (b, a))
    )
    out_counts = Counter(source for source, _ in transitions.elements())

    expected = []
    for customer, history in enumerate(map(set, histories)):
        scores = dict.fromkeys(buyer_counts.keys() - history, 0.0)
        for (source, target), count in transitions.items():
            if source in history and target in scores:
                scores[target] = max(
                    scores[target],
                    (count + 30 * buyer_counts[target] / len(purchases))
                    / (out_counts[source] + 30),
                )
        top_kits = sorted(
            (-score, -buyer_counts[sku], sku) for sku, score in scores.items()
        )[:10]
        expected += [
            (customer, rank, sku, -score)
            for rank, (score, _, sku) in enumerate(top_kits, start=1)
        ]
    lines = [
        make_stored_line(n, None, customer_id=customer, kit_sku=sku)
        for n, (customer, sku) in enumerate(purchases)
    ]
    assert collect_sorted(recommend(make_df(spark, ORDER_LINES, lines))) == expected


def generate_purchases(spark, history_lengths: list[int], kits: int):
    rng = random.Random(2)
    purchases = [
        (buyer, kit)
        for buyer, length in enumerate(history_lengths)
        for kit in rng.sample(range(kits), length)
    ]
    lines = [
        make_stored_line(n, None, customer_id=buyer, kit_sku=f"K{kit}")
        for n, (buyer, kit) in enumerate(purchases)
    ]
    return make_df(spark, ORDER_LINES, lines)


def test_recommend_shuffle_size_scales_with_purchases_not_candidates(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    shuffle_sizes = []

    def record_shuffle_sizes(plan):
        if plan.nodeName() == "Exchange":
            shuffle_sizes.append(plan.metrics().apply("shuffleRecordsWritten").value())
        for child_index in range(plan.children().size()):
            record_shuffle_sizes(plan.children().apply(child_index))

    def with_shuffle_metrics(persist_fn):
        def measure_and_persist(df):
            df.collect()
            record_shuffle_sizes(df._jdf.queryExecution().executedPlan())
            return persist_fn(df)

        return measure_and_persist

    for name in ("checkpoint", "materialize"):
        monkeypatch.setattr(
            recommendations, name, with_shuffle_metrics(getattr(recommendations, name))
        )
    lines = generate_purchases(spark, [10] * 200, kits=150)
    assert recommend(lines).count() == 10 * 200
    assert 0 < max(shuffle_sizes) <= 2 * lines.count()


def test_short_and_long_history_paths_produce_same_ranking(spark, monkeypatch):
    lines = generate_purchases(spark, [1, 1, 2, 3, 10, 11, 12, 55] * 15, kits=70)
    isolated_purchase = make_df(
        spark,
        ORDER_LINES,
        [make_stored_line(-1, None, customer_id=-1, kit_sku="ALONE")],
    )
    short_path_result = collect_sorted(recommend(lines.union(isolated_purchase)))
    monkeypatch.setattr(recommendations, "SHORT_HISTORY", 0)
    assert len(short_path_result) == 10 * 121
    assert (
        collect_sorted(recommend(lines.union(isolated_purchase))) == short_path_result
    )


def test_forecast_beats_last_week_and_zero_baselines(spark, sample_dir):
    demand = query(
        sample_dir, f"WITH {DEMAND_CTE} FROM demand WHERE product_sku IS NOT NULL"
    ).to_pandas()
    demand["week"] = (demand.order_date - pd.Timestamp(FORECAST_START)).dt.days // 7
    weekly = demand.pivot_table("units", "product_sku", "week", "sum", fill_value=0)
    weekly = weekly.loc[sorted(set(demand[demand.week < 0].product_sku))]

    forecast = (
        product_demand_forecast(spark, sample_dir)
        .toPandas()
        .pivot(index="product_sku", columns="week_start")
    )
    assert list(forecast.index) == list(weekly.index)
    assert np.array_equal(forecast.actual_units, weekly[list(range(8))])
    actual = forecast.actual_units.sum(axis=1)
    error = (forecast.forecast_units.sum(axis=1) - actual).abs().sum()
    assert error < min(actual.sum(), (8 * weekly[-1] - actual).abs().sum())


@pytest.mark.parametrize(
    "model", ["prices", "repeat_scores", "recommendations", "forecast"]
)
def test_post_cutoff_lines_do_not_leak_into_training(spark, sample_dir, model):
    cutoff = date(2024, 1, 1)
    lines = read_order_lines(spark, sample_dir)
    kit_contents = read_table(spark, sample_dir, "wh_kits_content")
    fit_predict = {
        "prices": lambda df: estimate_unit_prices(df, cutoff).select(
            "kit_sku", "unit_price"
        ),
        "repeat_scores": lambda df: repeat_scores(df, cutoff).select(
            "customer_id", "score"
        ),
        "recommendations": lambda df: recommend(df, cutoff).select(
            F.concat("customer_id", "kit_sku"), "place"
        ),
        "forecast": lambda df: forecast_demand(df, kit_contents, cutoff).select(
            "product_sku", "forecast_units"
        ),
    }[model]
    with_holdout = fit_predict(lines)
    without_holdout = fit_predict(lines.where(utc_day("order_date") < cutoff))
    assert dict(with_holdout.collect()) == pytest.approx(
        dict(without_holdout.collect())
    )
