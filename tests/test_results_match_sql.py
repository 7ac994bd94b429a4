"""Test that every entry point with an exact result matches its DuckDB reference SQL.

Three datasets are used: the sample data, an edge-case dataset run with large-data settings in a different
time zone, and an empty dataset. Query planning dominates the run time, so comparisons run concurrently.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests import awkward_shop
from tests.builders import LARGE_DATA_CONF, make_data_dir
from tests.sql_comparison import ENTRY_POINTS, REFERENCE_SQL, assert_matches_sql

END_TO_END_JOBS = [
    name for name in REFERENCE_SQL if ".steps." not in ENTRY_POINTS[name].__module__
]
CASES = [("sample", name) for name in REFERENCE_SQL] + [
    (dataset, name) for dataset in ("awkward", "empty") for name in END_TO_END_JOBS
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return make_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, empty_dir, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Submit each selected comparison to a thread pool and yield the futures, keyed by case."""
    large_data_spark = spark.newSession()
    for key, value in {
        **LARGE_DATA_CONF,
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }.items():
        large_data_spark.conf.set(key, value)
    datasets = {
        "sample": (spark, sample_dir),
        "awkward": (
            large_data_spark,
            awkward_shop.build_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        ),
        "empty": (spark, empty_dir),
    }
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (dataset, name): pool.submit(assert_matches_sql, name, *datasets[dataset])
        for dataset, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_result_matches_reference_sql(comparisons, case):
    dataset, _ = case
    row_count = comparisons[case].result()
    assert row_count > 0 or dataset == "empty"


@pytest.mark.parametrize(
    "name", [name for name in ENTRY_POINTS if name not in REFERENCE_SQL]
)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert ENTRY_POINTS[name](spark, empty_dir).collect() == []
