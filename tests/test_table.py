from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kitledger import scratch
from kitledger.schemas import INT, KITS, ORDER_LINES, TEXT, columns
from kitledger.sources import table as table_module
from kitledger.sources.datasets import read_table
from kitledger.sources.table import Table
from kitledger.sources.warehouse import Warehouse
from tests.builders import make_data_dir, make_df, collect_sorted, make_stored_line

SCHEMA = columns(id=INT, tag=TEXT, value=TEXT)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), SCHEMA, ("id", "tag"))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


def test_upsert_replaces_rows_by_key_across_snapshots(
    table, rows, monkeypatch, as_if_large
):
    monkeypatch.setattr(table_module, "UPSERTS_PER_SNAPSHOT", 2)
    assert table.read().isEmpty()
    table.upsert(rows((1, None, "old"), (9, "x", "kept")))
    for value in "abcd":
        table.upsert(rows((1, None, value)))
        assert collect_sorted(table.read()) == [(1, None, value), (9, "x", "kept")]
    assert len(list(Path(table.folder).glob("*.snapshot.*"))) == 2
    assert collect_sorted(table.matching(rows((1, None, "any")))) == [(1, None, "d")]


def test_read_ignores_failed_and_uncommitted_writes(table, rows):
    table.append(rows((1, "a", "kept")))
    with pytest.raises(Exception, match="disk full"):
        table.replace(table.read().withColumn("value", F.raise_error("disk full")))
    table.replace(rows((2, "b", "half written")))
    (success_marker,) = Path(table.folder).glob("*.snapshot.*/_SUCCESS")
    success_marker.unlink()
    table.append(rows((3, "c", "later")))
    assert collect_sorted(table.read(), "value") == [("kept",), ("later",)]


def test_labeled_writes_are_idempotent_and_support_time_travel(table, rows):
    table.append(rows((1, "a", "x")), label="batch-1")
    table.append(rows((2, "a", "x")), label="batch-2")
    table.append(rows((2, "a", "x")), label="batch-2")
    assert collect_sorted(table.read(), "id") == [(1,), (2,)]
    assert collect_sorted(table.read(before="batch-2"), "id") == [(1,)]


def test_lines_are_partitioned_by_month_and_preserved_by_compaction(spark, warehouse):
    for line_id, day in enumerate(
        [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 2)]
    ):
        warehouse.orders.append(
            make_df(spark, ORDER_LINES, [make_stored_line(line_id, line_id, day=day)])
        )
    warehouse.orders.compact()
    february_df = warehouse.orders.read().filter(
        F.col("order_month") == date(2024, 2, 1)
    )
    assert collect_sorted(february_df, "id") == [(1,), (2,)]
    assert len(warehouse.orders.read().inputFiles()) == 2


def test_adopt_leaves_source_unchanged_and_warehouse_is_readable_as_data_dir(
    spark, tmp_path
):
    data_dir = make_data_dir(tmp_path / "data", wh_kits=[("OLD", "Old")])
    warehouse_dir = str(tmp_path / "warehouse")
    Warehouse.adopt(spark, data_dir, warehouse_dir).kits.insert_absent(
        make_df(spark, KITS, [("OLD", "Renamed"), ("NEW", "")])
    )
    assert collect_sorted(read_table(spark, warehouse_dir, "wh_kits")) == [
        ("NEW", ""),
        ("OLD", "Old"),
    ]
    assert collect_sorted(read_table(spark, data_dir, "wh_kits")) == [("OLD", "Old")]
    with pytest.raises(ValueError, match="already goes on from"):
        Warehouse.adopt(spark, make_data_dir(tmp_path / "other"), warehouse_dir)


def test_read_table_raises_on_missing_data_dir(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path / "nowhere"), "wh_kits")


def test_working_copy_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch.working_copy(spark.range(3)) as copy_df:
        assert copy_df.count() == 3
        assert list(checkpoint_dir.glob("working-copy-*"))
    assert not list(checkpoint_dir.glob("working-copy-*"))


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
