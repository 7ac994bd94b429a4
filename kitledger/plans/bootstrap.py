"""Bootstrap a new warehouse."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger import filesystem
from kitledger.defaults import HISTORY_START, MAIN_STORE, RUN_DATE
from kitledger.functions.measures import sum_money, total
from kitledger.operators.catalog import validate_store
from kitledger.plans.catalog_loads import load_catalog
from kitledger.plans.integrity import verify
from kitledger.plans.order_loads import load_day, load_history
from kitledger.scratch import new_scratch_path
from kitledger.sources.datasets import read_pages, read_sheets
from kitledger.sources.warehouse import Warehouse

UNKNOWN_PRODUCT = "UNKNOWN"


def add_placeholder_product(warehouse: Warehouse) -> None:
    """Seed the products table with the placeholder product if it does not exist yet."""
    placeholder = F.lit(UNKNOWN_PRODUCT)
    row = warehouse.spark.range(1, numPartitions=1).select(
        placeholder.alias("sku"), placeholder.alias("name")
    )
    warehouse.products.insert_absent(row)


def build_warehouse(
    warehouse: Warehouse,
    pages: DataFrame,
    kit_sheet: DataFrame,
    product_sheet: DataFrame,
    store: str,
    first_day: date,
    run_date: date,
) -> None:
    """Create the tables, load the catalog, backfill the history, run the first daily load, and verify.

    The catalog is loaded first so that ordered kits have names. An interrupted build can be resumed. Completed
    stages are skipped, because rerunning them would pick up kits and customers inserted by later stages.
    """
    validate_store(store)
    for table in warehouse.tables().values():
        table.create()
    add_placeholder_product(warehouse)
    yesterday = run_date - timedelta(days=1)
    stages = {
        f"catalog-{store}": lambda: load_catalog(
            warehouse, kit_sheet, product_sheet, store
        ),
        f"history-{first_day}-{yesterday}": lambda: load_history(
            warehouse, pages, first_day, yesterday
        ),
        f"day-{yesterday}": lambda: load_day(warehouse, pages, run_date),
    }
    for name, run_stage in stages.items():
        marker_path = f"{warehouse.root}/_built/{name}"
        if not filesystem.exists(warehouse.spark, marker_path):
            run_stage()
            filesystem.create_text_file(warehouse.spark, marker_path, "")
    verify(warehouse)


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and, where applicable, its unnamed row count, units, line value and max id."""
    measures = {
        "name": F.count_if(F.coalesce("name", F.lit("")) == "").alias("unnamed"),
        "quantity": total("quantity").alias("units"),
        "total_value": sum_money("total_value").alias("line_value"),
        "id": F.zeroifnull(F.max("id")).alias("max_id"),
    }
    table_stats = [
        table.read().agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            *[
                measure
                for column, measure in measures.items()
                if column in table.schema.names
            ],
        )
        for name, table in warehouse.tables().items()
    ]
    summary = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        table_stats,
    )
    return summary.select(
        "table_name", "row_count", "unnamed", "units", "line_value", "max_id"
    )


def warehouse_bootstrap(
    spark: SparkSession,
    data_dir: str,
    store: str = MAIN_STORE,
    first_day: date = HISTORY_START,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build a new warehouse from the feed pages and catalog sheets, and return per-table statistics."""
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
    pages = read_pages(spark, data_dir)
    build_warehouse(
        warehouse, pages, *read_sheets(spark, data_dir), store, first_day, run_date
    )
    return summarize_tables(warehouse)
