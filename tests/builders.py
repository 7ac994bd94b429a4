"""Test data builders. All names, CPFs, phone numbers and email addresses are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kitledger.sources.datasets import SCHEMAS

WEEK_1 = date(2021, 2, 1)
WEEK_2 = date(2021, 2, 8)
WEEK_3 = date(2021, 2, 15)

# Exercise large-data code paths on small tables: disable broadcast joins and partition coalescing, and force salting.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.kitledger.hotKeyRows": "5",
}


def _to_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_data_dir(data_dir: Path, **tables: Iterable) -> str:
    """Write the given tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_to_inbox(inbox_dir: Path, schema: StructType, rows: Iterable) -> None:
    """Write the rows as a new Parquet file in a stream's input directory."""
    inbox_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(schema, rows),
        inbox_dir / f"{len(list(inbox_dir.iterdir())):04d}.parquet",
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def order(
    number,
    day=WEEK_1,
    cpf="00000000001",
    email="one@example.com",
    items=(("KIT1", 1),),
    **fields,
) -> dict:
    """Build a feed order payload. `alias`, `name` and `phone` set nested values; other fields set top-level keys."""
    customer = {
        "generic_name": fields.pop("name", "Cliente Fictício"),
        "email": email,
        "cpf": cpf,
        "phone": {"full_number": fields.pop("phone", "00000001001")},
    }
    return {
        "number": number,
        "created_at": {"date": f"{day} 12:00:00.000000"},
        "status": {"data": {"alias": fields.pop("alias", "paid"), "name": "Pago"}},
        "customer": {"data": customer},
        "transactions": {
            "data": [
                {
                    "created_at": {"date": f"{day} 12:05:00"},
                    "installments": 3,
                    "amount": 110.0,
                }
            ]
        },
        "payments": [{"name": "Pix"}],
        "value_total": 110.0,
        "value_products": 100.0,
        "shipment_cost": 10.0,
        "value_discount": 0,
        "shipping_address": {"data": {"state": "SP"}},
        "utm_source": "newsletter",
        "promocode": {"data": []},
        "spreadsheet": {
            "data": [
                {"sku": sku, "product": f"Kit {sku}", "quantity": qty}
                for sku, qty in items
            ]
        },
        **fields,
    }


def make_page_body(orders: Iterable = (), total_pages=1) -> str:
    return json.dumps(
        {"meta": {"pagination": {"total_pages": total_pages}}, "data": list(orders)}
    )


def page(
    page_id: int, orders: Iterable = (), week: date = WEEK_1, total_pages=1, **overrides
) -> dict:
    return {
        "page_id": page_id,
        "fetch_id": page_id,
        "batch_start": week,
        "batch_end": week + timedelta(days=6),
        "page": 1,
        "landed_at": datetime(2021, 3, 1, tzinfo=UTC) + timedelta(minutes=page_id),
        "body": make_page_body(orders, total_pages),
        **overrides,
    }


def make_staged_customer(
    row_id: int, cpf="00000000001", week: date = WEEK_1, **overrides
) -> dict:
    window = {"batch_start": week, "batch_end": week + timedelta(days=6)}
    return {
        "row_id": row_id,
        **window,
        "name": "Cliente Fictício",
        "email": "one@example.com",
        "cpf": cpf,
        **overrides,
    }


def make_staged_line(
    row_id: int, order_id, item_pos: int = 0, week: date = WEEK_1, **overrides
) -> dict:
    return {
        "row_id": row_id,
        "batch_start": week,
        "batch_end": week + timedelta(days=6),
        "item_pos": item_pos,
        "cpf": "00000000001",
        "order_id": order_id,
        "order_date": f"{week} 12:05:00",
        "status": "Pago",
        "total_value": "110.00",
        "total_product": "100.00",
        "total_shipment": "10.00",
        "transaction_value": "110.00",
        "kit_sku": "KIT1",
        "quantity": "1",
        **overrides,
    }


def make_stored_line(
    line_id: int,
    order_id,
    item_pos: int = 0,
    day: date = WEEK_1,
    total="110.00",
    **overrides,
) -> dict:
    return {
        "id": line_id,
        "order_id": order_id,
        "item_pos": item_pos,
        "order_date": datetime(day.year, day.month, day.day, 1, tzinfo=UTC),
        "customer_id": 1,
        "status": "Pago",
        "kit_sku": "KIT1",
        "quantity": 1,
        "total_value": Decimal(total),
        "total_product": Decimal(total),
        "total_shipment": Decimal(0),
        "transaction_value": Decimal(total),
        **overrides,
    }
