"""The five warehouse tables, and the auxiliary tables that track processed, rejected and replaced records."""

from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from kitledger import filesystem, schemas
from kitledger.scratch import new_scratch_path
from kitledger.sources.table import Table

BASE_MARKER_FILE = "_adopted_from"


def rejects_table(spark: SparkSession, root: str) -> Table:
    """Return the rejects table, which has one row per rejected record and violated rule."""
    return Table(
        spark, f"{root}/rejects", schemas.REJECTS, tuple(schemas.REJECTS.names)
    )


def quarantine_table(spark: SparkSession, root: str) -> Table:
    """Return the quarantine table, which has one row per unparseable page, with its body and failure reason."""
    return Table(
        spark, f"{root}/quarantined_pages", schemas.QUARANTINED_PAGES, ("page_id",)
    )


class Warehouse:
    """The tables under `root`. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root = filesystem.qualify_path(spark, root)
        marker_path = f"{root}/{BASE_MARKER_FILE}"
        self.adopted_from = (
            filesystem.read_text(spark, marker_path)
            if filesystem.exists(spark, marker_path)
            else None
        )
        has_parent = self.adopted_from not in (None, root) and self.exists(
            spark, self.adopted_from
        )
        self.parent = Warehouse(spark, self.adopted_from) if has_parent else None

        self.customers = self._table("wh_customers", schemas.CUSTOMERS, ("cpf",))
        self.products = self._table("wh_products", schemas.PRODUCTS, ("sku",))
        self.kits = self._table("wh_kits", schemas.KITS, ("sku",))
        self.kits_content = self._table(
            "wh_kits_content", schemas.KITS_CONTENT, ("kit_sku", "product_sku")
        )
        self.orders = self._table(
            "wh_order_lines", schemas.ORDER_LINES, schemas.LINE_KEY, "order_date"
        )
        self.rejects = rejects_table(spark, root)
        self.quarantine = quarantine_table(spark, root)
        self.page_index = self.side_table(
            "page_index", schemas.PAGE_INDEX, "page_id", "landed_at"
        )

    @classmethod
    def adopt(
        cls, spark: SparkSession, data_dir: str, root: str | None = None
    ) -> "Warehouse":
        """Return a warehouse that uses the `wh_*.parquet` datasets in `data_dir` as its base, without copying them.

        The base is read-only; all writes go to `root`, which defaults to a new folder in the shared scratch folder.
        `data_dir` may itself be a warehouse. If it is also the `root`, that warehouse is updated in place.
        """
        data_dir = filesystem.qualify_path(spark, data_dir)
        root = filesystem.qualify_path(
            spark, root or new_scratch_path(spark, "warehouse")
        )
        if root == data_dir and cls.exists(spark, root):
            return cls(spark, root)
        marker_path = f"{root}/{BASE_MARKER_FILE}"
        if not filesystem.exists(spark, marker_path):
            filesystem.create_text_file(spark, marker_path, data_dir)
        warehouse = cls(spark, root)
        if warehouse.adopted_from != data_dir:
            raise ValueError(f"{root} already goes on from {warehouse.adopted_from!r}.")
        return warehouse

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        write_folders = filesystem.glob(spark, f"{root}/wh_*/write=*")
        return bool(write_folders) or filesystem.exists(
            spark, f"{root}/{BASE_MARKER_FILE}"
        )

    def table_named(self, folder_name: str) -> Table:
        return next(
            table
            for table in self.tables().values()
            if table.folder == f"{self.root}/{folder_name}"
        )

    def tables(self) -> dict[str, Table]:
        """Return the five tables keyed by their database names, in foreign key dependency order (parents first)."""
        return {
            "customers": self.customers,
            "products": self.products,
            "kits": self.kits,
            "kits_content": self.kits_content,
            "orders": self.orders,
        }

    def side_table(self, name: str, schema: StructType, *key: str) -> Table:
        """Return an auxiliary table that inherits no rows from the base. The `key` defaults to all columns."""
        return Table(
            self.spark, f"{self.root}/{name}", schema, key or tuple(schema.names)
        )

    def new_import_folder(self) -> str:
        """Return a unique path for one file import's records and quarantined data."""
        return f"{self.root}/imports/{uuid4().hex}"

    def _table(
        self,
        name: str,
        schema: StructType,
        key: tuple[str, ...],
        month_of: str | None = None,
    ) -> Table:
        if self.parent:
            base = self.parent.table_named(name)
        else:
            base = f"{self.adopted_from}/{name}.parquet" if self.adopted_from else None
        return Table(self.spark, f"{self.root}/{name}", schema, key, base, month_of)
