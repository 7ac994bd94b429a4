"""A crash-safe, merge-on-read Parquet table, made up of its latest snapshot and the numbered commits after it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kitledger.functions.dates import utc_month
from kitledger.operators.keys import filter_new_rows, build_key_prefilter, last_per_key
from kitledger.operators.skew import fits_broadcast, repartition_for_write
from kitledger.schemas import DAY, TEXT, columns
from kitledger.scratch import checkpoint
from kitledger.sources.writes import (
    APPEND,
    SNAPSHOT,
    UPSERT,
    Commit,
    commit_write,
    list_commits,
)

UPSERTS_PER_SNAPSHOT = 16
MONTH = "order_month"


@dataclass(frozen=True)
class Table:
    """A table stored in `folder`, optionally layered on a read-only `base`: a Parquet dataset or another table.

    If `month_of` is set, files are partitioned by the month of that timestamp column, exposed as `order_month`.
    A write may have a `label`, which acts as an idempotency key: the write is skipped if a commit with that
    label already exists, so replaying a micro-batch is safe.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: tuple[str, ...]
    base: "str | Table | None" = None
    month_of: str | None = None

    def read(self, before: str | None = None) -> DataFrame:
        """Return the current rows, or the rows as of just before the commit labeled `before`."""
        return self._merged(before, lambda df: df)

    def matching(self, lookup_df: DataFrame, before: str | None = None) -> DataFrame:
        """Like `read`, but prefilter on the key columns present in `lookup_df`. Non-matching rows may remain."""
        full_df = self.read(before)
        if fits_broadcast(full_df):
            return full_df
        key_columns = [name for name in self.key if name in lookup_df.columns]
        return self._merged(
            before,
            build_key_prefilter(self._typed(lookup_df, key_columns), key_columns),
        )

    def version(self) -> int:
        """Return the number of commits."""
        return len(list_commits(self.spark, self.folder))

    def appended(self, since: int = 0) -> DataFrame:
        """Return the rows from append commits after version `since`."""
        return self._scan(
            [
                commit
                for commit in list_commits(self.spark, self.folder)[since:]
                if commit.kind == APPEND
            ]
        )

    def highest(self, id_column: str, before: str | None = None) -> int:
        """Return the maximum ID, or 0 if the table is empty.

        IDs increase monotonically, so if the latest commit is a non-empty append, it contains the maximum.
        After an upsert, that commit's maximum is a lower bound that lets Parquet statistics skip lower IDs.
        """
        df, commit_max_id = self.read(before), None
        for commit in self._current(before)[1][-1:]:
            commit_max_id = self._scan([commit]).agg(F.max(id_column)).first()[0]
            if commit_max_id is not None and commit.kind == APPEND:
                return commit_max_id
        candidates_df = (
            df
            if commit_max_id is None
            else df.filter(F.col(id_column) >= commit_max_id)
        )
        return candidates_df.agg(F.zeroifnull(F.max(id_column))).first()[0]

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.base and not list_commits(self.spark, self.folder):
            self.replace(self._scan([]))

    def append(self, df: DataFrame, label: str = "") -> None:
        self._write(df, APPEND, label)

    def insert_absent(self, df: DataFrame, label: str = "") -> None:
        """Append the rows whose key is not in the table, leaving existing rows unchanged.

        `df` must have one row per key.
        """
        existing_df = self.read()
        if not fits_broadcast(existing_df):
            df = checkpoint(df)
            existing_df = self.matching(df)
        self.append(filter_new_rows(df, existing_df, self.key), label)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Insert or replace rows by key. `df` must have one row per key.

        Only those rows are written, except when the table is periodically compacted into a new snapshot.
        """
        deltas = self._current()[1]
        if not deltas and not self.base and self.read().isEmpty():
            self.replace(df, label)
        elif len(deltas) < UPSERTS_PER_SNAPSHOT:
            self._write(df, UPSERT, label)
        else:
            unchanged_df = filter_new_rows(self.read(), df, self.key)
            self.replace(self._typed(unchanged_df).union(self._typed(df)), label)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the table's contents with `df`, which may be derived from the table itself."""
        self._write(df, SNAPSHOT, label)

    def compact(self) -> None:
        """Merge the commits since the last snapshot into a new snapshot, so that readers open fewer files."""
        if self._current()[1]:
            self.replace(
                repartition_for_write(self.read(), MONTH)
                if self.month_of
                else self.read()
            )

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        writer = self._with_month(self._typed(df)).write.format("parquet")
        commit_write(
            self.spark,
            writer.partitionBy(MONTH) if self.month_of else writer,
            self.folder,
            kind,
            label,
        )

    def _current(self, before: str | None = None) -> tuple[list[Commit], list[Commit]]:
        """Return the latest snapshot, if any, and the delta commits after it."""
        commits = list_commits(self.spark, self.folder)
        if before:
            commits = list(takewhile(lambda commit: commit.label != before, commits))
        delta_start = max(
            (
                index + 1
                for index, commit in enumerate(commits)
                if commit.kind == SNAPSHOT
            ),
            default=0,
        )
        return commits[:delta_start][-1:], commits[delta_start:]

    def _merged(
        self, before: str | None, prefilter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        snapshot, deltas = self._current(before)
        if snapshot or not self.base:
            base_df = prefilter(self._scan(snapshot))
        elif isinstance(self.base, Table):
            base_df = self.base._merged(None, prefilter)
        else:
            base_df = prefilter(
                self._with_month(self.spark.read.schema(self.schema).parquet(self.base))
            )
        if not deltas:
            return base_df
        if all(commit.kind == APPEND for commit in deltas):
            return base_df.unionByName(prefilter(self._scan(deltas)))
        delta_df = prefilter(self._scan(deltas, write=TEXT))
        latest_df = (
            last_per_key(delta_df, self.key, ["write"]) if len(deltas) > 1 else delta_df
        )
        return filter_new_rows(base_df, delta_df, self.key).unionByName(
            latest_df.drop("write")
        )

    def _scan(self, commits: list[Commit], **partition_columns) -> DataFrame:
        schema = columns(
            self.schema, **partition_columns, **({MONTH: DAY} if self.month_of else {})
        )
        if not commits:
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*[commit.folder for commit in commits]).selectExpr(
            *schema.names
        )

    def _typed(self, df: DataFrame, column_names: Sequence[str] = ()) -> DataFrame:
        fields = [self.schema[name] for name in column_names or self.schema.names]
        return df.selectExpr(
            *[
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in fields
            ]
        )

    def _with_month(self, df: DataFrame) -> DataFrame:
        return df.withColumn(MONTH, utc_month(self.month_of)) if self.month_of else df
