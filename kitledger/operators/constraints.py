"""Validate rows against column rules, unique keys and foreign keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitledger.functions.evaluation import with_pushdown_barrier
from kitledger.functions.measures import row_fingerprint, total
from kitledger.functions.readings import parse_as_type
from kitledger.functions.text import missing_to_null
from kitledger.rules import ColumnRule
from kitledger.schemas import TEXT

VIOLATIONS = "violations"


def with_missing_as_null(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace empty strings and missing-value markers with null in every text column except those in `keep`."""
    text_columns = [
        field.name
        for field in df.schema
        if field.dataType == TEXT and field.name not in keep
    ]
    return df.withColumns({name: missing_to_null(F.col(name)) for name in text_columns})


def _build_parse_expressions(
    df: DataFrame, rules: Sequence[ColumnRule], timezone: str
) -> dict[str, Column]:
    return {
        rule.column: parse_as_type(F.col(rule.column), rule.data_type, timezone)
        for rule in rules
        if df.schema[rule.column].dataType != rule.data_type
    }


def cast_columns(
    df: DataFrame, rules: Sequence[ColumnRule], timezone: str = "UTC"
) -> DataFrame:
    """Cast raw text columns to their declared types. Unparseable values become null."""
    return df.withColumns(_build_parse_expressions(df, rules, timezone))


def violation_struct(column: str, rule: Column) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        rule.alias("rule"),
        F.col(column).cast(TEXT).alias("raw_value"),
    )


def _first_violated_rule(rule: ColumnRule, typed_value: Column) -> Column:
    violation = F.when(F.isnull(rule.column), "not_null" if rule.required else None)
    if rule.data_type != TEXT:
        violation = violation.when(typed_value.isNull(), "unreadable")
    if rule.width is not None:
        violation = violation.when(F.length(typed_value) > rule.width, "too_long")
    if rule.minimum is not None:
        violation = violation.when(typed_value < rule.minimum, "range")
    return violation


def validate_rows(
    df: DataFrame, rules: Sequence[ColumnRule], timezone: str = "UTC"
) -> DataFrame:
    """Cast as in `cast_columns` and add a `violations` array of (column_name, rule, raw_value), empty for valid rows.

    Each value violates at most one rule: `not_null`, `unreadable`, `too_long` or `range`.
    """
    parse_exprs = _build_parse_expressions(df, rules, timezone)
    typed_columns = {
        name: F.col(f"_typed_{name}" if name in parse_exprs else name)
        for name in df.columns
    }
    rule_exprs = {
        f"_rule_{rule.column}": _first_violated_rule(rule, typed_columns[rule.column])
        for rule in rules
    }
    checks = F.array(
        *[
            violation_struct(rule.column, F.col(f"_rule_{rule.column}"))
            for rule in rules
        ]
    )
    # Array filtering is interpreted rather than code-generated, so skip it for valid rows.
    violations = F.when(F.coalesce(*rule_exprs).isNull(), F.array()).otherwise(
        F.filter(checks, lambda c: c.rule.isNotNull())
    )
    return (
        df.withColumns({f"_typed_{name}": expr for name, expr in parse_exprs.items()})
        .withColumns(rule_exprs)
        .select(
            *[value.alias(name) for name, value in typed_columns.items()],
            with_pushdown_barrier(violations).alias(VIOLATIONS),
        )
    )


def with_violation(
    validated_df: DataFrame, condition: Column, column: str, rule: str
) -> DataFrame:
    """Append a violation to the rows that match `condition`."""
    appended = F.array_append(VIOLATIONS, violation_struct(column, F.lit(rule)))
    return validated_df.withColumn(
        VIOLATIONS, F.when(condition, appended).otherwise(F.col(VIOLATIONS))
    )


def is_valid() -> Column:
    return F.size(VIOLATIONS) == 0


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(is_valid()).drop(VIOLATIONS)


def rejects(
    validated_df: DataFrame, table_name: str, key: Sequence[str], position: Column
) -> DataFrame:
    """Return one row per violation, identifying the source row by its business `key` and input `position`."""
    return validated_df.filter(~is_valid()).select(
        F.lit(table_name).alias("table_name"),
        F.array_join(F.array(*[F.col(name).cast(TEXT) for name in key]), "|", "").alias(
            "row_key"
        ),
        F.to_json(position).alias("source_row"),
        F.inline(VIOLATIONS),
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str], id_column: str) -> DataFrame:
    """Return duplicate keys with their row count `copies`, distinct `versions` and `first_id`.

    Rows with a null in any key column are ignored.
    """
    value_columns = [name for name in df.columns if name not in (*key, id_column)]
    versions = (
        df.dropna(subset=list(key))
        .groupBy(*key, *row_fingerprint(*value_columns))
        .agg(F.count("*").alias("copies"), F.min(id_column).alias("first_id"))
    )
    return (
        versions.groupBy(*key)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("first_id").alias("first_id"),
        )
        .filter(F.col("copies") > 1)
    )


def count_foreign_key_values(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each distinct foreign key `value` with its number of `rows` and an `orphan` flag.

    Values are aggregated before the join to the parent, so a hot key cannot skew the join.
    """
    value_counts = child.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("rows")
    )
    parent_keys = parent.select(
        F.col(parent_key).alias("value"), F.lit(True).alias("found")
    ).distinct()
    return value_counts.join(parent_keys, "value", "left").select(
        F.col("value").cast(TEXT),
        "rows",
        (F.isnotnull("value") & F.isnull("found")).alias("orphan"),
    )


def summarize_foreign_key(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return a single row with a foreign key's row, null and orphan counts."""
    is_orphan = F.col("orphan")
    row_count = F.col("rows")
    return count_foreign_key_values(child, column, parent, parent_key).agg(
        total(row_count).alias("child_rows"),
        total(F.when(F.isnull("value"), row_count)).alias("null_rows"),
        total(F.when(is_orphan, row_count)).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        F.min(F.when(is_orphan, F.col("value"))).alias("first_orphan"),
    )
