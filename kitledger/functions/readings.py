"""Strict parsers for raw text. Invalid input returns null and never raises an error.

A plain cast is too lenient for a load: it accepts ' 2', '1e3' and '2024' as numbers and timestamps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from kitledger.schemas import INT, MONEY, TEXT, TIME

BIGINT_DIGITS = 19
INTEGER_PATTERN = "[+-]?[0-9]+"
MONEY_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
TIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def read_integer(text: Column, data_type: DataType = INT) -> Column:
    """Parse an optionally signed integer; null if it overflows `data_type`."""
    return F.when(_matches(text, INTEGER_PATTERN), text.try_cast(data_type))


def read_money(text: Column) -> Column:
    """Parse a decimal amount, rounding to cents (half away from zero) without an intermediate float."""
    return F.when(_matches(text, MONEY_PATTERN), text.try_cast(MONEY))


def parse_timestamp(text: Column, zone: str = "UTC") -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss[.ffffff]` string as a local time in `zone`."""
    return F.when(
        _matches(text, f"(?!0000){TIME_PATTERN}"),
        F.concat(text, F.lit(f" {zone}")).try_cast(TIME),
    )


def parse_as_type(text: Column, data_type: DataType, zone: str = "UTC") -> Column:
    if data_type == TEXT:
        return text
    if data_type == MONEY:
        return read_money(text)
    if data_type == TIME:
        return parse_timestamp(text, zone)
    return read_integer(text, data_type)


def json_scalar_text(path: str) -> Column:
    """Convert the variant at `path` to text: strings unchanged, numbers in plain notation, objects and arrays null.

    By default, a variant renders 1e7 in scientific notation, and 2.0 as 2, which would parse as an integer.
    """
    type_sql = f"schema_of_variant({path})"
    text = f"try_cast({path} AS STRING)"
    return F.expr(f"""CASE
        WHEN {type_sql} = 'DOUBLE' THEN coalesce(
            try_cast({path} AS DECIMAL(38, 18))::VARIANT::STRING, format_string('%.0f', {path}::DOUBLE))
        WHEN endswith({type_sql}, ',0)') AND length({text}) < {BIGINT_DIGITS} THEN {text} || '.0'
        WHEN NOT endswith({type_sql}, '>') THEN {text}
    END""")
