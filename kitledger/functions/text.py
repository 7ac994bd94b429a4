"""Normalization of manually entered and exported text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's built-in trim only removes the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that spreadsheets and CSV exporters write for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "null",
    "NULL",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def without_spaces(text: Column | str) -> Column:
    """Remove all ASCII spaces, including internal ones."""
    return F.replace(text, F.lit(" "))


def extract_digits(text: Column | str) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def is_all_digits(text: Column) -> Column:
    return text.rlike(r"\A[0-9]+\z")


def ascii_upper(text: Column | str) -> Column:
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def missing_to_null(text: Column) -> Column:
    """Replace empty strings and missing-value markers with null, leaving other text unchanged."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def clean_code(text: Column | str) -> Column:
    """Normalize a state or coupon code: strip, uppercase, and convert blanks to null."""
    return ascii_upper(empty_to_null(strip(text)))


def clean_tag(text: Column | str) -> Column:
    """Normalize a marketing tag or email address: strip, lowercase, and convert blanks to null."""
    return ascii_lower(empty_to_null(strip(text)))
