"""Parsers for the comma-separated tokens of a manually entered kit composition such as `2 ABC, DEF`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitledger.functions.readings import read_integer
from kitledger.functions.text import is_all_digits, strip, without_spaces

MIN_CANDIDATE_LENGTH = 3


def single_unit_composition(sku: Column | str) -> Column:
    """Build the composition `1 <sku>`, which lets a unit product be sold as a kit."""
    return F.concat(F.lit("1 "), sku)


def split_at_first_space(token: Column | str) -> Column:
    """Split a token into `[quantity, rest]`, or return `[token]` if it contains no ASCII space."""
    return F.split(token, " ", 2)


def without_leading_digit(text: Column | str) -> Column:
    """Drop one leading digit, assumed to be a quantity: `2ABC` becomes `ABC`, but `12ABC` becomes `2ABC`."""
    return F.regexp_replace(text, r"\A[0-9]", "")


def has_min_candidate_length(token: Column) -> Column:
    """Check whether a token is long enough for a one-digit quantity and a two-character SKU."""
    return F.length(without_spaces(token)) >= MIN_CANDIDATE_LENGTH


def _is_sku_token(token: Column) -> Column:
    return (token != "") & ~is_all_digits(token)


def parse_token_quantity(token: Column) -> Column:
    """Parse the quantity of a stripped token: its first word, or 1 for a bare SKU. Null if missing or invalid."""
    first_word = F.get(split_at_first_space(token), 0)
    return F.when(token.contains(" "), read_integer(first_word)).when(
        _is_sku_token(token), 1
    )


def parse_component_sku(token: Column) -> Column:
    """Parse the SKU of a stripped token: everything after its first word, or the entire token for a bare SKU."""
    return F.when(
        _is_sku_token(token),
        without_spaces(strip(F.element_at(split_at_first_space(token), -1))),
    )


def candidate_sku(token: Column) -> Column:
    """Extract the SKU from a token that may have an unseparated quantity prefix, as in `2ABC`. Null if too short."""
    return F.when(
        has_min_candidate_length(token),
        strip(without_leading_digit(without_spaces(token))),
    )


def token_rejection_reason(token: Column, quantity: Column) -> Column:
    """Return why a stripped token is invalid as kit content, given its `parse_token_quantity`; null if valid."""
    return (
        F.when(token.isNull(), "missing_composition")
        .when(token == "", "empty_token")
        .when(is_all_digits(token), "missing_sku")
        .when(quantity.isNull(), "bad_quantity")
        .when(quantity <= 0, "range")
    )
