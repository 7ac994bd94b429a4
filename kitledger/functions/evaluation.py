"""Helpers that prevent expensive expressions from being evaluated more than once."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` so that downstream filters read its result instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot do that through a generator.
    """
    return F.explode(F.array(value))
