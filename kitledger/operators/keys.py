"""Key-based deduplication, joins and filters."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At eight bytes per key hash, this caps the broadcast at a few tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000
ID_BLOCKS = 100_000
PUSHED_RANGES = 16


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], agg_func
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in key])
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    deduplicated = df.groupBy(*key).agg(agg_func(values, sort_key).alias("picked"))
    return deduplicated.select(
        *[name if name in key else f"picked.{name}" for name in df.columns]
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first complete row for each key according to `order_by`, preserving nulls.

    This is an aggregation, so each task shuffles one row per key regardless of how many duplicates it holds.
    """
    return _deduplicate_by_key(df, key, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return _deduplicate_by_key(df, key, order_by, F.max_by)


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on `key` using null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in key}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def filter_new_rows(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not already in `stored`."""
    return join_null_safe(incoming, stored.select(*key), key, "left_anti")


def build_key_prefilter(
    keys_df: DataFrame, key: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter that keeps every row whose key is in `keys_df`, and possibly others.

    This lets a small batch join a large table without shuffling all of it. The range of the first key column,
    which must not be null, is pushed down to the scan. Sparse integer keys use several ranges, so that one outlier
    does not pull in everything in between. If `keys_df` has at most `MAX_BROADCAST_KEYS` rows, its key hashes are
    also broadcast; otherwise only the ranges apply and the caller's join shuffles.
    """
    range_col = F.col(key[0])
    key_count, min_key, max_key = keys_df.agg(
        F.count("*"), F.min(range_col), F.max(range_col)
    ).first()
    ranges = [(min_key, max_key)]
    if isinstance(min_key, int) and max_key - min_key > 2 * key_count:
        buckets = keys_df.filter(range_col.isNotNull()).groupBy(
            F.floor(range_col / ((max_key - min_key) / PUSHED_RANGES))
        )
        ranges = sorted(
            bounds[1:]
            for bounds in buckets.agg(F.min(range_col), F.max(range_col)).collect()
        )
    in_any_range = reduce(
        or_, [range_col.between(F.lit(low), F.lit(high)) for low, high in ranges]
    )
    key_hash = F.xxhash64(*key)
    hashes_df = keys_df.select(key_hash.alias("_wanted"))

    def prefilter(df: DataFrame) -> DataFrame:
        in_range = df.filter(
            range_col.between(F.lit(min_key), F.lit(max_key)) & in_any_range
        )
        if key_count > MAX_BROADCAST_KEYS:
            return in_range
        return in_range.join(
            F.broadcast(hashes_df), key_hash == F.col("_wanted"), "left_semi"
        )

    return prefilter


def split_by_id(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows whose unique `id` is in `ids` and the remaining rows.

    The ids are bucketed into a bounded number of blocks, which are broadcast. Rows outside those blocks skip
    the shuffle, so removing a few id ranges from a large table costs little more than copying it.
    """
    min_id, max_id = ids.agg(
        F.zeroifnull(F.min("id")), F.zeroifnull(F.max("id"))
    ).first()
    block = F.expr(f"id div {(max_id - min_id) // ID_BLOCKS + 1}")
    blocks = F.broadcast(ids.select(block.alias("_block")).distinct())
    candidates, remaining = (
        df.join(blocks, block == F.col("_block"), how)
        for how in ("left_semi", "left_anti")
    )
    return candidates.join(ids, "id", "left_semi"), remaining.unionByName(
        candidates.join(ids, "id", "left_anti")
    )
