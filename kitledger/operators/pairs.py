"""Generate all pairs within each group, for cases where the output itself is pairwise.

Callers should first prune their groups to the members that can appear in a result. Large groups are split into
chunks, so that no row holds more than one chunk and no task pairs more than two chunks at a time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitledger.operators.skew import repartition_across_tasks, salted_join
from kitledger.scratch import checkpoint

CHUNK_SIZE = 256


def find_large_groups(
    df: DataFrame, group_col: str, size: int = CHUNK_SIZE
) -> DataFrame:
    """Return the groups with more than `size` rows, with their row count in the `size` column."""
    return checkpoint(
        df.groupBy(group_col)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > size)
    )


def _build_chunk_pairs(
    df: DataFrame, group_col: str, member_col: str, large_groups: DataFrame, size: int
) -> DataFrame:
    """Pair each chunk (`members`) with every chunk of its group (`others`) via an equi-join on chunk ids."""
    with_sizes = salted_join(
        df, large_groups, group_col, "left", spread_by=[member_col]
    )
    with_chunk_counts = with_sizes.withColumn(
        "chunks", F.coalesce(F.ceil(F.col("size") / size), F.lit(1))
    )
    by_chunk = with_chunk_counts.groupBy(
        group_col, "chunks", F.pmod(F.xxhash64(member_col), "chunks").alias("chunk")
    )
    chunks = checkpoint(by_chunk.agg(F.collect_list(member_col).alias("members")))
    left_chunks = chunks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    join_keys = [group_col, "chunk", "partner"]
    right_chunks = left_chunks.select(group_col, "partner", "chunk", "members").toDF(
        *join_keys, "others"
    )
    return repartition_across_tasks(left_chunks, *join_keys).join(
        right_chunks, join_keys
    )


def generate_pairs_within_groups(
    df: DataFrame,
    group_col: str,
    member_col: str,
    large_groups: DataFrame | None = None,
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return one row (group, `low`, `high`) per pair of distinct members in a group.

    `df` is read twice unless the caller passes `large_groups`, as computed by `find_large_groups`.
    """
    large_groups = (
        find_large_groups(df, group_col, size) if large_groups is None else large_groups
    )
    if large_groups.isEmpty():
        members_by_group = df.groupBy(group_col).agg(
            F.collect_list(member_col).alias("members")
        )
        chunk_pairs = members_by_group.withColumn("others", F.col("members"))
    else:
        chunk_pairs = _build_chunk_pairs(df, group_col, member_col, large_groups, size)
    return (
        chunk_pairs.select(group_col, F.explode("members").alias("low"), "others")
        .select(group_col, "low", F.explode("others").alias("high"))
        .filter(F.col("low") < F.col("high"))
    )
