"""Mitigate data skew when one customer, kit or order accounts for a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.kitledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000
SAMPLED_ROWS_PER_HOT_KEY = 100
# Salt buckets are hash-partitioned, so several small buckets per task balance better than one large one.
SALTS_PER_TASK = 8
# Keys with fewer sampled rows than this may be sampling noise.
MIN_SAMPLED_ROWS = 5


def detect_hot_keys(df: DataFrame, *key: str) -> dict[int, int]:
    """Return a mapping from key hash to salt count for keys, including null, with too many rows for one task.

    More frequent keys get more salts. Frequencies are estimated from a sample, which only affects how work is
    distributed, never the results. At most n keys can each hold 1/n of the rows, so taking the top
    `partitions * SALTS_PER_TASK` keys covers every key larger than one salt bucket's share of a task.
    """
    conf = df.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample = df.select(*key).sample(fraction=fraction, seed=1)
    key_loads = sample.groupBy(F.xxhash64(*key)).agg(
        (F.count("*") / (threshold * fraction)).alias("tasks")
    )
    top_keys = (
        key_loads.filter(F.col("tasks") >= 1)
        .orderBy(F.desc("tasks"))
        .take(num_partitions * SALTS_PER_TASK)
    )
    return {
        key_hash: math.ceil(min(num_tasks, num_partitions) * SALTS_PER_TASK)
        for key_hash, num_tasks in top_keys
    }


def estimate_post_join_salt_counts(
    facts: DataFrame, dimension: DataFrame, on: str, key: str
) -> Column:
    """Estimate the salt count for each `key` of `dimension`, including null, after a left join from `facts`.

    A key larger than one salt bucket's share of a task gets salts in proportion to its share of all rows; other
    keys get one. `facts` is sampled before the join, whereas `detect_hot_keys` would have to run the full join.
    """
    conf = facts.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY * SALTS_PER_TASK / threshold)
    key_hash = F.xxhash64(key)
    sample = facts.select(on).sample(fraction=fraction, seed=1).groupBy(on).count()
    key_counts = (
        sample.join(dimension.select(on, key), on, "left")
        .rollup(key_hash)
        .agg(F.sum("count").alias("rows"))
    )
    sorted_counts = key_counts.filter(F.col("rows") >= MIN_SAMPLED_ROWS).orderBy(
        F.desc("rows")
    )
    top_counts = dict(sorted_counts.take(num_partitions * SALTS_PER_TASK + 1))
    rows_per_task = top_counts.pop(None, 0) / num_partitions
    key_loads = {
        hashed: count / rows_per_task
        for hashed, count in top_counts.items()
        if count * SALTS_PER_TASK > rows_per_task
    }
    if not key_loads:
        return F.lit(1)

    # Many hot keys share the partitions here, so use smaller salt buckets than for the few hot keys of a join.
    salt_counts = [
        math.ceil(min(load * SALTS_PER_TASK, num_partitions) * SALTS_PER_TASK)
        for load in key_loads.values()
    ]
    salt_count_map = F.map_from_arrays(F.lit(list(key_loads)), F.lit(salt_counts))
    return F.when(key_hash.isin(*key_loads), salt_count_map[key_hash]).otherwise(1)


def split_by_hot_keys(
    df: DataFrame, key: str, sample_from: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into regular-key rows and hot-key rows. With no hot keys, Spark optimizes the latter away."""
    is_hot = F.xxhash64(key).isin(
        *detect_hot_keys(df if sample_from is None else sample_from, key)
    )
    return df.filter(~is_hot), df.filter(is_hot)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the auto-broadcast join threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        size_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `facts` to spread them across tasks.

    The salt is a hash of `spread_by`, so it is deterministic across task retries. Only the dimension rows of hot
    keys are replicated. Pass `sample_from` when a stored table is cheaper to sample for hot keys than `facts`.
    Falls back to a plain join if either side is small enough to broadcast or there are no hot keys.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if any(
        dict(facts.dtypes)[name] != dict(dimension.dtypes)[name] for name in join_keys
    ):
        raise TypeError(
            f"Both sides need the same types for {join_keys}, or equal keys would hash differently."
        )
    can_broadcast = fits_broadcast(dimension) or fits_broadcast(facts)
    hot_keys = (
        {}
        if can_broadcast
        else detect_hot_keys(facts if sample_from is None else sample_from, *join_keys)
    )
    if not hot_keys:
        return facts.join(dimension, join_keys, how)

    key_hash = F.xxhash64(*join_keys)
    salt_count_map = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    salt_count = F.when(key_hash.isin(*hot_keys), salt_count_map[key_hash]).otherwise(1)
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(*spread_by), salt_count))
    replicated_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_facts.join(replicated_dimension, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def repartition_across_tasks(df: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition to the full shuffle partition count before expensive work. AQE sizes by bytes, not compute cost."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that is small on disk but expensive to parse across all cores.

    A scan that already has enough partitions is returned unchanged, so large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Colocate the rows of each output partition, so that small partitions get one file and large ones several.

    Small inputs skip the rebalance hint, which would leave a single task to write hundreds of files sequentially.
    """
    if fits_broadcast(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_col
        )
    return df.hint("rebalance", partition_col)
