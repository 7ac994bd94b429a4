"""Corpus sharding stratified by source, using only Spark SQL expressions.

Rows within each source are ranked by a seeded hash. Rank r of n maps to the fraction (r + phase) / n, which spreads
every source evenly between 0 and 1. After sorting by that fraction, any contiguous range of the corpus preserves the
overall source proportions, including each shard and each part of a shard. A seeded phase per source prevents
single-row sources from clustering in the middle.

Shard sizes differ by at most one row. Null is treated as a regular source, and duplicate rows each get their own slot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitledger.operators.ordered import with_row_numbers
from kitledger.operators.skew import salted_join
from kitledger.scratch import working_copy


def assign_shards(df: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Return each row's `shard`, its contiguous zero-based `slot`, and the original columns as a `row` struct.

    `df` must have `doc_id` and `source` columns. The result depends only on the data and the seed, not on the input
    partitioning. Both sorts are range-partitioned, so a skewed source is spread over many tasks. All columns are
    shuffled in both sorts, so prefer `write_shards` for wide rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed = df.select(
        F.xxhash64(F.lit(seed), "source").alias("stratum"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        F.xxhash64(_serialize_row()).alias("tie_break"),
        F.struct("*").alias("row"),
    )
    with working_copy(keyed) as materialized:
        row_count = materialized.count()
        ranked = with_row_numbers(
            materialized, ["stratum", "draw", "tie_break"], "number"
        )
    strata = ranked.groupBy("stratum").agg(
        F.min("number").alias("first"), F.count("*").alias("size")
    )
    phase = F.pmod(F.xxhash64("stratum"), F.lit(1 << 30)) / (1 << 30)
    with_fraction = salted_join(
        ranked, strata, "stratum", "inner", spread_by=["number"]
    ).select(
        ((F.col("number") - F.col("first") + phase) / F.col("size")).alias("fraction"),
        "number",
        "row",
    )
    interleaved = with_row_numbers(
        with_fraction, ["fraction", "number"], "position", after=-1
    )
    shard = _integer_divide(F.col("position") * num_shards, max(row_count, 1))
    shard_start = _integer_divide(shard * row_count + num_shards - 1, num_shards)
    return interleaved.select(
        shard.cast("int").alias("shard"),
        (F.col("position") - shard_start).alias("slot"),
        "row",
    )


def write_shards(docs: DataFrame, path: str, num_shards: int, *, seed: int = 0) -> None:
    """Write (`slot`, `row`) as Parquet to the new directory `path`, partitioned by `shard` and sorted by `slot`.

    Slots are assigned using a digest of each row, which keeps the text out of both ranking sorts. A heavily
    duplicated row is sent once per task, and its slots are spread across all tasks.
    """
    digest = F.unhex(F.sha2(_serialize_row(), 256)).alias("digest")
    keyed = docs.select(digest, "doc_id", "source", F.struct("*").alias("row"))
    slots = assign_shards(keyed.drop("row"), num_shards, seed=seed).select(
        "shard", "slot", "row.digest"
    )
    distinct_rows = keyed.select("digest", "row").dropDuplicates(["digest"])
    sharded = salted_join(
        slots, distinct_rows, "digest", "inner", spread_by=["shard", "slot"]
    ).drop("digest")
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")


def _serialize_row() -> Column:
    """Serialize all columns to JSON to identify a row. Unlike a plain hash, this supports maps and is null-aware."""
    microsecond_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    json_options = {
        "timestampFormat": f"{microsecond_format}XXX",
        "timestampNTZFormat": microsecond_format,
    }
    return F.to_json(F.struct("*"), json_options)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
