"""Iterative graph algorithms. Each iteration halves the remaining depth and is materialized to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitledger.operators.skew import salted_join
from kitledger.scratch import checkpoint, make_rolling_materializer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each id to the lowest id in its component, given edges (`high`, `low`) with `high > low`.

    The lowest id itself gets no row. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond", until every component is a star.
    """
    materialize = make_rolling_materializer()
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        parents = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        large_star = salted_join(
            edges,
            parents.withColumnRenamed("node", "low"),
            "low",
            "left",
            spread_by=["high"],
        )
        large_star = checkpoint(
            large_star.select("high", F.coalesce("parent", "low").alias("low"))
        )

        parents = large_star.groupBy("high").agg(F.min("low").alias("parent"))
        siblings = salted_join(large_star, parents, "high", "inner", spread_by=["low"])
        child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = materialize(
            siblings.select(
                child.alias("high"), F.col("parent").alias("low")
            ).distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower id has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()


def expand_to_leaves(contents: DataFrame) -> DataFrame:
    """Flatten nested kits into unit products: (kit_sku, product_sku, units, depth, cyclic).

    `units` is the product of the quantities along a path, summed over all paths; it is null on bigint overflow.
    `depth` is the length of the longest path. A kit that is on a cycle or reaches one yields a single `cyclic` row.
    Self-loops only indicate that a product can be sold on its own, and are ignored.

    Cyclic kits are excluded first. Each iteration then replaces every nested kit with its current expansion,
    doubling the depth covered.
    """
    edges = contents.filter(F.col("kit_sku") != F.col("product_sku"))
    kits = edges.select(
        F.col("kit_sku").alias("product_sku"), F.lit(True).alias("is_kit")
    ).distinct()
    materialize = make_rolling_materializer()
    direct_paths = materialize(
        salted_join(edges, kits, "product_sku", "left", spread_by=["kit_sku"]).select(
            "kit_sku",
            "product_sku",
            F.col("quantity").cast("bigint").alias("units"),
            F.lit(1).alias("depth"),
            F.isnotnull("is_kit").alias("is_kit"),
        )
    )
    cyclic_kits = _find_kits_reaching_cycles(
        direct_paths.filter("is_kit").select("kit_sku", "product_sku")
    )
    paths = materialize(
        salted_join(
            direct_paths, cyclic_kits, "kit_sku", "left_anti", spread_by=["product_sku"]
        )
    )
    while not paths.filter("is_kit").isEmpty():
        paths = materialize(_expand_paths(paths))

    leaves = paths.select(
        "kit_sku", "product_sku", "units", "depth", F.lit(False).alias("cyclic")
    )
    return leaves.unionByName(
        cyclic_kits.withColumn("cyclic", F.lit(True)), allowMissingColumns=True
    )


def _find_kits_reaching_cycles(edges: DataFrame) -> DataFrame:
    """Return each `kit_sku` that is on a cycle or can reach one.

    Each iteration drops edges into sink nodes and bypasses nodes with out-degree 1, so the edge count never grows
    and chains halve in length. Once no edge points to a sink, every kit with an outgoing edge reaches a cycle.
    """
    materialize = make_rolling_materializer()
    while True:
        out_degrees = edges.groupBy(F.col("kit_sku").alias("product_sku")).agg(
            F.count("*").alias("ways"), F.min("product_sku").alias("next_sku")
        )
        joined = materialize(
            salted_join(
                edges, out_degrees, "product_sku", "left", spread_by=["kit_sku"]
            )
        )
        if joined.filter(F.isnull("ways")).isEmpty():
            return joined.select("kit_sku").distinct()
        target = F.when(F.col("ways") == 1, F.col("next_sku")).otherwise(
            F.col("product_sku")
        )
        edges = (
            joined.filter(F.isnotnull("ways"))
            .select("kit_sku", target.alias("product_sku"))
            .distinct()
        )


def _expand_paths(paths: DataFrame) -> DataFrame:
    subpaths = paths.select(
        F.col("kit_sku").alias("product_sku"),
        F.struct("product_sku", "units", "depth", "is_kit").alias("below"),
    )
    extended = salted_join(
        paths.filter("is_kit"), subpaths, "product_sku", "inner", spread_by=["kit_sku"]
    ).select(
        "kit_sku",
        "below.product_sku",
        F.try_multiply("units", "below.units").alias("units"),
        (F.col("depth") + F.col("below.depth")).alias("depth"),
        "below.is_kit",
    )
    no_overflow = F.count("units") == F.count("*")
    return (
        extended.unionByName(paths.filter(~F.col("is_kit")))
        .groupBy("kit_sku", "product_sku", "is_kit")
        .agg(
            F.when(no_overflow, F.try_sum("units")).alias("units"),
            F.max("depth").alias("depth"),
        )
    )
