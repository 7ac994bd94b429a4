import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kitledger.llm.__main__ import main
from kitledger.llm.queries import shard_assignments
from kitledger.llm.sharding import assign_shards, write_shards
from tests.builders import collect_sorted
from tests.llm.corpora import documents, make_edge_case_documents


@pytest.fixture
def corpus(spark):
    """Skewed corpus clustered by source: one dominant, two small, null, and 1,000 single-row sources."""
    doc_id = F.col("id")
    source = (
        F.when(doc_id < 2_000, "hot")
        .when(doc_id < 2_300, "b")
        .when(doc_id < 2_307, "c")
    )
    source = source.when(doc_id >= 2_503, doc_id.cast("string"))
    return spark.range(3_503).select(doc_id.alias("doc_id"), source.alias("source"))


def test_shards_are_balanced_contiguous_and_stratified_by_source(corpus, as_if_large):
    assignments = assign_shards(corpus, 10).select("shard", "slot", "row.*").toPandas()
    assert sorted(assignments.doc_id) == list(range(3_503))
    assert set(assignments.groupby("shard").size()) == {350, 351}
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )

    strata = assignments.source.fillna("none").replace(r"\d+", "single", regex=True)
    proportions = pd.crosstab(assignments.shard, strata, normalize="index")
    assert (proportions - strata.value_counts(normalize=True)).abs().max().max() < 0.05
    assert (
        abs(assignments[strata == "hot"][["doc_id", "shard"]].corr().iloc[0, 1]) < 0.1
    )


def test_shard_counts_are_within_two_rows_of_source_mean_with_few_sources(corpus):
    assignments = (
        assign_shards(corpus.where("doc_id < 2503"), 10)
        .select("shard", "row.source")
        .toPandas()
        .fillna("none")
    )
    counts = pd.crosstab(assignments.shard, assignments.source)
    assert (counts - counts.mean()).abs().max().max() <= 2


def test_assignment_depends_on_seed_not_partitioning(corpus):
    baseline = collect_sorted(assign_shards(corpus, 4, seed=1))
    assert collect_sorted(assign_shards(corpus.repartition(5), 4, seed=1)) == baseline
    assert collect_sorted(assign_shards(corpus, 4, seed=2)) != baseline


def test_write_shards_preserves_edge_case_rows_in_slot_order(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    output_dir = tmp_path / "shards"
    write_shards(docs, str(output_dir), 3)
    assert collect_sorted(
        spark.read.parquet(str(output_dir)).select("row.*")
    ) == collect_sorted(docs)
    slots = [
        pq.read_table(output_dir / f"shard={shard}")["slot"].to_pylist()
        for shard in range(3)
    ]
    assert slots == [[0, 1, 2], [0, 1, 2], [0, 1]]


def test_rows_with_duplicate_id_and_text_preserve_other_columns(
    spark, tmp_path, as_if_large
):
    docs = spark.range(600).select(
        F.lit(7).alias("doc_id"),
        F.lit("the same text").alias("text"),
        F.lit("web").alias("source"),
        F.when(F.col("id") == 0, "aa").alias("lang"),
        F.timestamp_micros((F.col("id") == 1).cast("int")).alias("seen_at"),
    )
    write_shards(docs, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("row.*")
    assert collect_sorted(written_df) == collect_sorted(docs)


@pytest.mark.parametrize(
    ("texts", "sizes"), [([], []), ([None, "é🎁"], [(16, 0), (22, 0)])]
)
def test_assigns_one_document_per_shard_when_shards_outnumber_documents(
    spark, tmp_path, texts, sizes
):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_sorted(shard_assignments(spark, str(tmp_path)), "size", "slot") == sizes
    )


def test_cli_assigns_shards(spark, tmp_path):
    documents(spark, ["one", "two"]).write.parquet(str(tmp_path / "documents.parquet"))
    main(
        ["shard_assignments", "--data", str(tmp_path), "--save", str(tmp_path / "out")]
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out")), "shard") == [
        (0,),
        (20,),
    ]
