"""Write job output to a new folder. Writing to an existing folder fails instead of overwriting it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTCOME_COLUMN = "outcome"


def write_split_by_outcome(
    df: DataFrame,
    folder: str,
    condition: Column,
    outcomes: tuple[str, str],
    *partition_by: str
) -> tuple[DataFrame, DataFrame]:
    """Write the rows that satisfy `condition` and the rest to two `outcome=<name>` partitions, and return both.

    The write is a single pass with a single commit, so every row ends up in exactly one of the two.
    """
    labeled_df = df.withColumn(
        OUTCOME_COLUMN, F.when(condition, outcomes[0]).otherwise(outcomes[1])
    )
    labeled_df.write.partitionBy(OUTCOME_COLUMN, *partition_by).parquet(folder)
    output_df = df.sparkSession.read.schema(labeled_df.schema).parquet(folder)
    passed_df, failed_df = (
        output_df.filter(F.col(OUTCOME_COLUMN) == name).drop(OUTCOME_COLUMN)
        for name in outcomes
    )
    return passed_df, failed_df
