"""Check whether all pages of a paginated request have landed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitledger.operators.skew import salted_join
from kitledger.scratch import checkpoint

PAGE_KEY = ["fetch_id", "page"]


def page_answers(decoded_pages: DataFrame) -> DataFrame:
    """Return one row per fetch and page, with its `landings` count and response metadata (null without a response).

    The response is the successfully decoded landing with the lowest `page_id`. Also supports streaming DataFrames.
    """
    metadata = F.struct("page_id", "landed_at", "total_pages", "order_count")
    responses = decoded_pages.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("landings"),
        F.min(F.when(F.isnull("reason"), metadata)).alias("answer"),
    )
    return responses.select(*PAGE_KEY, "landings", "answer.*")


def _with_total_pages(responses: DataFrame) -> DataFrame:
    """Add the fetch's `total_pages` to each page, since only page 1 reports it."""
    page_counts = responses.filter(F.col("page") == 1).select("fetch_id", "total_pages")
    return salted_join(
        responses.drop("total_pages"),
        page_counts,
        "fetch_id",
        "left",
        spread_by=["page"],
    )


def _is_expected_response() -> Column:
    return F.isnotnull("page_id") & F.col("page").between(1, F.col("total_pages"))


def filter_expected_responses(responses: DataFrame) -> DataFrame:
    """Return the responses for pages 1 to the fetch's `total_pages`. Pages beyond that are ignored."""
    return _with_total_pages(responses).filter(_is_expected_response())


def fetch_status(responses: DataFrame) -> DataFrame:
    """Return one row per fetch. `completed_at` and `orders` are null until every expected page has a response."""
    is_expected = _is_expected_response()
    missing_count = F.max("total_pages") - F.count_if(is_expected)
    by_fetch = _with_total_pages(responses).groupBy("fetch_id")
    return by_fetch.agg(
        F.sum("landings").alias("landings"),
        F.max("total_pages").alias("total_pages"),
        missing_count.cast("int").alias("missing_pages"),
        F.when(
            missing_count == 0, F.max(F.when(is_expected, F.col("landed_at")))
        ).alias("completed_at"),
        F.when(
            missing_count == 0, F.sum(F.when(is_expected, F.col("order_count")))
        ).alias("orders"),
    )


def find_first_missing_pages(responses: DataFrame) -> DataFrame:
    """Return each fetch's first page without a response, which is either page 1 or follows a received page."""
    received_pages = responses.filter(F.isnotnull("page_id") & (F.col("page") >= 1))
    candidate_pages = received_pages.select(
        "fetch_id", (F.col("page").cast("bigint") + 1).alias("page")
    ).unionByName(responses.select("fetch_id", F.lit(1).alias("page")).distinct())
    missing_pages = candidate_pages.join(received_pages, PAGE_KEY, "left_anti")
    return missing_pages.groupBy("fetch_id").agg(
        F.min("page").alias("first_failed_page")
    )


def split_fetches_by_completeness(
    decoded_pages: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the response `page_id`s of complete fetches, and the incomplete fetches with their `first_failed_page`."""
    responses = checkpoint(page_answers(decoded_pages))
    status = checkpoint(fetch_status(responses))
    is_complete = F.col("missing_pages").eqNullSafe(0)

    complete = status.filter(is_complete)
    complete_pages = salted_join(
        filter_expected_responses(responses),
        complete,
        "fetch_id",
        "left_semi",
        spread_by=["page"],
    )
    incomplete = status.filter(~is_complete).join(
        find_first_missing_pages(responses), "fetch_id"
    )
    first_failed = F.when(F.isnull("total_pages"), 1).otherwise(
        F.col("first_failed_page")
    )
    return (
        complete_pages.select("page_id"),
        incomplete.select(
            "fetch_id",
            "total_pages",
            "missing_pages",
            first_failed.alias("first_failed_page"),
        ),
    )
