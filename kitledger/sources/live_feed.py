"""Fetch date windows from the paginated live feed in parallel and write the pages to the landing table."""

from datetime import date

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitledger.operators.fetches import PAGE_KEY, fetch_status, page_answers
from kitledger.operators.keys import build_key_prefilter
from kitledger.operators.ordered import with_row_numbers
from kitledger.operators.pages import decode_pages
from kitledger.operators.skew import repartition_across_tasks
from kitledger.schemas import ORDER_PAGES
from kitledger.scratch import checkpoint
from kitledger.sources import feed_client
from kitledger.sources.feed_client import PageFetcher, PageRequest
from kitledger.sources.table import Table

# Serialize the client module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(feed_client)

DEFAULT_CONNECTIONS = 8
# Date ordinals fit in this many bits until the year 5742.
DAY_BITS = 21
PAGES_PER_CHUNK = 10_000


def build_fetches(windows: DataFrame, run_date: date) -> DataFrame:
    """Return one fetch per window, with a deterministic `fetch_id`.

    The ID bit-packs the run date, window start and window end, so a rerun resumes the same fetch.
    """
    fetch_id = F.lit(run_date.toordinal()).cast("bigint")
    for bound in ("batch_start", "batch_end"):
        fetch_id = (
            F.shiftleft(fetch_id, DAY_BITS)
            + F.unix_date(bound)
            + date(1970, 1, 1).toordinal()
        )
    return windows.withColumn("fetch_id", fetch_id)


def land_pages(
    fetches: DataFrame,
    fetcher: PageFetcher,
    landing_table: Table,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Ingest all pages of `fetches` (fetch_id, batch_start, batch_end) and return each fetch's status.

    Page 1 of every fetch is requested first to get the page count. The remaining requests are partitioned by
    page, so a large window is spread across all `connections`, which also caps the load on the platform.
    Pages that already have a readable response are skipped, so a rerun retries only the failures.
    """
    fetches = checkpoint(fetches.select("fetch_id", "batch_start", "batch_end"))
    prefilter_by_fetch_id = build_key_prefilter(fetches, ["fetch_id"])

    def get_responses(pages: DataFrame) -> DataFrame:
        return page_answers(decode_pages(prefilter_by_fetch_id(pages)))

    def fetch_missing_pages(requests: DataFrame, responses: DataFrame) -> None:
        pending = requests.join(
            responses.filter(F.isnotnull("page_id")), PAGE_KEY, "left_anti"
        )
        numbered = with_row_numbers(
            pending, PAGE_KEY, "page_id", after=landing_table.highest("page_id")
        )
        partitioned = numbered.repartition(connections, *PAGE_KEY).sortWithinPartitions(
            *PAGE_KEY
        )
        landing_table.append(
            partitioned.select(*PageRequest._fields).mapInArrow(fetcher, ORDER_PAGES)
        )

    is_first_page = F.col("page") == 1
    fetch_missing_pages(
        fetches.withColumn("page", F.lit(1)),
        get_responses(landing_table.read().filter(is_first_page)),
    )

    responses = checkpoint(get_responses(landing_table.read()))
    multi_page_fetches = responses.filter(
        is_first_page & (F.col("total_pages") > 1)
    ).join(fetches, "fetch_id")
    fetch_missing_pages(_build_remaining_page_requests(multi_page_fetches), responses)
    return fetches.join(
        fetch_status(checkpoint(get_responses(landing_table.read()))), "fetch_id"
    )


def _build_remaining_page_requests(fetches: DataFrame) -> DataFrame:
    """Build one request per page from 2 to `total_pages`, in chunks so that no single task generates them all."""
    last_page = F.col("total_pages").cast("bigint")
    chunks = fetches.withColumn(
        "first", F.explode(F.sequence(F.lit(2), last_page, F.lit(PAGES_PER_CHUNK)))
    )
    pages = F.sequence(
        "first", F.least(F.col("first") + PAGES_PER_CHUNK - 1, last_page)
    ).cast("array<int>")
    repartitioned = repartition_across_tasks(chunks, "fetch_id", "first")
    return repartitioned.select(
        "fetch_id", "batch_start", "batch_end", F.explode(pages).alias("page")
    )
