"""Streaming jobs over staged customers and lines. None uses a watermark, since batch windows may arrive years late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kitledger.operators.constraints import (
    rejects,
    validate_rows,
    filter_valid_rows,
    with_missing_as_null,
)
from kitledger.operators.customers import deduplicate_customer_candidates
from kitledger.operators.keys import filter_new_rows, first_per_key
from kitledger.operators.lines import with_row_sequence
from kitledger.operators.skew import salted_join
from kitledger.plans.loading import write_unless_empty
from kitledger.rules import CUSTOMER_RULES
from kitledger.schemas import (
    BIGINT,
    DAY,
    INT,
    LINE_KEY,
    STAGED_CUSTOMERS,
    STAGED_LINES,
    TEXT,
    columns,
)
from kitledger.scratch import checkpoint, new_scratch_path
from kitledger.sources.datasets import read_table
from kitledger.sources.table import Table
from kitledger.sources.warehouse import rejects_table
from kitledger.streaming.replay import replay
from kitledger.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_inbox_stream,
    start,
)

CURRENT_CUSTOMERS_SCHEMA = columns(
    cpf=TEXT,
    name=TEXT,
    email=TEXT,
    phone=TEXT,
    batch_start=DAY,
    first_batch=DAY,
    rows_seen=BIGINT,
)
PENDING_LINES_SCHEMA = columns(
    row_id=BIGINT,
    batch_start=DAY,
    order_id=BIGINT,
    item_pos=INT,
    kit_sku=TEXT,
    cpf=TEXT,
)
RELEASED_LINES_SCHEMA = columns(
    PENDING_LINES_SCHEMA, customer_row_id=BIGINT, name=TEXT, email=TEXT
)
WINDOW_CUSTOMERS_SCHEMA = columns(
    batch_start=DAY, cpf=TEXT, customer_row_id=BIGINT, name=TEXT, email=TEXT
)
WINDOW_CUSTOMER_KEY = ("batch_start", "cpf")


def current_customers_table(spark: SparkSession, base_dir: str) -> Table:
    return Table(
        spark, f"{base_dir}/current_customers", CURRENT_CUSTOMERS_SCHEMA, ("cpf",)
    )


def start_customer_upsert(
    spark: SparkSession,
    inbox: str,
    base_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Upsert the latest contact details per CPF by batch window date, so late data never overwrites newer data.

    One query keeps the latest record per CPF in Spark's state store; a second writes the rejected rows.
    """
    customer_stream = with_missing_as_null(
        read_inbox_stream(spark, inbox, STAGED_CUSTOMERS, trigger)
    )
    validated_df = validate_rows(with_row_sequence(customer_stream), CUSTOMER_RULES)
    latest_df = deduplicate_customer_candidates(
        filter_valid_rows(validated_df)
    ).withColumn("first_batch", F.col("first_seen.batch_start"))
    rejected_df = rejects(validated_df, "customers", ["cpf"], F.col("seq"))

    def upsert_batch(updates_df: DataFrame, label: str) -> None:
        # Materialize the batch: Spark commits state only when it is evaluated, which a skipped write would not do.
        current_customers_table(spark, base_dir).upsert(checkpoint(updates_df), label)

    return [
        start(
            latest_df,
            upsert_batch,
            f"{base_dir}/checkpoints/current_customers",
            "update",
        ),
        start(
            rejected_df,
            rejects_table(spark, base_dir).append,
            f"{base_dir}/checkpoints/rejected_customers",
        ),
    ]


def deduplicated_lines_table(spark: SparkSession, base_dir: str) -> Table:
    return Table(spark, f"{base_dir}/passed_lines", STAGED_LINES, LINE_KEY)


def quarantined_lines_table(spark: SparkSession, base_dir: str) -> Table:
    return Table(spark, f"{base_dir}/quarantined_lines", STAGED_LINES, ("row_id",))


def start_line_dedup(
    spark: SparkSession,
    inbox: str,
    base_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Deduplicate lines on (order_id, item_pos), keeping the first, and quarantine those with a null `order_id`.

    Lines must arrive in `row_id` order. Duplicates are detected against the output table, which avoids
    keeping a second copy of every key in a state store.
    """

    def deduplicate_batch(lines_df: DataFrame, label: str) -> None:
        valid_df = lines_df.filter(F.isnotnull("order_id"))
        deduplicated_lines_table(spark, base_dir).insert_absent(
            first_per_key(valid_df, LINE_KEY, ["row_id"]), label
        )
        quarantined_lines_table(spark, base_dir).append(
            lines_df.filter(F.isnull("order_id")), label
        )

    line_stream = with_missing_as_null(
        read_inbox_stream(spark, inbox, STAGED_LINES, trigger)
    )
    return [
        start(line_stream, deduplicate_batch, f"{base_dir}/checkpoints/passed_lines")
    ]


def released_lines_table(spark: SparkSession, base_dir: str) -> Table:
    return Table(
        spark, f"{base_dir}/released_lines", RELEASED_LINES_SCHEMA, ("row_id",)
    )


def start_line_customer_join(
    spark: SparkSession,
    line_inbox: str,
    customer_inbox: str,
    base_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Join each line to the first customer row with the same batch window and CPF, once that row arrives.

    Each stream must arrive in `row_id` order, but either may lag by any amount, so a stream-stream join
    would have to keep every line in state. Instead, unmatched lines are appended to a pending table that is
    checked only when a join key gets its first customer row. Each line is emitted once and never rewritten.
    """
    customers_table = Table(
        spark,
        f"{base_dir}/window_customers",
        WINDOW_CUSTOMERS_SCHEMA,
        WINDOW_CUSTOMER_KEY,
    )
    pending_table = Table(
        spark, f"{base_dir}/waiting_lines", PENDING_LINES_SCHEMA, WINDOW_CUSTOMER_KEY
    )

    def join_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = checkpoint(batch_df)
        existing_customers_df = customers_table.matching(batch_df, before=label)
        customers_df = batch_df.filter(F.isnull("row_id")).select(
            *WINDOW_CUSTOMERS_SCHEMA.names
        )
        deduped_customers_df = first_per_key(
            customers_df, WINDOW_CUSTOMER_KEY, ["customer_row_id"]
        )
        new_customers_df = checkpoint(
            filter_new_rows(
                deduped_customers_df, existing_customers_df, WINDOW_CUSTOMER_KEY
            )
        )

        lines_df = batch_df.filter(F.isnotnull("row_id")).select(
            *PENDING_LINES_SCHEMA.names
        )
        new_lines_df = salted_join(
            lines_df,
            existing_customers_df.unionByName(new_customers_df),
            WINDOW_CUSTOMER_KEY,
            "left",
            spread_by=["row_id"],
        )
        pending_df = pending_table.matching(new_customers_df, before=label)
        matched_pending_df = salted_join(
            pending_df,
            new_customers_df,
            WINDOW_CUSTOMER_KEY,
            "inner",
            spread_by=["row_id"],
        )
        joined_df = checkpoint(new_lines_df.unionByName(matched_pending_df))
        has_customer = F.isnotnull("customer_row_id")
        write_unless_empty(customers_table.append, new_customers_df, label)
        write_unless_empty(
            released_lines_table(spark, base_dir).append,
            joined_df.filter(has_customer),
            label,
        )
        write_unless_empty(pending_table.append, joined_df.filter(~has_customer), label)

    line_stream = read_inbox_stream(spark, line_inbox, STAGED_LINES, trigger).select(
        *PENDING_LINES_SCHEMA.names
    )
    customer_stream = read_inbox_stream(
        spark, customer_inbox, STAGED_CUSTOMERS, trigger
    )
    customer_stream = customer_stream.withColumnRenamed(
        "row_id", "customer_row_id"
    ).select(*WINDOW_CUSTOMERS_SCHEMA.names)
    combined_stream = with_missing_as_null(
        line_stream.unionByName(customer_stream, allowMissingColumns=True)
    )
    return [
        start(
            combined_stream.filter(F.isnotnull("cpf")),
            join_batch,
            f"{base_dir}/checkpoints/released_lines",
        )
    ]


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the staged customers and return the latest contact details for each CPF."""
    base_dir = output_dir or new_scratch_path(spark, "stream")
    inbox = f"{base_dir}/inbox"
    history_by_inbox = {inbox: read_table(spark, data_dir, "staged_customers")}
    replay(
        history_by_inbox,
        "row_id",
        lambda: start_customer_upsert(spark, inbox, base_dir),
    )
    return current_customers_table(spark, base_dir).read()


def stream_line_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the staged lines and return them deduplicated on (order_id, item_pos)."""
    base_dir = output_dir or new_scratch_path(spark, "stream")
    inbox = f"{base_dir}/inbox"
    history_by_inbox = {inbox: read_table(spark, data_dir, "staged_lines")}
    replay(history_by_inbox, "row_id", lambda: start_line_dedup(spark, inbox, base_dir))
    deduped_df = deduplicated_lines_table(spark, base_dir).read()
    return deduped_df.select(
        *LINE_KEY,
        "row_id",
        "batch_start",
        "cpf",
        "order_date",
        "kit_sku",
        "quantity",
        "total_value",
    )


def stream_lines_with_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the staged line and customer streams and return the lines with a matching customer."""
    base_dir = output_dir or new_scratch_path(spark, "stream")
    line_inbox = f"{base_dir}/line_inbox"
    customer_inbox = f"{base_dir}/customer_inbox"
    history_by_inbox = {
        line_inbox: read_table(spark, data_dir, "staged_lines"),
        customer_inbox: read_table(spark, data_dir, "staged_customers"),
    }
    replay(
        history_by_inbox,
        "row_id",
        lambda: start_line_customer_join(spark, line_inbox, customer_inbox, base_dir),
    )
    return released_lines_table(spark, base_dir).read()
