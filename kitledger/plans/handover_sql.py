"""DuckDB SQL for the expected checksums of the published window files."""

from kitledger.schemas import (
    CUSTOMER_FILE_COLUMNS,
    ORDER_FILE_COLUMNS,
    RESOLVED_FILE_COLUMNS,
)
from kitledger.sql_fragments import (
    CLEANED_CUSTOMERS_CTE,
    CLEANED_LINES_CTE,
    WINDOW_LABEL_EXPR,
    union_all,
)


def _file_checksums_sql(
    kind: str, name_template: str, source_table: str, header: tuple[str, ...]
) -> str:
    return f"""
SELECT printf('{name_template}', label) AS file_name, '{kind}' AS kind, '{",".join(header)}' AS header,
    count(number) AS records, coalesce(sum(empty), 0)::BIGINT AS empty_cells,
    coalesce(sum(size), 0)::BIGINT AS text_length, coalesce(sum(size * number), 0)::BIGINT AS ordered_length
FROM windows LEFT JOIN (
    SELECT {WINDOW_LABEL_EXPR} AS label, row_number() OVER (PARTITION BY batch_start, batch_end ORDER BY row_id) AS number,
        length(concat({", ".join(header)})) AS size, {" + ".join(f"({column} IS NULL)::INT" for column in header)} AS empty
    FROM {source_table}) USING (label)
GROUP BY label"""


FILE_CHECKSUM_QUERIES = (
    _file_checksums_sql(
        "customers", "customers_%s.csv", "customer_cells", CUSTOMER_FILE_COLUMNS
    ),
    _file_checksums_sql("orders", "orders_%s.csv", "line_cells", ORDER_FILE_COLUMNS),
    _file_checksums_sql(
        "resolved", "orders_%s_processed.csv", "resolved", RESOLVED_FILE_COLUMNS
    ),
)

PUBLISH_WINDOW_FILES_SQL = f"""
WITH {CLEANED_CUSTOMERS_CTE}, {CLEANED_LINES_CTE},
windows AS (SELECT {WINDOW_LABEL_EXPR} AS label FROM staged_customers UNION SELECT {WINDOW_LABEL_EXPR} FROM staged_lines),
resolved AS (SELECT *, (SELECT min(id) FROM wh_customers c WHERE c.cpf = l.cpf) AS customer_id FROM line_cells l)
{union_all(FILE_CHECKSUM_QUERIES)}"""
