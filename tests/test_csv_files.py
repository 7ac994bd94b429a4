import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kitledger import filesystem
from kitledger.functions.text import MISSING_MARKERS
from kitledger.plans.extracts import stage_customers, stage_lines
from kitledger.plans.handover import publish_window_files
from kitledger.plans.imports import append_resolved_files, import_customer_files
from kitledger.schemas import (
    CSV_FILES,
    CUSTOMER_FILE_COLUMNS,
    ORDER_PAGES,
    RESOLVED_FILE_COLUMNS,
)
from kitledger.sources import staging
from kitledger.sources.delivered import (
    CUSTOMER_FILE_LAYOUT,
    KIT_TAB_LAYOUT,
    parse_files,
)
from kitledger.sources.named_files import write_named_files
from kitledger.sources.warehouse import Warehouse
from tests.builders import (
    WEEK_1,
    WEEK_2,
    make_data_dir,
    make_df,
    order,
    page,
    collect_sorted,
    make_staged_customer,
    make_staged_line,
)

CELL_STRATEGY = st.text(alphabet='a0 ,"\r\n\\é🎁', max_size=6)
CSV_FILE_STRATEGY = st.tuples(
    st.lists(st.lists(CELL_STRATEGY, max_size=6), max_size=6),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)


def to_csv_text(records, line_ending="\n", quoting=csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(records)
    return buffer.getvalue()


def parse_csv_texts(spark, layout, *texts: str):
    files = [
        (file_id, layout.kind, "any.csv", text) for file_id, text in enumerate(texts)
    ]
    return parse_files(make_df(spark, CSV_FILES, files), layout)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(files=st.lists(CSV_FILE_STRATEGY, min_size=15, max_size=15))
def test_parses_arbitrary_csv_writer_output(spark, files):
    expected = [
        (
            file_id,
            position,
            *[
                None if cell in MISSING_MARKERS else cell
                for cell in [*cells, "", "", ""][:4]
            ],
        )
        for file_id, (records, _, _) in enumerate(files)
        for position, cells in enumerate(filter(None, records))
        if len(cells) <= 4
    ]
    texts = [
        to_csv_text([CUSTOMER_FILE_COLUMNS, *records], ending, quoting)
        for records, ending, quoting in files
    ]
    valid_df = parse_csv_texts(spark, CUSTOMER_FILE_LAYOUT, *texts).filter(
        "reason IS NULL"
    )
    assert (
        collect_sorted(valid_df, "file_id", "record_pos", *CUSTOMER_FILE_COLUMNS)
        == expected
    )


def test_large_cell_is_not_truncated(spark):
    name = 'say "hi",\n' * 100_000
    assert (
        parse_csv_texts(
            spark, CUSTOMER_FILE_LAYOUT, to_csv_text([CUSTOMER_FILE_COLUMNS, [name]])
        )
        .first()
        .name
        == name
    )


def test_uses_leftmost_matching_header(spark):
    text = "\N{BYTE ORDER MARK}Kits Descrição,SKU dos Componentes,SKU antigo,SKU,Descrição,SKU\nn,2 A,old,007,x,y"
    assert collect_sorted(
        parse_csv_texts(spark, KIT_TAB_LAYOUT, text), "sku", "name", "kit_composition"
    ) == [("007", "n", "2 A")]


def test_drop_folder_import_quarantines_malformed_records_and_files(spark, tmp_path):
    files = {
        "a/customers_2021-02-01_to_2021-02-07.csv": "cpf,email,phone,name\r\n001,e,, Ana \r\n1,2,3,4,\r\n002\r\n",
        "b/customers_2021-02-01_to_2021-02-07.csv": "name,phone,email,documento\nx,y,z,1\n",
        "b/kits_alfa.csv": "SKU\n",
    }
    for name, text in files.items():
        (tmp_path / "csv_files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "csv_files" / name).write_bytes(text.encode())

    records = import_customer_files(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_sorted(
        records, "file_id", "record_pos", "batch_end", "name", "cpf"
    ) == [
        (1, 0, date(2021, 2, 7), " Ana ", "001"),
        (1, 2, date(2021, 2, 7), None, "002"),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "outcome=quarantined"))
    assert collect_sorted(
        quarantined_df, "file_id", "record_pos", "reason", "raw_text"
    ) == [
        (1, 1, "too_many_cells", "1,2,3,4,"),
        (2, None, "missing_header", "name,phone,email,documento\nx,y,z,1\n"),
    ]


def test_append_resolved_files_keeps_duplicates_and_rejects_invalid_customer_ids(
    spark, tmp_path
):
    lines = [
        make_staged_line(0, 5, customer_id=customer_id)
        for customer_id in ("1", "1", "2", "1.0")
    ]
    text = to_csv_text(
        [
            RESOLVED_FILE_COLUMNS,
            *[map(line.get, RESOLVED_FILE_COLUMNS) for line in lines],
        ]
    )
    data_dir = make_data_dir(
        tmp_path,
        csv_files=[(1, "resolved", "x.csv", text)],
        wh_customers=[(1, "Ana", "a@example.com", "001", None)],
    )
    append_resolved_files(spark, data_dir, str(tmp_path / "out"))
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    assert collect_sorted(warehouse.orders.read(), "id", "order_id", "item_pos") == [
        (1, 5, 0),
        (2, 5, 1),
    ]
    assert collect_sorted(warehouse.kits.read()) == [("KIT1", "")]
    assert collect_sorted(warehouse.rejects.read(), "raw_value", "rule") == [
        ("1.0", "unreadable"),
        ("2", "unknown_customer"),
    ]


def test_staged_files_are_standard_csv_and_preserve_special_characters(spark, tmp_path):
    names = [
        ' Zé, "o" Fictício ',
        "two\nlines",
        "two\r\nlines",
        "old\rbreak",
        "back\\slash",
        "#first",
    ]
    orders = [order(1, cpf=f"00{index}", name=name) for index, name in enumerate(names)]
    stage_customers(make_df(spark, ORDER_PAGES, [page(1, orders)]), str(tmp_path))

    (csv_path,) = tmp_path.glob(
        "customers/*/batch_label=2021-02-01_to_2021-02-07/*.csv"
    )
    with csv_path.open(newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    expected = [(f"00{index}", name) for index, name in enumerate(names)]
    assert header == ["name", "phone", "email", "cpf"]
    assert sorted((record[3], record[0]) for record in records) == expected
    staged_df = staging.read_windows(
        spark, str(tmp_path / "customers"), staging.CUSTOMER_FILE_SCHEMA
    )
    assert collect_sorted(staged_df, "cpf", "name") == expected


def test_restaging_overwrites_only_affected_windows(spark, tmp_path):
    initial_pages = [
        page(1, [order(1, cpf="001")]),
        page(2, [order(2, WEEK_2, cpf="002")], WEEK_2),
    ]
    stage_customers(make_df(spark, ORDER_PAGES, initial_pages), str(tmp_path))
    stage_customers(
        make_df(spark, ORDER_PAGES, [page(3, [order(3, WEEK_2, cpf="003")], WEEK_2)]),
        str(tmp_path),
    )
    staged_df = staging.read_windows(
        spark, str(tmp_path / "customers"), staging.CUSTOMER_FILE_SCHEMA
    )
    assert collect_sorted(staged_df, "batch_start", "cpf") == [
        (WEEK_1, "001"),
        (WEEK_2, "003"),
    ]


def test_read_fails_on_staged_file_with_reordered_columns(spark, tmp_path):
    stage_customers(make_df(spark, ORDER_PAGES, [page(1, [order(1)])]), str(tmp_path))
    (partition_dir,) = tmp_path.glob("customers/*/batch_label=*")
    (partition_dir / "edited.csv").write_text(
        "name,email,cpf,phone\nAna,a@example.com,001,002\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        staging.read_windows(
            spark, str(tmp_path / "customers"), staging.CUSTOMER_FILE_SCHEMA
        ).collect()


def test_files_from_table_and_drop_folder_are_all_imported_or_quarantined(
    spark, tmp_path
):
    text = "name,phone,email,cpf\nAna,,,001\n"
    data_dir = make_data_dir(
        tmp_path,
        csv_files=[(7, "customers", "customers_2021-02-01_to_2021-02-07.csv", text)],
    )
    (tmp_path / "csv_files").mkdir()
    for name in (
        "customers_2021-02-08_to_2021-02-14 (1).csv",
        "customers_latest.CSV",
        "address book.csv",
    ):
        (tmp_path / "csv_files" / name).write_text(text)
    records = import_customer_files(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted(records, "file_id", "batch_start") == [
        (7, WEEK_1),
        (8, None),
        (9, None),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "outcome=quarantined"))
    assert collect_sorted(quarantined_df, "reason", "raw_text") == [
        ("unknown_kind", text)
    ]


@pytest.mark.parametrize(
    ("stage", "kind", "schema"),
    [
        (stage_customers, "customers", staging.CUSTOMER_FILE_SCHEMA),
        (stage_lines, "orders", staging.LINE_FILE_SCHEMA),
    ],
)
def test_restaging_clears_empty_windows_but_preserves_windows_with_failed_pages(
    spark, tmp_path, stage, kind, schema
):
    stage(
        make_df(
            spark,
            ORDER_PAGES,
            [page(1, [order(1)]), page(2, [order(2, WEEK_2)], WEEK_2)],
        ),
        str(tmp_path),
    )
    rerun_pages = [
        page(3, [order(1, alias="cancelled")]),
        page(4, week=WEEK_2, body=""),
    ]
    stage(make_df(spark, ORDER_PAGES, rerun_pages), str(tmp_path))
    assert collect_sorted(
        staging.read_windows(spark, str(tmp_path / kind), schema), "batch_start"
    ) == [(WEEK_2,)]


def test_published_files_have_fixed_names_and_are_replaced_atomically(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "published"
    name = 'Zé, "o"\r\n🎁 '
    first_data_dir = make_data_dir(
        tmp_path / "first",
        staged_customers=[
            make_staged_customer(9, "02", name="NA"),
            make_staged_customer(3, "01", name=name),
        ],
        staged_lines=[
            make_staged_line(1, 5, cpf="01"),
            make_staged_line(2, 6, week=WEEK_2),
        ],
        wh_customers=[(44, "Ana", "a@example.com", "01", None)],
    )

    def read_output(pattern: str) -> list[list[str]]:
        with (output_dir / (pattern % "2021-02-01_to_2021-02-07")).open(
            newline="", encoding="utf-8"
        ) as file:
            return list(csv.reader(file))

    summary_df = publish_window_files(spark, first_data_dir, str(output_dir)).filter(
        "kind = 'customers'"
    )
    assert collect_sorted(summary_df.drop("file_name", "kind", "header")) == [
        (0, 0, 0, 0),
        (2, 3, 28 + 17, 28 + 2 * 17),
    ]
    assert read_output("customers_%s.csv")[1:] == [
        [name, "", "one@example.com", "01"],
        ["", "", "one@example.com", "02"],
    ]
    assert [record[-1] for record in read_output("orders_%s_processed.csv")] == [
        "customer_id",
        "44",
    ]

    second_data_dir = make_data_dir(
        tmp_path / "second", staged_customers=[make_staged_customer(1)]
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(
            "kitledger.plans.handover.csv_record", lambda _: F.raise_error("disk full")
        )
        publish_window_files(spark, second_data_dir, str(output_dir))
    assert len(read_output("orders_%s.csv")) == 2
    assert publish_window_files(spark, second_data_dir, str(output_dir)).count() == 3
    assert len(read_output("orders_%s.csv")) == 1
    assert len(list(output_dir.glob("[!.]*"))) == 6


def test_large_file_is_written_in_parallel_and_merged_in_order(
    spark, tmp_path, monkeypatch
):
    large_file_rows = [
        ("large.csv", position, f"é{position}") for position in reversed(range(3000))
    ]
    rows = [
        *large_file_rows,
        ("large.csv", None, "header"),
        ("small.csv", 1, "only"),
        ("small.csv", None, "header"),
    ]
    original_glob, part_files = filesystem.glob, []

    def glob_spy(*args) -> list[str]:
        paths = original_glob(*args)
        part_files.extend(paths)
        return paths

    monkeypatch.setattr(filesystem, "glob", glob_spy)
    write_named_files(
        make_df(spark, "file_name string, position bigint, record string", rows),
        str(tmp_path),
    )
    assert sum("large.csv" in path for path in part_files) > 4
    assert {
        file.name: file.read_text(encoding="utf-8").splitlines()
        for file in tmp_path.glob("[!.]*")
    } == {
        "large.csv": ["header", *(f"é{position}" for position in range(3000))],
        "small.csv": ["header", "only"],
    }
