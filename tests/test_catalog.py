import pytest

from kitledger.operators import catalog
from kitledger.plans.catalog_loads import catalog_load, load_catalog
from kitledger.plans.loading import RejectedRowsError
from kitledger.schemas import KIT_SHEET, PRODUCT_SHEET
from kitledger.sources.warehouse import Warehouse
from tests.builders import make_data_dir, make_df, collect_sorted
from tests.interruptions import snapshot_warehouse, stopped_before_writing

# Maps each raw token to its expected (component SKU, quantity, candidate SKU, violated rule).
TOKEN_PARSE_CASES = {
    "2 ABC": ("ABC", 2, "ABC", None),
    "ABC": ("ABC", 1, "ABC", None),
    "2 AB C": ("ABC", 2, "ABC", None),
    "12 ABC": ("ABC", 12, "2ABC", None),
    "2ABC": ("2ABC", 1, "ABC", None),
    "2\xa0ABC": ("2\xa0ABC", 1, "ABC", None),
    "1 3DX": ("3DX", 1, "3DX", None),
    "1 007": ("007", 1, "007", None),
    "1 A": ("A", 1, None, None),
    "0 ABC": ("ABC", 0, "ABC", "range"),
    "123": (None, None, "23", "missing_sku"),
    "Kit Azul": ("Azul", None, "KitAzul", "bad_quantity"),
    "2.5 ABC": ("ABC", None, ".5ABC", "bad_quantity"),
    " ": (None, None, None, "empty_token"),
    None: (None, None, None, "missing_composition"),
}

KITS = [
    (1, "alfa", "K1", "First", "0 ABC, 12 ABC, 3 ABC, UNLISTED, 44,"),
    (2, "alfa", "K1", "Second", "ABC"),
    (3, "alfa", "K2", "n" * 301, "ABC"),
    (4, "beta", "OTHER", "Other store", "XYZ"),
]
PRODUCTS = [(1, "alfa", "ABC", "Unit"), (2, "alfa", "NAMELESS", None)]


def load(warehouse: Warehouse, kits=KITS, store="alfa", **options) -> int:
    sheets = make_df(warehouse.spark, KIT_SHEET, kits), make_df(
        warehouse.spark, PRODUCT_SHEET, PRODUCTS
    )
    return load_catalog(warehouse, *sheets, store, **options)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("catalog")))
    load(warehouse)
    return warehouse


def test_parses_composition_tokens(spark):
    sheet = make_df(
        spark,
        KIT_SHEET,
        [(0, "alfa", "K", "Kit", token) for token in TOKEN_PARSE_CASES],
    )
    tokens = catalog.tokenize_compositions(catalog.select_listed_kits(sheet)).collect()
    assert {
        t.typed: (t.product_sku, t.quantity, t.candidate_sku, t.rule) for t in tokens
    } == TOKEN_PARSE_CASES


def test_loads_first_valid_row_per_key(loaded):
    assert collect_sorted(loaded.kits.read()) == [("ABC", "Unit"), ("K1", "First")]
    assert collect_sorted(loaded.products.read()) == [
        ("2ABC", None),
        ("ABC", "Unit"),
        ("UNLISTED", None),
    ]
    assert collect_sorted(loaded.kits_content.read()) == [
        ("ABC", "ABC", 1),
        ("K1", "ABC", 12),
        ("K1", "UNLISTED", 1),
    ]


def test_rejected_rows_and_tokens_are_reported(loaded):
    assert collect_sorted(loaded.rejects.read(), "table_name", "row_key", "rule") == [
        ("kits", "K2", "too_long"),
        ("kits_content", "K1|", "empty_token"),
        ("kits_content", "K1|", "missing_sku"),
        ("kits_content", "K1|ABC", "range"),
        ("kits_content", "K2|ABC", "unknown_parent"),
    ]


@pytest.mark.parametrize("table", ["wh_kits", "wh_kits_content", "rejects"])
def test_retry_after_interrupted_write_matches_clean_load(warehouse, loaded, table):
    with stopped_before_writing(table):
        load(warehouse)
    load(warehouse)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(loaded)


def test_reload_inserts_new_rows_without_updating_existing_rows(warehouse):
    assert load(warehouse, drop_phantoms=True) == 1
    assert (
        load(
            warehouse,
            [(1, "alfa", "K1", "Renamed", "5 ABC"), (2, "alfa", "K3", "New", "2 DEF")],
        )
        == 0
    )
    assert collect_sorted(warehouse.kits.read()) == [
        ("ABC", "Unit"),
        ("K1", "First"),
        ("K3", "New"),
    ]
    assert collect_sorted(warehouse.products.read(), "sku") == [
        ("ABC",),
        ("DEF",),
        ("UNLISTED",),
    ]
    assert ("K1", "ABC", 12) in collect_sorted(warehouse.kits_content.read())


def test_unknown_store_or_strict_mode_rejects_fail_before_any_write(warehouse):
    with pytest.raises(ValueError, match="Unknown store 'Alfa'"):
        load(warehouse, store="Alfa")
    with pytest.raises(RejectedRowsError):
        load(warehouse, strict=True)
    assert not any(snapshot_warehouse(warehouse).values())


def test_loads_catalog_from_exported_csv_tabs(spark, tmp_path):
    files = [
        (
            1,
            "kit_tab",
            "kits_beta.csv",
            'SKU dos Componentes,Kits Beta Descrição,SKU\n"2 007, 3 007",Pair,K1\n',
        ),
        (2, "product_tab", "products_beta.csv", "Descrição,SKU\nUnit,007\n"),
        (3, "product_tab", "products_alfa.csv", "Descrição,SKU\nOther,XYZ\n"),
    ]
    assert collect_sorted(
        catalog_load(
            spark, make_data_dir(tmp_path, csv_files=files), "beta", from_tabs=True
        )
    ) == [
        ("kits", "007", None, "Unit", None),
        ("kits", "K1", None, "Pair", None),
        ("kits_content", "007", "007", None, 1),
        ("kits_content", "K1", "007", None, 2),
        ("products", "007", None, "Unit", None),
    ]
