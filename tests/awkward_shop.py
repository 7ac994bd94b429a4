"""Synthetic shop dataset with skewed keys and edge-case values throughout."""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from kitledger.schemas import (
    CUSTOMER_FILE_COLUMNS,
    ORDER_FILE_COLUMNS,
    RESOLVED_FILE_COLUMNS,
)
from tests.builders import (
    make_data_dir,
    order,
    page,
    make_staged_customer,
    make_staged_line,
    make_stored_line,
)

WEEKS = [
    date(2021, 2, 1),
    date(2023, 12, 25),
    date(2024, 12, 16),
    date(2024, 12, 23),
    date(2024, 12, 23),
]
STORED_CPFS = [f"{number:011d}" for number in range(1, 25)] + [
    "000.000.000-01",
    "000000000-01",
    "sem cpf",
]
CPFS = [
    *STORED_CPFS,
    *[f"{number:011d}" for number in range(50, 70)],
    " 00000000001",
    "1" * 15,
    "NA",
    None,
]
PRODUCTS = ["GIFT", *[f"P{number:02d}" for number in range(12)], "007", "Ç1"]
STORED_KITS = [f"K{number:02d}" for number in range(30)]
SKUS = [*STORED_KITS, "k01", "K01 ", "NEW", "S" * 101, "", None]
TAGS = ["busca", " Busca\xa0", "BUSCA", "É", "é", "", "\t", "null", "🎁", None]
NAMES = ["Ana Fictícia", 'Bia, "a" Fictícia', " Caio\nFictício ", "🎁" * 100]
TOKEN_TEMPLATES = [
    "2 {}",
    "{}",
    "12 {}",
    "2{}",
    "0 {}",
    "-1 {}",
    "+3  {} x",
    "2.5 {}",
    "2\xa0{}",
    "\t1 {}\n",
    "",
    "123",
    "1 A",
]


class RandomDataGenerator(random.Random):
    def hot(self, values: list):
        """Simulate a hot key: return the first value with probability 1/3, otherwise sample uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.06 else default

    def money(self) -> str | None:
        edge_cases = (
            "12,50",
            "-0.004",
            "-1",
            "1.005",
            "99999999.995",
            "1e2",
            " 5",
            "5\n",
            "",
            None,
        )
        return self.mostly(
            f"{self.randrange(5000)}.{self.randrange(100):02d}", *edge_cases
        )

    def quantity(self) -> str | None:
        return self.mostly(
            str(self.randint(1, 4)), "0", "2.5", "+2", "2147483648", "٣", None
        )

    def contact(self) -> dict:
        return {
            "cpf": self.hot(CPFS),
            "name": self.mostly(self.choice(NAMES), "n" * 101, None),
            "email": self.mostly(
                f"{self.randrange(3)}@example.com", "e" * 51, "", None
            ),
            "phone": self.choice(["0011", "0011", "(00) 22", None]),
        }


def _generate_pages(rng: RandomDataGenerator) -> list[dict]:
    def generate_order(week: date):
        items = [(rng.hot(SKUS), rng.quantity()) for _ in range(rng.randrange(4))]
        base_order = order(
            rng.mostly(rng.hot(list(range(90, 260))), None, "7x", "130"),
            week + timedelta(days=rng.choice([-1, 0, 3, 4, 4, 4, 6, 7])),
            items=items,
            alias=rng.choice(["paid"] * 6 + ["cancelled", "PAID", None]),
            value_total=rng.money(),
            value_products=rng.mostly(100.5, 12345678.9, [], {"a": 1}),
            utm_campaign=rng.choice([*TAGS, "{}", 7]),
            payments=rng.choice(
                [[{"name": "Pix"}, {"name": "Boleto"}], [], ["Pix"], {}, None]
            ),
            promocode=rng.choice(
                [{"data": []}, {"data": {}}, {"data": {"code": "X"}}, []]
            ),
            **rng.contact(),
        )
        return rng.mostly(
            base_order, None, 5, [], {}, {**base_order, "transactions": {"data": []}}
        )

    pages = []
    for page_id in rng.sample(range(1, 500), 70):
        week = rng.choice(WEEKS)
        orders = [generate_order(week) for _ in range(rng.randrange(10))]
        page_row = page(page_id, orders, week, rng.choice([1, 2, 2, "3", 0, None]))
        page_row.update(
            fetch_id=rng.hot(list(range(12))), page=rng.choice([1, 1, 2, 3])
        )
        page_row["landed_at"] = datetime(2025, 1, 1, rng.randrange(5), tzinfo=UTC)
        if rng.random() < 0.15:
            valid_body = page_row["body"]
            page_row["body"] = rng.choice(
                [
                    None,
                    " \n",
                    valid_body[:-1],
                    valid_body + "}",
                    "[]",
                    '{"data": {}}',
                    "<html>",
                ]
            )
        pages.append(page_row)
    return pages


def _generate_staged_line(rng: RandomDataGenerator, row_id: int) -> dict:
    return make_staged_line(
        row_id,
        rng.mostly(rng.hot(list(range(100, 200))), None),
        rng.randrange(3),
        rng.choice(WEEKS),
        cpf=rng.hot(CPFS),
        order_date=rng.mostly(
            "2024-02-29 23:59:59.5", "2023-02-29 10:00:00", "2024-01-01", "NaN"
        ),
        kit_sku=rng.hot(SKUS),
        kit_name=rng.choice(["Kit A", "Kit B", "kit a", "k" * 301, "#N/A"]),
        quantity=rng.quantity(),
        total_value=rng.money(),
        coupom_value=rng.money(),
        utm_source=rng.mostly(rng.choice(TAGS), "u" * 301),
    )


def _generate_stored_lines(rng: RandomDataGenerator) -> list[dict]:
    lines = []
    for line_id in rng.sample(range(1, 5_000), 900):
        order_ts = datetime(2023, 12, 31, tzinfo=UTC) + timedelta(
            hours=rng.hot(list(range(25, 7_000, 53)))
        )
        lines.append(
            make_stored_line(
                line_id,
                rng.mostly(rng.hot(list(range(1, 140))), None),
                rng.hot(list(range(6))),
                total=rng.mostly(rng.hot([100, *range(90, 2_500, 70)]), 0, 90_000),
                order_date=order_ts,
                customer_id=3 * rng.hot(list(range(1, len(STORED_CPFS)))),
                kit_sku=rng.mostly(rng.hot(STORED_KITS[:9]), None, "k01"),
                quantity=rng.mostly(rng.randint(1, 3), 2**31 - 1),
                payment_method=rng.choice(["Pix", "Pix ", "", None]),
                total_shipment=Decimal(rng.choice(["0", "9.90", "1500.00"])),
                coupom_value=rng.choice([None, Decimal("0"), Decimal("9.90")]),
                transaction_installments=rng.choice([None, 0, 1, 6, 7]),
                **{
                    name: rng.hot(TAGS)
                    for name in (
                        "coupom_code",
                        "delivery_state",
                        "utm_source",
                        "utm_medium",
                    )
                },
            )
        )
    return lines


def _generate_sheet_row(rng: RandomDataGenerator, row_id: int, skus: list) -> dict:
    tokens = [
        rng.hot(TOKEN_TEMPLATES).format(rng.hot([*PRODUCTS, "UNLISTED"]))
        for _ in range(rng.randint(1, 5))
    ]
    return {
        "row_id": row_id,
        "store": rng.hot(["alfa", "beta", "gama"]),
        "sku": rng.hot(skus),
        "name": rng.choice([*NAMES, "n" * 101, "n" * 301, "NULL"]),
        "kit_composition": rng.mostly(",".join(tokens), None, " ", "n/a"),
    }


def _generate_csv_files(rng: RandomDataGenerator) -> list[dict]:
    def generate_sheet_record() -> dict:
        row = _generate_sheet_row(rng, 0, SKUS)
        return {
            "SKU": row["sku"],
            "Kits Descrição": row["name"],
            "SKU dos Componentes": row["kit_composition"],
        }

    def generate_line_record() -> dict:
        return {
            **_generate_staged_line(rng, 0),
            "customer_id": rng.hot([3, 6, 9, 4, "3.0", None]),
        }

    file_specs = [
        (
            "customers",
            "customers_{}_to_2024-03-03.csv",
            CUSTOMER_FILE_COLUMNS,
            rng.contact,
        ),
        (
            "orders",
            "orders_{}_to_2024-03-03.csv",
            ORDER_FILE_COLUMNS,
            generate_line_record,
        ),
        (
            "resolved",
            "orders_{}_to_2024-03-03_processed.csv",
            RESOLVED_FILE_COLUMNS,
            generate_line_record,
        ),
        (
            "kit_tab",
            "kits_alfa_{}.csv",
            ("SKU", "Kits Descrição", "SKU dos Componentes"),
            generate_sheet_record,
        ),
        (
            "product_tab",
            "products{}.csv",
            ("SKU", "Kits Descrição", "Descrição"),
            generate_sheet_record,
        ),
    ]
    files = []
    for file_id, (kind, name_template, required_columns, generate_record) in enumerate(
        file_specs * 5
    ):
        header = rng.sample(
            [*required_columns, "extra"],
            len(required_columns) + (file_id >= len(file_specs)),
        )
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for _ in range(rng.randrange(15)):
            values = list(map(generate_record().get, header))
            writer.writerow(rng.choice([values] * 9 + [values[:2], [*values, ""], []]))
        file_name = name_template.format(rng.choice(["2024-02-26", "2024-02-30"]))
        files.append(
            (
                file_id,
                kind,
                file_name,
                rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue(),
            )
        )
    return files


def _generate_kit_contents(rng: RandomDataGenerator) -> list[tuple]:
    edges = {
        (kit, rng.hot(PRODUCTS[:7]))
        for kit in STORED_KITS[:1] + STORED_KITS[2:]
        for _ in range(7)
    }
    edges |= {
        ("K20", "K21"),
        ("K21", "K22"),
        ("K20", "K22"),
        ("K25", "K26"),
        ("K26", "K25"),
        ("K24", "K25"),
    }
    return [
        (kit, product, rng.randint(1, 3))
        for kit, product in sorted(edges | {("K00", "K00")})
    ]


def build_edge_case_dataset(data_dir: Path, seed: int = 1) -> str:
    rng = RandomDataGenerator(seed)
    emails = [
        "sem@example.com",
        " SEM@example.com",
        *[f"{number}@example.com" for number in range(60)],
    ]
    phones = [None, "-", *[f"(00) {number}" for number in range(30)]]
    kit_contents = _generate_kit_contents(rng)
    stale_lines = [
        make_stored_line(5_000 + n, 300 + n % 2, n % 3 + 1, customer_id=3)
        for n in range(60)
    ]
    updated_orders = [
        order(300, cpf=STORED_CPFS[0], alias="cancelled"),
        order(301, cpf=STORED_CPFS[0], items=[("K", 2)] * 3),
    ]
    return make_data_dir(
        data_dir,
        order_pages=[*_generate_pages(rng), page(500, updated_orders, WEEKS[0])],
        staged_customers=[
            make_staged_customer(row_id, week=rng.choice(WEEKS), **rng.contact())
            for row_id in range(150)
        ],
        staged_lines=[
            _generate_staged_line(rng, row_id)
            for row_id in rng.sample(range(2_000), 300)
        ],
        kit_sheet=[
            _generate_sheet_row(rng, row_id, [*SKUS, *"ABCDEFGHIJ"])
            for row_id in range(90)
        ],
        product_sheet=[
            _generate_sheet_row(rng, row_id, [*PRODUCTS, "P 1", "A,B", " ", None])
            for row_id in range(50)
        ],
        csv_files=_generate_csv_files(rng),
        wh_customers=[
            (3 * number, rng.choice(NAMES), rng.hot(emails), cpf, rng.hot(phones))
            for number, cpf in enumerate(STORED_CPFS, start=1)
        ],
        wh_products=[
            (sku, rng.choice([*NAMES, None]))
            for sku in sorted({*PRODUCTS[:9], *[edge[1] for edge in kit_contents]})
        ],
        wh_kits=[(sku, rng.choice(["Kit", "Kit", None, ""])) for sku in STORED_KITS]
        + [
            (sku, "")
            for sku in (
                "k01",
                "K02 ",
                "K1",
                "K003",
                "ZZZZ",
                "K0X3",
                "K0X4",
                "K0X5",
                "K0🎁",
            )
        ],
        wh_kits_content=kit_contents,
        wh_order_lines=[*_generate_stored_lines(rng), *stale_lines],
    )
