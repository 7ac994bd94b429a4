"""Tests for reconciling stored orders with their latest version in the feed. All customer data is synthetic."""

import pytest

from kitledger.plans.corrections import (
    correct_orders,
    superseded_lines_table,
    uncorrected_orders_table,
)
from kitledger.plans.integrity import verify
from kitledger.schemas import CUSTOMERS, KITS, ORDER_LINES, ORDER_PAGES
from tests.builders import make_df, order, page, collect_sorted, make_stored_line
from tests.interruptions import stopped_before_writing

STORED_AMOUNTS = dict(value_products=110, shipment_cost=0, value_discount=None)
STORED_LINE_KEYS = [
    (1, 0),
    (1, 1),
    (2, 0),
    (2, 0),
    (2, 1),
    (3, 0),
    (4, 0),
    (5, 0),
    (6, 0),
    (7, 0),
    (None, 0),
]
PAGES = [
    page(1, [order(1), order(3, alias="cancelled"), order(99)]),
    page(
        2,
        [
            order(1, alias="cancelled"),
            order(2, items=[("NEW", 4)]),
            order(3, items=[("KIT1", 1), ("MORE", 2)], **STORED_AMOUNTS),
            order(4, alias="cancelled", cpf="someone else"),
            order(5, alias="refunded"),
            order(6, items=()),
            order(7, items=[("KIT1", 5), ("KIT1", 0)]),
        ],
    ),
]


@pytest.mark.parametrize("stop_at", ["wh_kits", "wh_order_lines"])
def test_retry_after_interruption_applies_each_correction_exactly_once(
    spark, warehouse, stop_at
):
    lines = [
        make_stored_line(line_id, *line_key)
        for line_id, line_key in enumerate(STORED_LINE_KEYS, start=1)
    ]
    warehouse.customers.replace(
        make_df(spark, CUSTOMERS, [(1, "Ana", "a@example.com", "00000000001", None)])
    )
    warehouse.kits.append(make_df(spark, KITS, [("KIT1", "One")]))
    warehouse.orders.append(make_df(spark, ORDER_LINES, lines))
    pages = make_df(spark, ORDER_PAGES, PAGES)
    with stopped_before_writing(stop_at):
        correct_orders(warehouse, pages)

    assert collect_sorted(
        correct_orders(warehouse, pages), "id", "action", "kit_sku", "quantity"
    ) == [
        (1, "removed", "KIT1", 1),
        (2, "removed", "KIT1", 1),
        (3, "updated", "NEW", 4),
        (4, "updated", "NEW", 4),
        (5, "removed", "KIT1", 1),
        (12, "added", "MORE", 2),
    ]
    assert correct_orders(warehouse, pages).isEmpty()
    verify(warehouse)
    unchanged = dict.fromkeys(range(6, 12), 1)
    assert dict(collect_sorted(warehouse.orders.read(), "id", "quantity")) == {
        3: 4,
        4: 4,
        **unchanged,
        12: 2,
    }
    assert collect_sorted(
        superseded_lines_table(warehouse).read(), "id", "kit_sku"
    ) == [(n, "KIT1") for n in range(1, 6)]
    skip_reasons = dict(
        collect_sorted(
            uncorrected_orders_table(warehouse).read(), "order_id", "verdict"
        )
    )
    assert skip_reasons == {
        4: "other_cpf",
        5: "other_alias",
        6: "no_lines",
        7: "broken_rule",
    }
