"""Tests that compare the graph, basket and similarity operators with brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest

from kitledger.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from kitledger.operators.graphs import connected_components, expand_to_leaves
from kitledger.operators.pairs import generate_pairs_within_groups
from kitledger.operators.similarity import find_similar_kits, match_within_one_edit
from kitledger.schemas import KITS_CONTENT
from tests.builders import make_df, collect_sorted


def make_items_df(spark, baskets: list[list[str]]):
    items = [(order_id, kit) for order_id, kits in enumerate(baskets) for kit in kits]
    return make_df(spark, "order_id bigint, kit_sku string", items)


def count_itemsets(baskets: list[list[str]], sizes: range) -> Counter:
    return Counter(
        subset
        for kits in baskets
        for size in sizes
        for subset in combinations(sorted(kits), size)
    )


def test_connected_components_handles_long_shuffled_chains_stars_and_rings(spark):
    ids = random.Random(3).sample(range(10_000), 400)
    chain = ids[:300]
    star = ids[300:380]
    ring = ids[380:]
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star[1:]],
        *pairwise([*ring, ring[0]]),
    ]
    actual = connected_components(
        make_df(
            spark, "high bigint, low bigint", [(max(edge), min(edge)) for edge in edges]
        )
    )
    expected = [
        (node, min(nodes))
        for nodes in (chain, star, ring)
        for node in nodes
        if node != min(nodes)
    ]
    assert collect_sorted(actual) == sorted(expected)


def test_nested_kit_quantities_multiply_along_paths_and_sum_across_paths(spark):
    edges = [
        ("TOP", "MID", 2),
        ("TOP", "P", 1),
        ("MID", "LOW", 3),
        ("MID", "P", 5),
        ("LOW", "P", 7),
        ("P", "P", 1),
    ]
    assert collect_sorted(expand_to_leaves(make_df(spark, KITS_CONTENT, edges))) == [
        ("LOW", "P", 7, 1, False),
        ("MID", "P", 26, 2, False),
        ("TOP", "P", 53, 3, False),
    ]


def test_expansion_returns_null_on_overflow_and_flags_only_kits_reaching_cycles(spark):
    chain = [(f"L{level + 1}", f"L{level}", 2) for level in range(70)]
    cycle = [
        ("A", "B", 1),
        ("B", "C", 1),
        ("C", "A", 1),
        ("ABOVE", "A", 1),
        ("ABOVE", "L3", 1),
    ]
    expanded = collect_sorted(
        expand_to_leaves(make_df(spark, KITS_CONTENT, chain + cycle))
    )
    assert set(expanded) == {
        *[
            (f"L{depth}", "L0", 2**depth if depth < 63 else None, depth, False)
            for depth in range(1, 71)
        ],
        *[(kit, None, None, None, True) for kit in ("A", "B", "C", "ABOVE")],
    }
    assert len(expanded) == 74


def test_generates_each_pair_once_when_group_exceeds_chunk_size(spark):
    baskets = [[f"K{index:02d}" for index in range(size)] for size in (1, 3, 40)]
    expected = [
        (order_id, *pair)
        for order_id, kits in enumerate(baskets)
        for pair in combinations(kits, 2)
    ]
    assert (
        collect_sorted(
            generate_pairs_within_groups(
                make_items_df(spark, baskets), "order_id", "kit_sku", size=6
            )
        )
        == expected
    )


@pytest.mark.parametrize("large_basket", [3, 100])
def test_frequent_pairs_are_exact_regardless_of_large_basket_threshold(
    spark, large_basket
):
    rng = random.Random(5)
    kits = [f"K{index:02d}" for index in range(30)]
    baskets = [
        rng.sample(kits, size)
        for size in [30, 25, 25, 12, 8] + [rng.randint(1, 5) for _ in range(60)]
    ]
    expected = sorted(
        (*pair, n) for pair, n in count_itemsets(baskets, range(2, 3)).items() if n >= 3
    )
    assert (
        collect_sorted(
            find_frequent_pairs(make_items_df(spark, baskets), 3, large_basket)
        )
        == expected
    )


@pytest.mark.parametrize("large_basket", [3, 100])
def test_frequent_itemsets_have_no_size_limit(spark, large_basket):
    rng, kits = random.Random(9), list("ABCDEFGHIJ")
    baskets = (
        [rng.sample(kits, rng.randint(1, 6)) for _ in range(80)]
        + [kits[:7]] * 3
        + [kits]
    )
    expected = sorted(
        (list(subset), n)
        for subset, n in count_itemsets(baskets, range(1, 11)).items()
        if n >= 4
    )
    assert max(len(subset) for subset, _ in expected) == 7
    assert (
        collect_sorted(
            find_frequent_itemsets(make_items_df(spark, baskets), 4, large_basket)
        )
        == expected
    )


def test_finds_all_kit_pairs_meeting_jaccard_threshold(spark):
    rng = random.Random(2)
    products = [f"P{index}" for index in range(11)]
    kits = {
        f"K{index:03d}": {"GIFT", *rng.sample(products, rng.randrange(11))}
        for index in range(120)
    }
    expected = [
        (a, b, len(kits[a] & kits[b]), len(kits[a] & kits[b]) / len(kits[a] | kits[b]))
        for a, b in combinations(kits, 2)
        if min(len(kits[a]), len(kits[b])) > 1
        and 10 * len(kits[a] & kits[b]) >= 7 * len(kits[a] | kits[b])
    ]
    assert {0.7, 1.0} <= {pair[3] for pair in expected}
    contents = make_df(
        spark,
        KITS_CONTENT,
        [(kit, sku, 1) for kit, skus in kits.items() for sku in skus],
    )
    assert collect_sorted(find_similar_kits(contents, Fraction(7, 10))) == expected


def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
    )


def test_matches_within_one_edit_are_not_double_counted(spark):
    forms = [
        "".join(letters)
        for length in range(5)
        for letters in product("AB🎁", repeat=length)
    ]
    candidates = [
        (f"c{index:02d}", form)
        for index, form in enumerate(random.Random(4).choices(forms[:50], k=40))
    ]
    expected = []
    for form in forms:
        matches = sorted(
            (distance, sku)
            for sku, other in candidates
            if (distance := edit_distance(form, other)) <= 1
        )
        if matches:
            expected.append((form, matches[0][1], matches[0][0], len(matches)))
    probes = make_df(spark, "sku string, form string", [(form, form) for form in forms])
    assert collect_sorted(
        match_within_one_edit(probes, make_df(spark, probes.schema, candidates))
    ) == sorted(expected)
