import re

import pytest

from kitledger.llm.license_templates import (
    BSD_GRANT,
    BSD_THIRD_CLAUSE,
    MIT_GRANT,
    STANDARD_TEMPLATES,
    Template,
)
from kitledger.llm.licenses import (
    STRIDE,
    min_guaranteed_similarity,
    choose_banding,
    find_licenses,
)
from tests.builders import collect_sorted
from tests.llm.corpora import (
    LONG,
    EDGE_CASE_ROWS,
    documents,
    edited,
    make_edge_case_documents,
    generate_text,
)


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:], strict=False))


def test_each_template_matches_only_its_license_at_every_window_offset(spark):
    cases = [
        (template, offset)
        for template in STANDARD_TEMPLATES
        for offset in range(STRIDE + 1)
    ]
    texts = [
        f"{generate_text(1, offset)}\n{template.text.upper()} {generate_text(2, 3 * offset)}"
        for template, offset in cases
    ]
    actual = collect_sorted(
        find_licenses(documents(spark, texts)), "doc_id", "licenses"
    )
    assert actual == [
        (doc_id, [template.license]) for doc_id, (template, _) in enumerate(cases)
    ]


def test_matches_on_edited_copies_agree_with_brute_force_containment(spark):
    templates = [
        Template(f"made-up-{size}", generate_text(size, size))
        for size in (7, 20, 60, 200)
    ]
    copies = [
        (n, edited(template.text, n, n % 7))
        for template in templates
        for n in range(40)
    ]
    texts = [
        f"{generate_text(n + 500, n)} {copy} {generate_text(n + 900, 9)}"
        for n, copy in copies
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        containments = {
            template.license: len(shingles(template.text) & shingles(text))
            / len(shingles(template.text))
            for template in templates
        }
        matches = {
            name: containment
            for name, containment in containments.items()
            if containment >= 0.8
        }
        expected.append((doc_id, list(matches), list(matches.values())))
    assert collect_sorted(find_licenses(documents(spark, texts), templates)) == expected


def test_handles_edge_case_rows_and_multi_license_texts(spark):
    dual_license_text = f"{MIT_GRANT} {LONG} {BSD_GRANT} {BSD_THIRD_CLAUSE}"
    docs_df = make_edge_case_documents(
        spark,
        [(None, dual_license_text, None, None, None)] * 2
        + [(0, "the MIT", None, None, None)],
    )
    unlicensed_rows = [(0, []), *((row[0], []) for row in EDGE_CASE_ROWS)]
    assert (
        collect_sorted(find_licenses(docs_df), "doc_id", "licenses")
        == unlicensed_rows + [(None, ["BSD-3-Clause", "MIT"])] * 2
    )
    assert find_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize("min_containment", [0.6, 0.8, 1.0])
def test_banding_meets_target_collision_probability_across_template_sizes(
    min_containment,
):
    for size in range(1, 300):
        similarity = min_guaranteed_similarity(size, min_containment)
        assert (
            choose_banding(similarity, 0.9999).collision_probability(similarity)
            >= 0.9999
        )


@pytest.mark.parametrize(
    "templates",
    [[], [Template("short", "two words")], [Template("long", "word " * 200_000)]],
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError, match="emplates"):
        find_licenses(documents(spark, []), templates)
