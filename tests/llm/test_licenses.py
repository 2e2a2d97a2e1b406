"""Test that the filtered join finds the same license matches as a brute-force scan of all blocks."""

from __future__ import annotations

import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import tuples
from tests.llm.brute_force import license_words
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    random_text,
    create_documents_df,
)
from weektwo.llm.license_templates import Template
from weektwo.llm.licenses import TemplateIndex, block_stride, scan_licenses

LETTERS = "abcdefghij"


def brute_force_matches(text, templates, threshold):
    words, matches = license_words(text), []
    for template_idx, template in enumerate(templates):
        template_words = license_words(template.text)
        stride = 1 if template.verbatim else block_stride(len(template_words))
        for start in range(0, len(words), stride):
            containment = Fraction(
                len(set(template_words) & set(words[start:][: 2 * stride])),
                len(set(template_words)),
            )
            if template.verbatim:
                containment = int(
                    words[start : start + len(template_words)] == template_words
                )
            if containment >= Fraction(str(threshold)):
                matches.append(
                    (template_idx, template.label, start, float(containment))
                )
    return matches


def phrases(alphabet, **size_limits):
    return st.lists(st.sampled_from(alphabet), **size_limits).map(" ".join)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(phrases(LETTERS + "xy", max_size=50), min_size=1, max_size=4),
    st.lists(
        st.tuples(phrases(LETTERS, min_size=1, max_size=9), st.booleans()), max_size=4
    ),
    st.sampled_from([0.3, 0.6, 0.7, 0.8, 1.0]),
    st.permutations(range(len(LETTERS))),
)
def test_scan_matches_brute_force_for_any_word_frequency_order(
    texts, template_specs, threshold, word_counts
):
    templates = [Template("label", *spec) for spec in template_specs]
    index = TemplateIndex(templates, dict(zip(LETTERS, word_counts)), threshold)
    for text, scan in zip(texts, index.scan_batch(pa.array(texts)).to_pylist()):
        actual = [tuple(match.values()) for match in scan["matches"]]
        assert actual == brute_force_matches(text, templates, threshold)


def test_license_names_require_word_order_and_notices_allow_rewording(spark):
    filler = random_text(random.Random(1), 100_000)
    texts = [
        "The MIT\n_License_, the mit license and CC-BY.",
        "license mit; admit license; mit licenseé; mit",
        f"license {filler} GNU General Public License",
        "Redistribution or use in binary and source forms, with or without changes, is permitted"
        " provided that all the following conditions are met.",
    ]
    rows = scan_licenses(documents(spark, texts)).collect()
    assert [[(match.label, match.start) for match in row.matches] for row in rows] == [
        [("cc-by", 7), ("mit", 1), ("mit", 4)],
        [],
        [("gpl", 100_001)],
        [("bsd", 0)],
    ]
    assert 0.8 <= rows[3].matches[0].containment < 1


def test_handles_edge_case_rows_duplicates_and_empty_input(spark):
    rows = [(None if n % 2 else 1, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    result_df = scan_licenses(
        with_conflicting_columns(
            create_documents_df(spark, rows), "scan", "n_words", "matches"
        )
    )
    assert tuples(result_df) == [
        (doc_id, len(license_words(text)), []) for doc_id, text in rows
    ]
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="has no words"):
        scan_licenses(documents(spark, ["a"]), [Template("empty", "...")])
