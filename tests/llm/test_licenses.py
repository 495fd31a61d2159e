from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtledger.expected import load_partial_sql
from courtledger.llm import licenses
from courtledger.llm.suffix_automaton import SuffixAutomaton
from tests.comparing import assert_equals_sql, collect_sorted
from tests.llm.samples import generate_prose, write_corpus

SCANNER = licenses.LicenseScanner(licenses.load_standard_templates())
NOTICES = {
    template.label: template.text
    for template in licenses.load_standard_templates()
    if template.is_notice
}
tokens = st.lists(st.integers(0, 2), max_size=12)


def find_notices(text: str) -> list[dict]:
    (scan,) = SCANNER.scan_batch(pa.array([text])).to_pylist()
    return [
        span
        for span in scan["spans"]
        if span["template"] >= len(licenses.BASE_PHRASES + licenses.EXTRA_PHRASES)
    ]


@given(st.lists(tokens, max_size=4), tokens, st.integers(1, 3))
@settings(deadline=None, max_examples=300, database=None)
def test_maximal_matches_agree_with_brute_force(templates, text, min_length):
    expected = [
        (template_id, start, start + length, template_start + length, length)
        for template_id, template in enumerate(templates)
        for start in range(len(text))
        for template_start in range(len(template))
        if (length := len(commonprefix([text[start:], template[template_start:]])))
        >= min_length
        and not (
            start and template_start and text[start - 1] == template[template_start - 1]
        )
    ]
    assert SuffixAutomaton(templates).maximal_matches(
        enumerate(text), min_length
    ) == sorted(expected)


@pytest.mark.parametrize("tables", ["corpus", "empty_corpus"])
def test_base_phrase_positions_match_reference_sql(spark, request, tables):
    corpus_dir = request.getfixturevalue(tables)
    scanned_df = licenses.scan_documents(spark, corpus_dir).drop("labels", "score")
    assert_equals_sql(
        scanned_df, corpus_dir, load_partial_sql(licenses, "base_license_places")
    )


@pytest.mark.parametrize("label", NOTICES)
def test_each_notice_is_distinguished_from_similar_licenses(label):
    (span,) = find_notices(
        f"{generate_prose(1, 30)}\n/* {NOTICES[label].upper()} */\n{generate_prose(2)}"
    )
    assert (span["label"], span["start"], span["coverage"]) == (label, 30, 1)


def test_matches_are_chained_over_small_edits_but_not_over_long_gaps():
    words = NOTICES["mit"].split()
    (span,) = find_notices(
        " ".join([*words[:20], "by Example Ltd", *words[20:45], *words[50:]])
    )
    assert span["label"] == "mit" and 0.9 < span["coverage"] < 1
    assert (
        find_notices(" ".join([*words[:45], generate_prose(3, 40), *words[45:]])) == []
    )
    assert find_notices(" ".join(words[45:] + words[:45])) == []


def test_finds_every_occurrence_of_repeated_notice():
    assert [span["coverage"] for span in find_notices(NOTICES["isc"] * 500)] == [
        1
    ] * 500


def test_labels_include_base_and_extra_labels(spark, tmp_path):
    rows = [
        (None, f"All rights reserved. CC BY-NC. {NOTICES['gpl-3']}"),
        (1, None),
        (1, None),
    ]
    scanned_df = licenses.scan_documents(spark, write_corpus(tmp_path, documents=rows))
    expected_match = (None, "cc-by-nc", "all-rights-reserved,cc-by-nc,gpl-3", 1)
    assert collect_sorted(scanned_df, "doc_id", "base_labels", "labels", "score") == [
        expected_match,
        (1, "", "", 0),
        (1, "", "", 0),
    ]
