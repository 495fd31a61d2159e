import re
from fnmatch import fnmatchcase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtledger.expected import load_expected_sql
from courtledger.llm import url_filter
from courtledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    RuleIndex,
    host_word,
    site,
    wildcard,
)
from tests.comparing import assert_equals_sql, physical_plan, collect_sorted
from tests.llm.samples import make_df, with_conflicting_columns

verdicts = st.sampled_from([ALLOW, BLOCK])
rules = (
    st.builds(site, verdicts, st.text("ab./", max_size=5))
    | st.builds(host_word, verdicts, st.text("ab-", min_size=1, max_size=3))
    | st.builds(wildcard, verdicts, st.text("ab./*", max_size=6))
)


@pytest.mark.parametrize("tables", ["corpus", "empty_corpus"])
def test_verdicts_match_reference_sql(spark, request, tables):
    corpus_dir = request.getfixturevalue(tables)
    verdicts_df = url_filter.judge_pages(spark, corpus_dir)
    assert_equals_sql(
        verdicts_df, corpus_dir, load_expected_sql(url_filter.judge_pages)
    )
    assert not re.search("Exchange|html", physical_plan(verdicts_df))


@given(
    st.lists(rules, max_size=12),
    st.text("ab./-?", max_size=8),
    st.dictionaries(st.text("ab"), st.integers(0, 9)),
)
@settings(deadline=None, max_examples=300, database=None)
def test_index_lookup_matches_linear_scan(rule_list, target, frequencies):
    index = RuleIndex(rule_list, frequencies)
    assert index.deciding_rule(target) == next(
        (rule for rule in index.rules if re.search(rule.regex, target)), None
    )


@given(st.text("ab*", max_size=6), st.text("ab\n", max_size=8))
@settings(deadline=None, database=None)
def test_wildcard_matching_agrees_with_fnmatch(pattern, target):
    assert bool(re.search(wildcard(BLOCK, pattern).regex, target)) == fnmatchcase(
        target, pattern
    )


def test_rules_are_indexed_by_rarest_token():
    index = RuleIndex(
        [site(BLOCK, f"s{i}.example.com/") for i in range(5000)],
        {"example": 9, "com": 99},
    )
    assert [index.rules[i].name for i in index.candidates("s7.example.com/x")] == [
        "s7.example.com/"
    ]


def test_rules_apply_per_row_and_overwrite_conflicting_columns(spark):
    pages_df = make_df(
        spark, "page_id long, url string", [(None, "x://a.b/"), (1, None), (1, None)]
    )
    verdicts_df = url_filter.apply_url_rules(
        with_conflicting_columns(pages_df, "host", "verdict", "token"),
        [site(ALLOW, "b")],
        default=BLOCK,
    )
    assert collect_sorted(verdicts_df, "page_id", "host", "verdict") == [
        (None, "a.b", ALLOW),
        (1, "", BLOCK),
        (1, "", BLOCK),
    ]
