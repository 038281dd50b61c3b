import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.errors import InvalidRequestError
from spendcast.llm.arrays import RaggedArray
from spendcast.llm.queries import URL_RULES
from spendcast.llm.url_filter import MAX_STATES, GlobAutomaton, UrlRule, apply_url_rules
from tests.comparing import assert_same_rows
from tests.llm.corpus import get_physical_plan, table

PAGES_SCHEMA = "page_id long, url string"
WILDCARDS = {"*": "[^/]*", "?": "[^/]"}


def glob_to_regex(glob):
    tokens = re.findall(r"\\.|\*+|.", glob)
    return "".join(
        ".*" if token.startswith("**") else WILDCARDS.get(token) or re.escape(token[-1])
        for token in tokens
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from([*"ab/é*?", "**", r"\*"]), max_size=8).map("".join),
        max_size=40,
    ),
    st.lists(st.text("ab/é日*", max_size=7), max_size=20),
)
def test_glob_automaton_matches_regex_reference(globs, texts):
    result = GlobAutomaton(globs).first_match(
        RaggedArray.of_binary(pa.array(texts, pa.string()))
    )
    regex_matches = [
        [n for n, glob in enumerate(globs) if re.fullmatch(glob_to_regex(glob), text)]
        for text in texts
    ]
    assert result.tolist() == [
        min(indices, default=len(globs)) for indices in regex_matches
    ]


def test_state_bits_carry_across_machine_words():
    globs = [f"*.site{i}.org/{'deep/' * 30}**" for i in range(300)]
    texts = [f".www.site{i}.org/{'deep/' * 30}x" for i in (0, 17, 299, 300)]
    assert GlobAutomaton(globs).first_match(
        RaggedArray.of_binary(pa.array(texts))
    ).tolist() == [0, 17, 299, 300]


def test_allows_or_blocks_urls_by_rule(spark):
    long_path = "/en/" + "x" * 2_000_000
    cases = [
        (
            "http://EXAMPLE.com/en/1?q=/#x",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com/en", "example.com", "/en", "com/", "allow"),
        ("https://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/es/", "net", "/es/", "net/es/", "block"),
        (
            "http://a.org/b.net/fr/?u=http://c.net/fr/",
            "a.org",
            "/b.net/fr/",
            None,
            "allow",
        ),
        ("http://É\n.NET/fr/é", "É\n.net", "/fr/é", "net/fr/", "block"),
        (
            "http://example.com" + long_path,
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[0])]
    result = apply_url_rules(
        table(
            spark,
            [(page_id, case[0]) for page_id, case in cases_with_ids],
            PAGES_SCHEMA,
        ),
        URL_RULES,
    )
    assert result.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert "Exchange" not in get_physical_plan(result)
    assert_same_rows(result, [(page_id, *case[1:]) for page_id, case in cases_with_ids])


def test_tie_break_prefers_block_and_site_rules_match_literally(spark):
    rules = [
        UrlRule.for_site(*rule)
        for rule in [("allow", "a.org"), ("block", "A.org"), ("allow", "b", "/*")]
    ]
    pages = table(
        spark, enumerate(["http://a.org/", "http://b/x", "http://b/*x"]), PAGES_SCHEMA
    )
    result = apply_url_rules(pages, rules, default="block").select(
        "page_id", "rule", "verdict"
    )
    assert_same_rows(
        result, [(0, "a.org/", "block"), (1, None, "block"), (2, "b/*", "allow")]
    )


def test_empty_input_and_empty_rules(spark):
    assert apply_url_rules(table(spark, [], PAGES_SCHEMA), URL_RULES).collect() == []
    assert_same_rows(
        apply_url_rules(table(spark, [(1, "a://b/")], PAGES_SCHEMA), []),
        [(1, "b", "/", None, "allow")],
    )


def test_rejects_invalid_rules():
    with pytest.raises(InvalidRequestError):
        GlobAutomaton(["x" * MAX_STATES])
    with pytest.raises(InvalidRequestError):
        UrlRule.for_site("block", "a.org", "en")
