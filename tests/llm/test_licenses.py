import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    DETERMINISTIC_SETTINGS,
    collect_multiset,
    create_partitioned_df,
)
from tickflow.llm import queries
from tickflow.llm.licenses import scan_licenses
from tickflow.llm.templates import OTHER, WORD_PATTERN, Automaton

# Templates mapped to equivalent regexes over single-letter words.
PATTERNS = {
    "a [b] c": "ab?c",
    "[a] b <x:0-2> c": "a?b.{0,2}c",
    "<x:1-2> {a b|c [a [b]]} d [d]": ".{1,2}(ab|c(ab?)?)dd?",
}


@DETERMINISTIC_SETTINGS
@given(
    st.sampled_from(sorted(PATTERNS)),
    st.lists(st.text("abcde", max_size=9), min_size=1),
)
def test_automaton_matches_equivalent_regex(template, texts):
    vocabulary = {}
    joined = "".join(texts)
    ends = np.cumsum(list(map(len, texts)))
    automaton = Automaton(template, vocabulary)
    words = np.array([vocabulary.get(letter, OTHER) for letter in joined], int)
    limits = np.repeat(ends, list(map(len, texts)))
    expected = {
        start: end
        for start in range(len(joined))
        for end in range(start, limits[start] + 1)
        if re.fullmatch(PATTERNS[template], joined[start:end])
    }
    assert dict(zip(*automaton.find(words, limits))) == expected


@pytest.mark.parametrize("template", ["a [b", "a b]", "{a|b]", "a <x> b", "[a]", ""])
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        Automaton(template, {})


# Synthetic notices based on the public licence texts.
GRANT = (
    "Permission is hereby granted, FREE of charge,\n * to any person obtaining a copy of {} to deal"
    " in the Software {} restriction, including without limitation the rights to use, copy, modify,"
    " merge, publish, distribute, sublicense, and/or sell copies of it."
)
NOTICES = [
    (GRANT.format("the Frobnicator (the “Software”)", "without"), "mit"),
    (GRANT.format("this software", "with"), ""),
    (GRANT.format("word " * 13, "without"), ""),
    ("Under the GNU General Public License, version 3.", "gpl,gpl-3.0"),
    ("GNU Lesser General Public License v3", "lgpl-3.0"),
    ("cc_by-NC 4.0; apache\nlicense", "apache,cc-by,cc-by-nc-4.0"),
    ("it ends with MIT", ""),
    ("license starts the next; submit license, mit licenseé", ""),
]


def test_mandatory_wording_must_match_exactly(spark):
    docs = create_partitioned_df(
        spark, [(n, text) for n, (text, _) in enumerate(NOTICES)]
    )
    scanned = scan_licenses(docs.coalesce(1).sortWithinPartitions("doc_id"))
    rows = sorted(scanned.select("doc_id", "labels", "score").collect())
    assert [row.labels for row in rows] == [labels for _, labels in NOTICES]
    assert 1 >= rows[0].score > rows[3].score > rows[1].score == 0


def test_detects_license_family_mentions(spark, odd_docs, tmp_path):
    rows = [
        (1, "x MIT license: cc-by CC  BY, mit license."),
        (2, "gnu general public licence"),
    ]
    odd_docs.unionByName(create_partitioned_df(spark, rows), True).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.license_mentions(spark, str(tmp_path))
    lowercased = [
        (n, (text or "").encode().lower().decode())
        for n, text in [*EDGE_CASE_ROWS, rows[1]]
    ]
    expected = [
        (n, len(re.findall(WORD_PATTERN, text)), 0, None, None, "")
        for n, text in lowercased
    ]
    expected.append((1, 9, 4, 1, 7, "cc-by,mit"))
    assert collect_multiset(result, *result.columns[:6]) == Counter(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert scan_licenses(no_docs).isEmpty()
