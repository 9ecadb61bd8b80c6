"""Tests for license phrase matching and overlap resolution."""

import random
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, texts_as_rows
from tests.support import rows
from tillflow.llm import queries
from tillflow.llm.license_rules import RULES
from tillflow.llm.licenses import find_licenses

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def reference_license_report(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = {
        start: label
        for start in range(len(words))
        for label, phrase in PHRASES.items()
        if words[start : start + len(phrase)] == phrase
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


@settings(
    max_examples=8,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_every_rule_match_contains_a_rule_keyword(data):
    for rule in RULES:
        text = data.draw(
            st.from_regex(rule.pattern.replace("[^ ]+", "word"), fullmatch=True)
        )
        assert set(rule.keywords) & set(re.findall("[a-z]+", text)), rule


def test_base_phrase_matches_agree_with_reference_search(spark, make_corpus):
    vocabulary = "MIT License mit-license licenses Apache general public lesser éMIT İ 2.0 not under the".split()
    rng = random.Random(1)
    texts = [rng.choice(" \n_").join(rng.choices(vocabulary, k=80)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "GNU Lesser General Public License, 世界 " * 5000]
    documents = texts_as_rows(texts) + [{"doc_id": None, "text": "MIT license"}] * 2
    result = rows(queries.license_report(spark, make_corpus(documents=documents)))
    expected = [(None, *reference_license_report("MIT license"))] * 2 + [
        (n, *reference_license_report(text)) for n, text in enumerate(texts)
    ]
    assert [row[:6] for row in result] == expected
    for *_, base_labels, labels, score in result:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert (0 < score <= 1) if labels else score == 0


def test_overlapping_matches_are_resolved_by_priority_and_containment(make_documents):
    cases = {
        "GNU Lesser General Public License": ["lgpl"],
        "GNU Affero General Public License, version 3": ["agpl-3.0"],
        "the GNU General Public License as published by the Free Software Foundation; either version 2 of the\n"
        " * License, or (at your option) any later version.": ["gpl-2.0-or-later"],
        "// SPDX-License-Identifier: MIT-0": ["mit-0"],
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
        "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
        "GPLv3 or the Apache License, Version 2.0. All rights reserved.": [
            "gpl-3.0",
            "apache-2.0",
            "proprietary",
        ],
        "This is not licensed under the MIT License, but under the ISC licence.": [
            "isc"
        ],
        "Mit der General kommt der Apache.": [],
    }
    texts = list(cases)
    labels_by_text = {text: [] for text in cases}
    for doc_id, _, label in rows(
        find_licenses(make_documents(texts)).where("!suppressed"),
        "doc_id",
        "start",
        "label",
    ):
        labels_by_text[texts[doc_id]].append(label)
    assert labels_by_text == cases


def test_heavily_duplicated_rows_each_report_a_single_match(spark, make_corpus):
    corpus = make_corpus(
        documents=[{"doc_id": None, "text": "the MIT license"}] * 100_000
    )
    report = (
        queries.license_report(spark, corpus)
        .groupBy("n_base", "first_word", "labels")
        .count()
    )
    assert rows(report) == [(1, 1, "mit", 100_000)]
