"""License scans against plain Python, and the rules' own conditions."""

import re

import pytest

from daylake.llm.licenses import PHRASES, ROOTS, scan_licenses, signature_rules

WORDS = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_there_are_hundreds_of_rules_and_each_holds_its_keyword_and_a_root():
    rules = signature_rules()
    assert len(rules) > 300 and {rule[3] for rule in rules} == {1, 2, 3}
    for label, keyword, pattern, _, _ in rules:
        while "?:" in pattern and pattern != (shorter := re.sub(r"\(\?:[^()]*\)\?", "", pattern)):
            pattern = shorter
        assert any(re.search(rf"(?:^|[ (|:]){root}", pattern) for root in ROOTS), (label, pattern)


@pytest.mark.parametrize("text, labels, score", [
    ("Licensed under CC BY-NC 4.0.", ["cc-by", "cc-by-nc-4.0"], 1.0),
    ("licensed under the Apache License, Version 2.0", ["apache-2.0"], 1.0),
    ("We like the BSD-style license and the MIT Licence.", ["bsd", "mit"], 0.8),
    ("SPDX-License-Identifier: MPL-2.0", ["mpl-2.0"], 1.0),
    ("the GNU Lesser General Public License v2.1", ["gpl", "lgpl-2.1"], 0.8),
    ("© 2020. Tous droits réservés", ["reserved"], 0.6),
    ("ein Brief mit Licht, an open door and a license to drive", [], 0.0),
    ("gpl version 3 is in the gnu gpl version 3; so is the GNU GPL", ["gpl-3.0"], 0.8),
])
def test_rules_find_licenses_and_the_wider_detection_wins(spark, text, labels, score):
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.labels, row.score) == (labels, score)


def test_places_match_plain_python(spark):
    """Odd texts, with columns whose names the scan uses itself."""
    texts = [None, "", " .. ", "cc by cc by", "CC-BY! occ by cc bye, cc\nby", "All rights reserved", "general public license" * 3,
             "General Public License. all rights reserved " * 4000, "é" * 9000 + " cc by é", "İ cc by K", "\x7fcc\x00by{", "x all rights reserved cc by"]
    rows = spark.createDataFrame([(i % 9, t, "w", 1) for i, t in enumerate(texts)], "doc_id long, text string, words string, n_words int")
    expected = []
    for i, text in enumerate(texts):
        words = re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(j, label) for phrase, label in PHRASES.items() for j in range(len(words)) if words[j : j + phrase.count(" ") + 1] == phrase.split()]
        expected.append((i % 9, len(words), len(at), min(at)[0] if at else None, max(at)[0] if at else None, tuple(sorted({label for _, label in at}))))
    found = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, tuple(r.base_labels)) for r in scan_licenses(rows).collect()]
    assert found == expected
    assert scan_licenses(rows.limit(0)).count() == 0
