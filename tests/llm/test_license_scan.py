"""Licence notices, identifier tags and expressions; all texts are made up for the test."""

import random
import re

import pytest

from denryu.llm.license_scan import BASE_PHRASES, evaluate, scan_licenses


@pytest.mark.parametrize(
    ("expression", "want"),
    [
        ("MIT", ({"mit"}, True)),
        ("GPL-2.0-only OR MIT AND GPL-3.0-or-later", ({"gpl", "mit"}, False)),
        ("(GPL-2.0-only OR MIT) AND Apache-2.0 */", ({"gpl", "mit", "apache"}, True)),
        ("GPL-2.0-only WITH Classpath-exception-2.0 OR BSD-3-Clause -->", ({"gpl", "bsd"}, True)),
        ("((MIT)", None),
        ("MIT OR", None),
        ("", None),
    ],
)
def test_expressions(expression, want):
    assert evaluate(expression) == want


def brute_force(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    at = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in at]
    return len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in at}))


def test_places_match_brute_force(spark):
    rng = random.Random(4)
    bits = ["MIT", "License", "apache", "general", "public", "é", "mits", "-", "\n", "  ", "a1", "İ", " ", "ſ"]
    texts = [None, "", "mit license mit license", "Apache-License!", "general public license apache license mit\x00license"]
    texts += [rng.choice([" ", "."]).join(rng.choices(bits, k=rng.randint(1, 50))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in scan_licenses(docs).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}
    assert scan_licenses(docs.limit(0)).count() == 0


def test_tags_add_labels(spark):
    docs = spark.createDataFrame([(1, "// SPDX-License-Identifier: MPL-2.0 OR ISC\nuse freely"), (2, "the GNU Lesser General Public License"), (3, "none")], "doc_id long, text string")
    got = {r.doc_id: (r.base_labels, r.labels, r.permitted, r.score) for r in scan_licenses(docs).collect()}
    assert got == {1: ("", "isc,mpl", True, 1.0), 2: ("gpl", "gpl,lgpl", False, 0.9), 3: ("", "", None, 0.0)}
