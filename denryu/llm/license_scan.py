"""Find licence notices in whole texts and tell which licences they name.

One Aho-Corasick automaton finds all notice phrases and the ``SPDX-License-Identifier`` tag in a
single run over a text's words.  Where the tag stands, the licence expression behind it is
parsed with the shunting-yard algorithm and evaluated: may the text be used under licences
of a permitted family?
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from denryu.llm.words import text_rows

#: The phrases whose places are counted, and the licence family that each names.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further wordings of notices that name a family.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "isc license": "isc",
    "creative commons": "cc",
    "cc by": "cc",
    "cc0": "cc0",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
#: Families by the start of a licence identifier, longest first where one starts another.
FAMILIES = ("apache", "mit", "bsd", "isc", "lgpl", "agpl", "gpl", "mpl", "epl", "cc0", "cc", "unlicense", "zlib")
PERMITTED = frozenset({"apache", "mit", "bsd", "isc", "cc0", "unlicense", "zlib"})

#: Words are runs of digits, letters and bytes beyond ASCII, in lower case.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_EXPRESSION = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**NOTICE_PHRASES, **BASE_PHRASES, TAG: None}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def family(identifier: str) -> str:
    """The licence family of an SPDX identifier; an unknown one is its own family."""
    name = identifier.lower().removeprefix("licenseref-")
    return next((f for f in FAMILIES if name.startswith(f)), name)


def evaluate(expression: str, permitted: frozenset[str] = PERMITTED) -> tuple[set[str], bool] | None:
    """The families that a licence expression names, and whether it can be met with permitted ones.

    ``with`` binds tightest, then ``and``, then ``or``.  A licence with an exception counts as the
    licence itself.  Reading ends where the text can't continue an expression, such as at a
    comment's end; an expression that is broken before that gives None.
    """
    output, waiting, operand = [], [], True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if word == "(" and operand:
            waiting.append(word)
        elif word == ")" and not operand and "(" in waiting:
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif word in _BINDS and not operand:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand = True
        elif word not in _BINDS and word not in "()" and re.search("[a-z0-9]", word) and operand:
            output.append((token,))
            operand = False
        else:
            break
    if operand or "(" in waiting:
        return None
    values: list[tuple[set[str], bool]] = []
    for item in output + waiting[::-1]:
        if isinstance(item, tuple):
            own = family(item[0])
            values.append(({own}, own in permitted))
            continue
        (right, right_ok), (left, left_ok) = values.pop(), values.pop()
        if item == "with":
            values.append((left, left_ok))
        else:
            values.append((left | right, left_ok and right_ok if item == "and" else left_ok or right_ok))
    return values[0]


def scan(text: bytes) -> tuple:
    """(words, base places, first and last base word, base labels, labels, permitted, score) of a text."""
    words = text.translate(_WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, at, index = [], 0, 0
    base, labels, verdicts, tagged = set(), set(), [], False
    for end, phrase in _automaton().iter(line):
        if phrase in BASE_PHRASES:
            start = end - len(phrase) - 1
            index += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at = start
            places.append(index)
            base.add(BASE_PHRASES[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            labels.add(NOTICE_PHRASES[phrase])
    for expression in _EXPRESSION.findall(text.decode("utf-8", "replace")) if tagged else ():
        if result := evaluate(expression):
            labels |= result[0]
            verdicts.append(result[1])
    labels |= base
    permitted = all(verdicts) if verdicts else labels <= PERMITTED if labels else None
    score = 1.0 if verdicts else 0.9 if base else 0.6 if labels else 0.0
    span = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), *span, ",".join(sorted(base)), ",".join(sorted(labels)), permitted, score


RESULTS = {
    "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
    "base_labels": "string", "labels": "string", "permitted": "boolean", "score": "double",
}


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the licences that each whole text names; columns named like a result are replaced.

    ``n_base``, ``first_word`` and ``last_word`` describe the places of ``BASE_PHRASES``.  ``permitted``
    is null without a licence.  ``score`` is 1 for an identifier tag, 0.9 for a licence's name, 0.6 for
    another notice.  A null or empty text has no words and no labels.
    """
    kept = [f for f in docs.schema.fields if f.name not in RESULTS]
    out = T.StructType([*kept, *T.StructType.fromDDL(", ".join(f"{c} {k}" for c, k in RESULTS.items())).fields])
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "double": pa.float64()}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_rows(batches, text_col):
            columns = zip(*map(scan, texts), strict=True) if texts else [()] * len(RESULTS)
            own = {f.name: batch.column(f.name) for f in kept}
            yield pa.record_batch(own | {c: pa.array(v, kinds[k]) for (c, k), v in zip(RESULTS.items(), columns, strict=True)})

    return docs.select([f.name for f in kept]).mapInArrow(run, out)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names and where their notices stand."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).drop("text")
