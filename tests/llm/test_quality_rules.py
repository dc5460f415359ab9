"""Text measures against a plain Python count, and verdicts on clean and junk texts."""

import random
import re

from denryu.llm.quality_rules import judge_quality, text_measures


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered)


def test_measures_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b c d e", "é𝄞 # \x0b|x\r\ny z\n\n", "a b c d e " * 3, "same\nsame \nsame\n\n"]
    texts += ["".join(rng.choice(["a", "b", "ab", " ", " ", "\n", "#"]) for _ in range(rng.randint(5, 200))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, measures string")
    names = ("words", "word_chars", "symbols", "lines", "repeated_lines", "repeated_words")
    got = {r.doc_id: tuple(r.measures[n] for n in names) for r in text_measures(docs.drop("measures")).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}
    assert judge_quality(docs).count() == len(texts)
    assert judge_quality(docs.limit(0)).count() == 0


def test_verdicts(spark):
    clean = "The house stands at the end of the road and it was built by a family that came from the north."
    rows = {"clean": clean, "symbols": clean.replace(" ", "### "), "short": "the end", "none": None, "lines": "\n".join([clean] * 4), "loud": f"{clean} {clean}".upper().replace(" ", "!! ")}
    docs = spark.createDataFrame(list(rows.items()), "name string, text string")
    got = {r["name"]: r["failed"] for r in judge_quality(docs).collect()}
    assert got["clean"] == []
    assert got["short"] == ["words"]
    assert "symbols_per_word" in got["symbols"] and "stop_words_per_word" in got["loud"] and "repeated_lines_per_line" in got["lines"]
    assert "words" in got["none"]
