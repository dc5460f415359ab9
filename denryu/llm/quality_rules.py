"""Reject junk documents by a table of thresholds, in one Spark projection.

``RULES`` bounds ratios of a text's length, symbols, stop words and lines.  ``failed_rules``
compiles the table into column expressions; everything runs inside the JVM on the row
itself, so the operator shuffles nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The most frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was with on as be at by this are or from an have not "
    "le la les de des et un une du en que qui dans pour par sur au est pas plus avec "
    "der die das und den von zu mit sich auf für ist im dem nicht ein eine es auch "
    "el los las y que se del por con una su para al lo como más o pero"
).split()

#: A document is kept if every ratio lies within its bounds.  None leaves a side open.
RULES = {
    "words": (10, None),
    "chars_per_word": (2.0, 15.0),
    "symbols_per_word": (None, 0.1),
    "stop_words_per_word": (0.04, None),
    "repeated_lines_per_line": (None, 0.5),
    "repeated_words_per_word": (None, 0.2),
}

_WHITE_SPACE = r"[\x09-\x0D ]"
_RUN = 5


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures`` of counts over each whole text.

    words, word_chars (code points in words), symbols (``# * $ % & | < >``), stop_words,
    lines (that have a word), repeated_lines (equal to an earlier one) and repeated_words (words in a
    run of five that the text has twice or more).  A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    steps = docs.withColumn("__pieces", F.split(text, _WHITE_SPACE)).withColumn("__words", F.filter("__pieces", lambda w: w != ""))
    hashes = steps.withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w)))
    last = F.size("__words") - _RUN
    runs = F.when(
        last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get("__hashes", i + k) for k in range(_RUN))))
    )
    # Runs in order of hash and place; those beside an equal hash occur twice or more.
    ordered = F.when(
        F.size("__runs") > F.size(F.array_distinct("__runs")),
        F.sort_array(F.transform("__runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    twice = F.sort_array(
        F.transform(
            F.filter("__ordered", lambda r, k: (r["h"] == F.get("__ordered", k + 1)["h"]).eqNullSafe(True) | (r["h"] == F.get("__ordered", k - 1)["h"]).eqNullSafe(True)),
            lambda r: r["i"],
        )
    )
    covered = F.aggregate(
        F.transform("__twice", lambda i, k: F.least(F.lit(_RUN), F.coalesce(F.get("__twice", k + 1), i + _RUN) - i)), F.lit(0), lambda a, n: a + n
    )
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit("\t\n\x0b\x0c\r ")) != "")
    counted = (
        hashes.withColumn("__runs", runs).withColumn("__ordered", ordered).withColumn("__twice", twice).withColumn("__lines", lines)
    )
    measures = {
        "words": F.size("__words"),
        "word_chars": F.length(text) - F.size("__pieces") + 1,
        "symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "stop_words": F.size(F.filter("__words", lambda w: w.isin(STOP_WORDS))),
        "lines": F.size("__lines"),
        "repeated_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "repeated_words": F.coalesce(covered, F.lit(0)),
    }
    # A row number keeps Spark from moving later filters below the counts, where each word would cost a pass over the text.
    fields = [*(c.cast("long").alias(name) for name, c in measures.items()), F.monotonically_increasing_id().alias("row")]
    return counted.select(*docs.columns, F.struct(*fields).alias("measures"))


def failed_rules(measures: Column, rules: dict[str, tuple[float | None, float | None]] = RULES) -> Column:
    """Names of the rules that a row's measures break, as an array; ratios of nothing are 0."""
    per = lambda part, whole: F.coalesce(F.try_divide(measures[part], measures[whole]), F.lit(0.0))
    values = {
        "words": measures["words"],
        "chars_per_word": per("word_chars", "words"),
        "symbols_per_word": per("symbols", "words"),
        # One is added, so that a text of a few words isn't judged by a single missing one.
        "stop_words_per_word": F.coalesce(F.try_divide(measures["stop_words"] + 1, measures["words"]), F.lit(0.0)),
        "repeated_lines_per_line": per("repeated_lines", "lines"),
        "repeated_words_per_word": per("repeated_words", "words"),
    }
    broken = []
    for name, (low, high) in rules.items():
        if low is not None:
            broken.append(F.when(values[name] < low, F.lit(name)))
        if high is not None:
            broken.append(F.when(values[name] > high, F.lit(name)))
    return F.array_compact(F.array(*broken))


def judge_quality(docs: DataFrame, text_col: str = "text", rules: dict[str, tuple[float | None, float | None]] = RULES) -> DataFrame:
    """``docs`` with ``measures``, ``failed`` (names of broken rules) and ``kept``.

    A null or empty text breaks the length rule.  Columns of ``docs`` with these names are
    replaced; rows are judged one by one, so repeated rows get the same verdict.
    """
    measured = text_measures(docs.drop("measures", "failed", "kept"), text_col)
    return measured.withColumn("failed", failed_rules(F.col("measures"), rules)).withColumn("kept", F.size("failed") == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text measures and whether it is fit for training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    m = F.col("measures")
    base_failed = (m["words"] < 10) | (100 * m["repeated_words"] > 20 * m["words"])
    return judge_quality(docs).select(
        "doc_id", m["words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["symbols"].alias("n_symbols"),
        m["repeated_lines"].alias("n_dup_lines"), m["repeated_words"].alias("n_repeat_words"),
        base_failed.alias("base_failed"), (F.col("kept") & ~base_failed).alias("kept"), "failed",
    )
