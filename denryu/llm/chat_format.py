"""Format preference pairs for training, with DataFrame functions only.

The turns that the chosen and the rejected conversation have in common from the start are rendered
once, as the prompt.  The rest of each becomes a completion in segments, each marked as trained
on or masked: only what the assistant says, with the sign that ends its turn, is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


def gather_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, turns): each conversation's turns in order, from a table with ``turn``, ``role`` and ``text``.

    A row that repeats another counts once.  Rows without an id are left out.
    """
    row = F.struct("turn", "role", "text")
    in_order = F.sort_array(F.array_distinct(F.collect_list(row)))
    return turns.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.transform(in_order, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    """The turn's text and end; signs in the text that look like the template's are broken up."""
    return F.concat(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |")), F.lit("<|end|>\n"))


def _completion(turns: str, shared: Column) -> Column:
    rest = F.filter(turns, lambda _, i: i >= shared)
    trained = lambda t: F.coalesce(t["role"] == "assistant", F.lit(False))
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("trained")), F.struct(_body(t).alias("text"), trained(t).alias("trained"))
    )))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``shared_turns``, ``prompt``, ``chosen_completion`` and ``rejected_completion``.

    ``chosen`` and ``rejected`` are arrays of (role, text); they and columns named like a result are
    replaced.  A completion is an array of (text, trained); joined behind the prompt, its texts give the whole
    conversation.  Equal conversations give two empty completions, and a null one counts as empty.
    """
    results = ("shared_turns", "prompt", "chosen_completion", "rejected_completion")
    kept = [c for c in pairs.columns if c not in (*results, "chosen", "rejected")]
    sides = pairs.select(*kept, *(F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS)).alias(c) for c in ("chosen", "rejected")))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    first_other = F.array_position(same, False)
    counted = sides.withColumn("shared_turns", F.when(first_other > 0, first_other - 1).otherwise(F.size("chosen")).cast("int"))
    shared = F.col("shared_turns")
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), shared), lambda t: F.concat(_header(t), _body(t))), "")
    return counted.select(*kept, shared, prompt.alias("prompt"), *(_completion(c, shared).alias(f"{c}_completion") for c in ("chosen", "rejected")))
