"""Align the tokens that two tokenizers make of the same texts, and count which ids stand for each other.

Both token sequences of a text are rising byte offsets.  Where a token of each ends at the same byte,
both can be cut.  Divide and conquer finds all these cuts: a bisect looks up the end in the middle of an
interval, or the nearest one to it that both share; both halves follow in the same way, and an interval
without a shared end inside is a group of its own.  All intervals of a batch of texts take their steps together.

The last tokens of a group are linked.  Counts of linked pairs come from the whole corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from denryu.llm.byte_bpe import ByteTokenizer
from denryu.llm.token_counts import MODEL, pre_tokens
from denryu.session import checkpoint

TOKENIZER = "byte_bpe_50k.json"
MOST_FREQUENT = 1_000_000  # pairs broadcast at most
_ROWS = 100


class PieceIds(dict):
    """Ids of a SentencePiece model by pre-token, as 32-bit numbers; a missing one is encoded and kept."""

    def __init__(self, model: str, limit: int = 500_000) -> None:
        self.pieces, self.limit = SentencePieceProcessor(model_file=model), limit
        size = self.pieces.get_piece_size()
        spelled = [self.pieces.id_to_piece(i) for i in range(size)]
        self.bytes = {i: bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(spelled)}
        # A space alone ends the text; the model would drop it as empty input.
        self.space = self.pieces.piece_to_id("▁")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = np.array(self.pieces.encode(word) if word else [self.space], dtype="<u4").tobytes()
        if len(word) <= 100:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, pre_tokens(text))), dtype="<u4")


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of all numbers that both hold; both rise and end alike."""
    found = [np.array([len(a) - 1])]
    low, high, step = np.array([0]), np.array([len(a) - 1]), np.array([0])
    while (left := step < high - low).any():
        low, high, step = low[left], high[left], step[left]
        # Step 0 is the middle; odd steps go left of it, even ones right.
        middle = (low + high) // 2 + np.where(step % 2 == 1, -(step + 1) // 2, step // 2)
        cut = b[np.searchsorted(b, a[middle])] == a[middle]
        at = middle[cut]
        found.append(at)
        on = ~cut
        low, high, step = (
            np.concatenate([low[cut], at + 1, low[on]]), np.concatenate([at, high[cut], high[on]]),
            np.concatenate([np.zeros(2 * len(at), dtype=step.dtype), step[on] + 1]),
        )
    in_a = np.sort(np.concatenate(found))
    return in_a, np.searchsorted(b, a[in_a])


class Spelling:
    """Sizes of tokens, and their ids written with the sign that follows them in a list of groups."""

    def __init__(self, token_bytes: dict[int, bytes], inside: str, last: str) -> None:
        size = max(token_bytes) + 1
        self.bytes, self.written = token_bytes, [f"{i}{sign}" for i in range(size) for sign in (inside, last)]
        self.sizes = np.zeros(size, dtype=np.int64)
        self.sizes[list(token_bytes)] = [len(t) for t in token_bytes.values()]

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())) == text


def _aligned(id_col: str, text_col: str, tokenizer: str, model: str):
    link = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = ByteTokenizer(tokenizer, plain=True), PieceIds(model)
        spell_a, spell_b = Spelling(first.bytes, ",", "|"), Spelling(second.bytes, ",", ";")
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                texts = batch.column(text_col).to_pylist()
                ids = [(first.encode(" " + t), second.encode(t)) if t else None for t in texts]
                ids = [own if own and all(s.spells(i, b" " + t.encode()) for s, i in zip((spell_a, spell_b), own, strict=True)) else None for t, own in zip(texts, ids, strict=True)]
                rows = _groups([own for own in ids if own], spell_a, spell_b)
                rows = [next(rows) if own else (0, 0, 0, "", np.empty((3, 0), dtype=np.int64)) for own in ids]
                n_a, n_b, n_groups, groups, links = zip(*rows, strict=True)
                offsets = np.cumsum([0, *(x.shape[1] for x in links)])
                a, b, n = np.concatenate(links, axis=1).astype(np.int32)
                yield pa.record_batch({
                    id_col: batch.column(id_col), "n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()), "n_groups": pa.array(n_groups, pa.int64()),
                    "groups": pa.array(groups, pa.string()),
                    "links": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(x) for x in (a, b, n)], fields=list(link))),
                })

    return run


def _groups(ids: list[tuple[np.ndarray, np.ndarray]], spell_a: Spelling, spell_b: Spelling) -> Iterator[tuple]:
    """For each text: both numbers of tokens, the number of groups, the groups, and its distinct linked pairs with a count."""
    if not ids:
        return
    a, b = (np.concatenate(side).astype(np.int64) for side in zip(*ids, strict=True))
    in_a, in_b = shared_ends(np.cumsum(spell_a.sizes[a]), np.cumsum(spell_b.sizes[b]))
    last_a, last_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    last_a[in_a], last_b[in_b] = 1, 1
    # A group's tokens of the first kind stand before those of the second.
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    written = np.empty(len(a) + len(b), dtype=object)
    written[np.arange(len(a)) + np.concatenate([[0], in_b + 1])[group_a]] = np.array(spell_a.written, dtype=object)[2 * a + last_a]
    written[np.arange(len(b)) + in_a[group_b] + 1] = np.array(spell_b.written, dtype=object)[2 * b + last_b]
    pairs = a[in_a] << 32 | b[in_b]
    end_a = end_b = done = 0
    for own_a, own_b in ids:
        start, end_a, end_b = end_a + end_b, end_a + len(own_a), end_b + len(own_b)
        until = int(np.searchsorted(in_a, end_a))
        pair, n = np.unique(pairs[done:until], return_counts=True)
        yield len(own_a), len(own_b), until - done, "".join(written[start : end_a + end_b].tolist())[:-1], np.stack([pair >> 32, pair & 0xFFFFFFFF, n])
        done = until


def align_tokens(docs: DataFrame, tokenizer: str, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_a`` and ``n_b`` tokens, ``n_groups``, the ``groups`` and its linked pairs.

    ``tokenizer`` is a byte-level BPE file and ``model`` a SentencePiece BPE model that puts a space before a text; the
    first tokenizer gets that space too.  Special strings in a text are ordinary text.  ``groups`` is written
    ``a1,a2|b1;a3|b2,b3``; ``links`` holds each distinct pair of ids that end together, and how often.  A text that is null,
    empty or not spelled by its tokens has none.  Rows that repeat an id are documents of their own.
    """
    schema = f"`{id_col}` long, n_a long, n_b long, n_groups long, groups string, links array<struct<a int, b int, n int>>"
    return docs.select(id_col, text_col).mapInArrow(_aligned(id_col, text_col, tokenizer, model), schema)


def add_link_counts(aligned: DataFrame, most_frequent: int = MOST_FREQUENT) -> DataFrame:
    """``aligned`` with ``links`` replaced by sums over them: ``n_links``, ``n_best`` and ``count_sum``.

    A pair's count is how often the whole corpus links it.  ``count_sum`` adds up the counts of a document's links, and
    ``n_best`` is how many of them have the highest count that their second id has with any first one.  The counts of
    frequent pairs, of which there can't be more than ``most_frequent``, are broadcast.  Rare pairs are joined.
    """
    aligned = checkpoint(aligned.withColumn("_row", F.monotonically_increasing_id()))
    links = aligned.select("_row", F.inline("links"))
    counts = checkpoint(links.groupBy("a", "b").agg(F.sum("n").alias("count")))
    best = counts.groupBy("b").agg(F.max("count").alias("most"))  # at most the second vocabulary
    counts = checkpoint(counts.join(F.broadcast(best), "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best")))
    pairs, total = counts.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    least = 0 if pairs <= most_frequent else total / most_frequent
    sums = [F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")]
    known = links.join(F.broadcast(counts.where(F.col("count") > least)), ["a", "b"], "left")
    found = known.where("count is not null").groupBy("_row").agg(*sums)
    if least:
        rare = known.where("count is null").select("_row", "a", "b", "n").join(counts.where(F.col("count") <= least).hint("merge"), ["a", "b"]).groupBy("_row").agg(*sums)
        found = found.unionByName(rare).groupBy("_row").agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])
    return aligned.drop("links").join(found, "_row", "left").drop("_row").fillna(0, ["n_links", "n_best", "count_sum"])


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER, MODEL))
    aligned = align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), *files)
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return add_link_counts(aligned.withColumn("groups_sha256", groups).drop("groups"))
