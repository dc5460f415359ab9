"""Pack tokenized documents into as few training sequences as possible.

Pieces of equal length are interchangeable, so a packing is a short list of patterns (the
lengths in one sequence) with a count each, however large the corpus is.  That list is found
by a grouping genetic algorithm over the histogram of lengths:

*   Crossover injects whole, well-filled sequences of one parent into another, drops the
    sequences whose pieces are then there twice, and places the displaced pieces by best fit.
*   Islands evolve apart, one Spark task each; after every round the best packings migrate.

Pieces are numbered within their length by all tasks in parallel, and the number tells each
piece its sequence and offset.  Only the histogram and the patterns pass through the driver.
"""

from __future__ import annotations

import json
import os
import random
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from denryu.llm.byte_bpe import ByteTokenizer
from denryu.session import checkpoint

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
Packing = Counter  # sequences by pattern: a tuple of lengths, longest first


def _pieces(id_col: str, text_col: str, tokenizer: str, capacity: int):
    """One row per piece, numbered within its length and task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, task = ByteTokenizer(tokenizer).encode, Counter(), TaskContext.get().partitionId()
        end = np.array([END_ID], dtype="<u4").tobytes()
        for whole in batches:
            for i in range(0, whole.num_rows, 200):
                batch, rows = whole.slice(i, 200), []
                for doc, text in zip(batch.column(id_col).to_pylist(), batch.column(text_col).to_pylist(), strict=True):
                    own = encode(text or "").tobytes() + end
                    total = len(own) // 4
                    start, stop = 0, (total - 1) % capacity + 1
                    for piece in range(-(-total // capacity)):
                        length = stop - start
                        rows.append((doc, piece, start, length, crc32(own[4 * start : 4 * stop]), task, seen[length]))
                        seen[length] += 1
                        start, stop = stop, stop + capacity
                names = (id_col, "piece", "start", "length", "ids_crc32", "task", "nth")
                kinds = (pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64())
                yield pa.record_batch({c: pa.array(v, k) for c, k, v in zip(names, kinds, zip(*rows, strict=True), strict=True)})

    return run


def best_fit(demand: Counter, capacity: int, packing: Packing | None = None, order: Iterable[int] | None = None) -> Packing:
    """Place ``demand`` (pieces by length) into the fullest sequences with room, whole runs of equal ones at a time."""
    rooms: dict[int, Packing] = {}
    for pattern, count in (packing or {}).items():
        rooms.setdefault(capacity - sum(pattern), Counter())[pattern] += count
    free = sorted(rooms)

    def add(pattern: tuple[int, ...], count: int) -> None:
        room = capacity - sum(pattern)
        if room not in rooms:
            rooms[room] = Counter()
            insort(free, room)
        rooms[room][pattern] += count

    for length in order or sorted(demand, reverse=True):
        left = demand[length]
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                room = free[at]
                pattern, count = rooms[room].popitem()
                if not rooms[room]:
                    del rooms[room], free[at]
            else:
                room, pattern, count = capacity, (), left
            fit = min(room // length, left)
            used = min(count, left // fit)
            add(tuple(sorted(pattern + (length,) * fit, reverse=True)), used)
            if pattern and count > used:
                add(pattern, count - used)
            left -= fit * used
    return sum(rooms.values(), Counter())


def crossover(mother: Packing, father: Packing, demand: Counter, capacity: int, rng: random.Random) -> Packing:
    """Inject the father's well-filled sequences into the mother; best-fit what this displaces."""
    filled = sorted(father, key=lambda p: (-sum(p), p))
    gift = [p for p in filled[: max(1, len(filled) // 2)] if rng.random() < 0.5]
    left, child = Counter(demand), Counter()
    for source, patterns in ((father, gift), (mother, sorted(mother, key=lambda p: (-sum(p), p)))):
        for pattern in patterns:
            parts = Counter(pattern)
            count = min(source[pattern], *(left[length] // n for length, n in parts.items()))
            if source is mother and sum(pattern) < capacity and rng.random() < 0.1:
                count //= 2
            if count:
                child[pattern] += count
                for length, n in parts.items():
                    left[length] -= n * count
    return best_fit(+left, capacity, child)


def fitness(packing: Packing, capacity: int) -> tuple[int, float]:
    """Fewer sequences are better; of as many, those that leave room in fewer of them."""
    return packing.total(), -sum(n * (sum(p) / capacity) ** 2 for p, n in packing.items())


def evolve(demand: Counter, capacity: int, seeds: list[Packing], rng: random.Random, generations: int, size: int = 6) -> Packing:
    """The best packing of one island after some generations."""
    rank = lambda p: fitness(p, capacity)
    least = -(-sum(length * n for length, n in demand.items()) // capacity)
    island = [*seeds, best_fit(demand, capacity)]
    while len(island) < size and min(map(rank, island))[0] > least:
        order = sorted(demand, key=lambda length: -length * rng.uniform(0.8, 1))
        island.append(best_fit(demand, capacity, order=order))
    for _ in range(generations):
        island.sort(key=rank)
        if island[0].total() <= least:
            break
        mother, father = rng.sample(island[: max(2, size // 2)], 2)
        island = [*island[: size - 1], crossover(mother, father, demand, capacity, rng)]
    return min(island, key=rank)


def pack_lengths(spark: SparkSession, demand: Counter, capacity: int, islands: int = 4, rounds: int = 2, generations: int = 12) -> Packing:
    """Evolve packings of ``demand`` on several islands; the two best of a round go to all of the next."""
    elite: list[str] = []
    wanted = dict(demand)
    for turn in range(rounds):
        seeds = list(elite)

        def run(batches: Iterable[pa.RecordBatch], seeds: list[str] = seeds, turn: int = turn) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for island in batch.column("id").to_pylist():
                    known = [Counter({tuple(p): n for p, n in json.loads(s)}) for s in seeds]
                    best = evolve(Counter(wanted), capacity, known, random.Random(f"{turn}-{island}"), generations)
                    yield pa.record_batch({"packing": pa.array([json.dumps(sorted(best.items()))])})

        found = [r.packing for r in spark.range(0, islands, 1, islands).mapInArrow(run, "packing string").collect()]
        decoded = {s: Counter({tuple(p): n for p, n in json.loads(s)}) for s in [*elite, *found]}
        elite = sorted(decoded, key=lambda s: (fitness(decoded[s], capacity), s))[:2]
    return decoded[elite[0]]


def places(packing: Packing) -> np.ndarray:
    """Where the pieces of each length go: (length, first number, first sequence, pieces per sequence, offset) runs, sorted."""
    runs, numbered, sequence = [], Counter(), 0
    for pattern, count in sorted(packing.items(), reverse=True):
        offset = 0
        for length, n in sorted(Counter(pattern).items(), reverse=True):
            runs.append((length, numbered[length], sequence, n, offset))
            numbered[length] += n * count
            offset += n * length
        sequence += count
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024) -> DataFrame:
    """Each piece of each document with its ``sequence_id`` and ``offset`` there.

    Returns the id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  A document is its
    token ids and an end id, so a null or empty text is one token.  Only documents longer than
    ``capacity`` (below 2**20) are cut; their first piece is the short one.  Every row is packed, also one that
    repeats another or has a null id.
    """
    spark = docs.sparkSession
    schema = f"`{id_col}` long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    pieces = checkpoint(docs.select(id_col, text_col).mapInArrow(_pieces(id_col, text_col, tokenizer, capacity), schema))
    counts = checkpoint(pieces.groupBy("task", "length").agg(F.count("*").alias("n")))
    demand = Counter({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()})
    plan = spark.sparkContext.broadcast(places(pack_lengths(spark, demand, capacity) if demand else Counter()))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    columns = [id_col, "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = plan.value
        keys = runs[:, 0] << 43 | runs[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "number"))
            _, first, sequence, n, offset = runs[np.searchsorted(keys, length << 43 | number, side="right") - 1].T
            copy, which = np.divmod(number - first, n)
            yield pa.record_batch({c: batch.column(c) for c in columns} | {"sequence_id": sequence + copy, "offset": offset + which * length})

    return (
        pieces.join(before, ["task", "length"]).select(*columns, (F.col("before") + F.col("nth")).alias("number"))
        .mapInArrow(run, schema.removesuffix(", task int, nth long") + ", sequence_id long, offset long")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
