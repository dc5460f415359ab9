"""The prefix trie of all conversations: which beginnings they share, and what sharing them saves.

A node is a sequence of turns that some conversation starts with.  Conversations are sorted by the
digests of their turns and cut into ranges, one shard a task, so that a subtree lies in one shard but
for the few nodes on a shard's first and last path.  In a shard, time-forward processing adds up the
subtrees: Spark sorts the nodes in reverse level order, deepest first, and each node sends its totals
to its parent through a priority queue that spills to disk.  The nodes on the shards' edges are then
merged and processed in the same way, up to the root.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from hashlib import md5, sha256
from heapq import heappop, heappush
from itertools import count, groupby, islice
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from denryu.plans.queries import sized_broadcast
from denryu.session import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
DIGEST = 16  # bytes of a turn in a path
NO_ENDS = sha256().hexdigest()
LISTS = "conv_id long, turns array<struct<digest string, words long>>"

_NODE = {
    **dict.fromkeys(("depth", "number", "parent", "words", "n_convs", "conv_id", "parent_conv_id", "n_children", "n_leaves", "saved_tokens"), pa.int64()),
    **dict.fromkeys(("key", "parent_key", "ends_sha256", "ids"), pa.string()), "edge": pa.bool_(),
}
_SPARK = {pa.int64(): "long", pa.string(): "string", pa.bool_(): "boolean"}


def turn_lists(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text): its turns as digests with word counts.

    Turns are ordered by ``turn``, null first; turns with the same number by role, then by digest.  Repeated rows
    are turns too.  Null roles and texts are empty; rows without a ``conv_id`` are left out.  Texts stay where they are read.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(WORD)).cast("long")
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), digest.alias("digest"), words.alias("words")).alias("t"))
    ordered = F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words")))
    return rows.groupBy("conv_id").agg(ordered.alias("turns"))


class MessageQueue:
    """A priority queue of tuples that keeps ``room`` of them in memory and the others in sorted runs on disk."""

    def __init__(self, room: int) -> None:
        self.room, self.near, self.runs = room, [], []

    def push(self, item: tuple) -> None:
        heappush(self.near, item)
        if len(self.near) > self.room:
            run = TemporaryFile()
            for each in sorted(self.near):
                pickle.dump(each, run)
            run.seek(0)
            self.near = []
            self._next(run)

    def _next(self, run) -> None:
        try:
            heappush(self.runs, (pickle.load(run), id(run), run))
        except EOFError:
            run.close()

    def take(self, place: tuple) -> Iterator[tuple]:
        """Remove and yield, in order, all that start with ``place``, which nothing waiting comes before."""
        while True:
            far = self.runs and (not self.near or self.runs[0][0] < self.near[0])
            first = self.runs[0][0] if far else self.near[0] if self.near else None
            if first is None or first[: len(place)] != place:
                return
            if far:
                self._next(heappop(self.runs)[2])
            else:
                heappop(self.near)
            yield first


def shard_nodes(conversations: Iterable[tuple[int, bytes, list[int]]], chunk: int) -> Iterator[dict]:
    """The nodes of one shard's conversations (id, path, words of each turn), which come sorted by path and id.

    Nodes on the first and last path may continue in other shards; they are marked and carry a ``key``.  The ids of
    conversations that end at a node are hashed at once where all are here, and sent as text rows otherwise.
    """
    open_nodes: list[dict] = []
    numbers, before, ids = count(), b"", []

    def mark(nodes: list[dict], path: bytes) -> None:
        running, above = md5(), None
        for d, node in enumerate(nodes):
            running.update(path[DIGEST * (d - 1) : DIGEST * d] if d else b"")
            node |= {"edge": True, "key": running.hexdigest(), "parent_key": above}
            above = node["key"]

    def ended(whole: bool) -> Iterator[dict]:
        node, text = open_nodes[-1], ",".join(map(str, ids))
        if whole and node["n_convs"] == len(ids):
            node["ends_sha256"] = sha256(text.encode()).hexdigest()
        elif ids:
            node["key"] = md5(before).hexdigest()
            yield {"key": node["key"], "conv_id": ids[0], "ids": text}

    for nth, (path, group) in enumerate(groupby(conversations, lambda c: c[1])):
        if nth:
            yield from ended(whole=nth > 1)
        shared = 0
        while shared < min(len(path), len(before)) and path[shared : shared + DIGEST] == before[shared : shared + DIGEST]:
            shared += DIGEST
        while len(open_nodes) > shared // DIGEST + 1:
            yield open_nodes.pop()
        ids = []
        for conv, _, words in group:
            while len(open_nodes) <= len(path) // DIGEST:
                d = len(open_nodes)
                parent = open_nodes[-1]["number"] if d else None
                open_nodes.append({"depth": d, "number": next(numbers), "parent": parent, "words": words[d - 1] if d else 0, "n_convs": 0})
            if len(ids) == chunk:
                yield from ((r | {"key": md5(path).hexdigest()}) for r in [{"conv_id": ids[0], "ids": ",".join(map(str, ids))}])
                ids = []
            node = open_nodes[-1]
            node["conv_id"] = node.get("conv_id", conv)
            node["n_convs"] += 1
            ids.append(conv)
        before = path
        if not nth:
            mark(open_nodes, path)
    if open_nodes:
        yield from ended(whole=False)
        mark(open_nodes, before)
        yield from reversed(open_nodes)


def subtree_totals(nodes: Iterable[dict], room: int) -> Iterator[dict]:
    """Finished nodes, from ``nodes`` in reverse level order; each waits in the queue for its parent.

    An ``edge`` node is passed on with what its finished children add to it, as more may come from other shards.
    """
    queue = MessageQueue(room)
    sent = count()
    for node in nodes:
        if node["depth"] is None:
            yield node
            continue
        total = node | {k: node[k] or 0 for k in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
        for *_, conv, _, child in queue.take((-node["depth"], node["number"])):
            # The child with the smallest conversation comes first, so the parent's is known before any child leaves.
            total["conv_id"] = conv if total["conv_id"] is None else min(conv, total["conv_id"])
            total["n_children"] += 1
            for k in ("n_convs", "n_leaves", "saved_tokens"):
                total[k] += child[k]
            yield child | ({"parent_key": node["key"]} if node["edge"] else {"parent_conv_id": total["conv_id"], "parent_key": None})
        if node["edge"]:
            yield total
            continue
        total["n_leaves"] = total["n_leaves"] or 1
        total["saved_tokens"] += (total["n_convs"] - 1) * node["words"]
        if node["depth"]:
            queue.push((1 - node["depth"], node["parent"], total["conv_id"], next(sent), total))
        else:
            yield total


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            yield from batch.slice(i, 1000).to_pylist()


def _batches(rows: Iterator[dict], kinds: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(list(kinds.items()))
    while some := list(islice(rows, 5000)):
        yield pa.RecordBatch.from_pylist(some, schema=schema)


def _spark_schema(kinds: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {_SPARK[kind]}" for name, kind in kinds.items())


def _ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per key, from its id texts in order; a text is read, hashed and forgotten."""

    def run() -> Iterator[dict]:
        for key, texts in groupby(_rows(batches), lambda r: r["key"]):
            digest = sha256(next(texts)["ids"].encode())
            for t in texts:
                digest.update(b"," + t["ids"].encode())
            yield {"end_key": key, "sha": digest.hexdigest()}

    return _batches(run(), {"end_key": pa.string(), "sha": pa.string()})


def conversation_trie(conversations: DataFrame, chunk: int = 50_000, room: int = 200_000) -> DataFrame:
    """One row per node of the trie of ``conversations``, as :func:`turn_lists` gives them; an empty list of turns counts.

    ``conv_id`` (the smallest conversation through the node) and ``depth`` name a node, ``parent_conv_id`` its parent.
    ``n_convs``, ``n_children`` and ``n_leaves`` count the conversations through it, its children and the childless
    nodes below it or itself.  ``saved_tokens`` is the number of words below and in it that need no second copy, and
    ``ends_sha256`` hashes the ids of the conversations that end here.  No conversations give no nodes.

    ``conv_id`` must be unique.  A conversation's list of turns (about 50 bytes each, no text) must fit in a row.
    ``chunk`` ids are hashed or sent at a time; ``room`` messages wait in a task's memory.
    """
    paths = checkpoint(conversations.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words")))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(shard_nodes(((r["conv_id"], r["path"], r["words"]) for r in _rows(batches)), chunk), _NODE)

    by_key = _NODE | {"number": pa.string(), "parent": pa.string()}
    total = lambda kinds: lambda batches: _batches(subtree_totals(_rows(batches), room), kinds)
    shards = checkpoint(
        paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(build, _spark_schema(_NODE))
        .sortWithinPartitions(F.desc("depth"), "number").mapInArrow(total(_NODE), _spark_schema(_NODE))
    )
    merged = shards.where("edge").groupBy("depth", F.col("key").alias("number"), F.col("parent_key").alias("parent")).agg(
        F.max("words").alias("words"), F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    columns = [F.col(c) if c in merged.columns else F.col("number").alias(c) if c == "key" else F.lit(None).cast(_SPARK[k]).alias(c) for c, k in by_key.items()]
    # A few nodes a shard: those on its first and last path.
    top = checkpoint(merged.select(columns).coalesce(1).sortWithinPartitions(F.desc("depth"), "number").mapInArrow(total(by_key), _spark_schema(by_key)))
    ends = checkpoint(shards.where("ids is not null").select("key", "conv_id", "ids").repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_ends, "end_key string, sha string"))

    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "key", "parent_key"]
    nodes = shards.where("depth is not null and edge is null").select(names).unionByName(top.select(names))
    above = top.select(F.col("key").alias("above_key"), F.col("conv_id").alias("above"))
    return (
        nodes.join(sized_broadcast(above), F.col("parent_key") == F.col("above_key"), "left").join(sized_broadcast(ends), F.col("key") == F.col("end_key"), "left")
        .select(
            "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", "sha", F.lit(NO_ENDS)).alias("ends_sha256"),
        )
    )
