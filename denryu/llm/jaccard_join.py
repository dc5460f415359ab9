"""Group documents whose sets of word shingles overlap, by an exact similarity join.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold;
a group is everything that links connect.  The join is exact in three steps:

1.  Documents with the same set become one class, so exact copies cost nothing further.
2.  Two linked sets differ in few shingles.  Dealing every set's shingles by hash into a few
    more parts than that number leaves at least one part equal in both.  Classes that
    share a part meet in the cluster of the smallest class that has it.
3.  Each cluster is searched for T-occurrences with DivideSkip: a set that links with the
    query occurs in at least T of the query's inverted lists, so all but the T-1 longest
    lists are heap-merged, and only what they yield is looked up in the long ones by
    binary search.  The cluster's smallest class asks first; all that link with it are
    connected, so only the others ask again.

A cluster above ``block_shingles`` is cut into blocks, so no task holds a large group.  Each
block meets the smallest class; then the sets that don't link with it, usually few, are
compared with the other blocks.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import merge

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from denryu.llm.components import components
from denryu.llm.words import list_column, mix, shingle_hashes, text_rows, word_hashes
from denryu.session import checkpoint

CLASS_GROWTH = 1.5
FEW_PARTS = 8
#: In place of a group of asking sets: all sets of the block are compared with each other.
WHOLE_BLOCK = -1
BATCH_PLACES = 256
#: One in so many texts is looked at to find keys that very many classes share.
KEY_SAMPLE = 1000
#: At most so many such keys are sent to all tasks.
MOST_HOT_KEYS = 100_000


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted; a shorter text is one shingle."""
    words = word_hashes(text)
    return np.unique(shingle_hashes(words, min(size, max(1, len(words)))))


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which sets with a Jaccard similarity of ``percent`` or more share one.

    Sets whose sizes fall into one size class are dealt into the same number of parts.  A
    set within reach of the class below also gets that class's keys.  With s the smaller
    size, linked sets differ in at most s * (100 - percent) / percent shingles.
    An empty part says little, so where there are many parts, one more is made instead.
    """
    size, keys, top = len(shingles), [], 1
    while size and top * 100 < size * percent:
        top = max(top + 1, int(top * CLASS_GROWTH))
    while size:
        differ = top * (100 - percent) // percent
        parts = differ + 1 + (differ + 1 >= FEW_PARTS)
        part = (shingles % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        used, first = np.unique(part[order], return_index=True)
        sums = np.zeros(parts, dtype=np.uint64)
        sums[used] = np.add.reduceat(mix(shingles)[order], first)
        which = used if parts >= FEW_PARTS else np.arange(parts)
        keys.append(mix(sums[which] + mix(which.astype(np.uint64) + np.uint64(top << 32))))
        if top >= size:
            break
        top = max(top + 1, int(top * CLASS_GROWTH))
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, dtype=np.int64)


def _describe(size: int, percent: int | None):
    """Size and digest of each text's set, and its part keys if ``percent`` is given."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_rows(batches, "text", lower=True):
            counts, digests, keys = [], [], []
            for text in texts:
                shingles = shingle_set(text, size)
                counts.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                if percent:
                    keys.append(part_keys(shingles, percent))
            own = {"id": batch.column("id"), "n_shingles": pa.array(counts, pa.int64()), "digest": pa.array(digests, pa.binary())}
            yield pa.record_batch(own | {"keys": list_column(keys, pa.int64())} if percent else own)

    return run


def _members(size: int):
    """Each class's sorted shingles, once for every place where it is compared."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_rows(batches, "text", lower=True):
            for id_, text, places in zip(batch.column("id").to_pylist(), texts, batch.column("places").to_pylist(), strict=True):
                shingles = shingle_set(text, size).tobytes()
                for i in range(0, len(places), BATCH_PLACES):
                    some = places[i : i + BATCH_PLACES]
                    yield pa.record_batch(
                        {c: pa.array([p[c] for p in some], pa.int64()) for c in ("cluster", "block", "askers", "asks")}
                        | {"id": pa.array([id_] * len(some), pa.int64()), "shingles": pa.array([shingles] * len(some), pa.binary())}
                    )

    return run


def linked_sets(sets: list[np.ndarray], percent: int, asking: int) -> list[tuple[int, int]]:
    """Links (i, j), i < j, that connect each of the first ``asking`` sets with all later sets linked at ``percent`` similarity.

    Two sets that links already connect get no link of their own.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    postings = owner[np.argsort(token, kind="stable")]
    begins = np.concatenate(([0], np.cumsum(count)))
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    group, links = np.arange(len(sets)), []
    for q in range(asking):
        own = token[offsets[q] : offsets[q + 1]]
        own = own[np.argsort(count[own], kind="stable")]
        need = -(-percent * len(own) // 100)
        lists = [postings[begins[t] : begins[t + 1]] for t in own]
        short = [p[np.searchsorted(p, q, side="right") :].tolist() for p in lists[: len(own) - need + 1] if len(p) > 1]
        seen = Counter(merge(*filter(None, short)))
        if not seen:
            continue
        found = np.fromiter(seen.keys(), dtype=np.int64)
        overlap = np.fromiter(seen.values(), dtype=np.int64)
        wanted = (group[found] != group[q]) & (sizes[found] * 100 >= percent * sizes[q]) & (sizes[q] * 100 >= percent * sizes[found])
        found, overlap = found[wanted], overlap[wanted]
        for k, posting in enumerate(lists[len(own) - need + 1 :]):
            if not len(found):
                break
            at = np.searchsorted(posting, found)
            overlap = overlap + (posting[np.minimum(at, len(posting) - 1)] == found)
            can = overlap + need - 2 - k >= need
            found, overlap = found[can], overlap[can]
        linked = found[overlap * 100 >= percent * (sizes[found] + sizes[q] - overlap)]
        for j in linked:
            if group[j] != group[q]:
                links.append((q, int(j)))
                group[group == group[j]] = group[q]
    return links


def linked_cluster(sets: list[np.ndarray], percent: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Links that connect all linked sets, and the sets that have no link with the first one."""
    links = linked_sets(sets, percent, 1)
    near = [0, *(j for _, j in links)]
    far = sorted(set(range(len(sets))).difference(near))
    order = far + near
    again = linked_sets([sets[i] for i in order], percent, len(far)) if far else []
    return links + [(order[i], order[j]) for i, j in again], far


def _search(percent: int):
    """Links (a, b) of one block; a set without a link with the cluster's smallest class is linked with itself."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("asks", "descending"), ("id", "ascending")])
        ids = table.column("id").to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
        if table.column("askers")[0].as_py() == WHOLE_BLOCK:
            links, far = linked_cluster(sets, percent)
            links += [(i, i) for i in far]
        else:
            links = linked_sets(sets, percent, int(table.column("asks").to_numpy().sum()))
        a, b = zip(*links, strict=True) if links else ((), ())
        cluster = pa.array([table.column("cluster")[0].as_py()] * len(links), pa.int64())
        return pa.table({"cluster": cluster, "a": pa.array(ids[list(a)], pa.int64()), "b": pa.array(ids[list(b)], pa.int64())})

    return run


def _compare(texts: DataFrame, places: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Stored links (cluster, a, b) among the sets that meet at ``places`` (class, places)."""
    return checkpoint(
        texts.join(places, F.col("id") == F.col("class")).select("id", "text", "places")
        .mapInArrow(_members(shingle_words), "cluster long, block long, askers long, asks long, id long, shingles binary")
        .groupBy("cluster", "block", "askers").applyInArrow(_search(percent), "cluster long, a long, b long")
    )


def _place(block: Column, askers: Column, asks: int) -> Column:
    return F.struct("cluster", block.cast("long").alias("block"), askers.cast("long").alias("askers"), F.lit(asks).cast("long").alias("asks"))


def _numbers(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _clusters(classes: DataFrame, hot: DataFrame) -> DataFrame:
    """(cluster, class, n): each class (class, n, keys) with the smallest classes that share a key with it.

    A key's classes are sorted in one task.  Those of a key in the small table ``hot`` never
    meet: their smallest class is found by a partial aggregate and sent to all tasks.
    """
    keyed = classes.select("class", "n", F.explode("keys").alias("key"))
    in_order = Window.partitionBy("key").orderBy("class").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = lambda rows: rows.withColumn("cluster", F.first("class").over(in_order)).select("cluster", "class", "n")
    if hot.isEmpty():
        found = first(keyed)
    else:
        common = keyed.join(F.broadcast(hot), "key")
        # With n in the minimum, all three readers need the same columns, and Spark makes the keys once.
        least = common.groupBy("key").agg(F.min(F.struct("class", "n")).alias("least")).select("key", F.col("least.class").alias("cluster"))
        found = first(keyed.join(F.broadcast(hot), "key", "left_anti")).unionByName(common.join(F.broadcast(least), "key").select("cluster", "class", "n"))
    return found.where("cluster <> class").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80, block_shingles: int = 1_000_000, hot_key: int = 1_000_000) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    ASCII letters count as lower case.  ``n_shingles`` is the size of the document's set and
    ``component_id`` the smallest id that links lead to.  A null or wordless text has an
    empty set and is linked with nothing.  ``id_col`` is a bigint column; rows with a null
    id keep a null component.  Rows that repeat an id count as that one document.
    ``block_shingles`` and ``hot_key`` (classes that share a key) say how much one task
    takes on; they don't change the result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    some = "n_shingles > 0 and id is not null"
    schema = "id long, n_shingles long, digest binary"
    described = checkpoint(texts.mapInArrow(_describe(shingle_words, None), schema))
    # The keys are as large as the texts, so they are made in a pass of their own and never stored.
    classes = lambda rows: rows.mapInArrow(_describe(shingle_words, percent), f"{schema}, keys array<long>").where(some).groupBy("digest").agg(
        F.min("id").alias("class"), F.min("n_shingles").alias("n"), F.first("keys").alias("keys")
    )
    one_in = min(KEY_SAMPLE, hot_key)
    sample = classes(texts.where(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0)).select(F.explode("keys").alias("key"))
    hot = sample.groupBy("key").count().where(F.col("count") * one_in >= hot_key).orderBy(F.desc("count"), "key").limit(MOST_HOT_KEYS)
    pairs = checkpoint(_clusters(classes(texts), checkpoint(hot.select("key"))))
    blocks = pairs.groupBy("cluster").agg(F.ceil(F.sum("n") / block_shingles).alias("blocks"))
    in_block = F.pmod(F.xxhash64("class"), F.col("blocks"))
    by_class = lambda places: places.groupBy("class").agg(F.flatten(F.collect_list("places")).alias("places"))
    whole = F.lit(WHOLE_BLOCK)
    heads = blocks.select(F.col("cluster").alias("class"), F.transform(_numbers("blocks"), lambda b: _place(b, whole, 1)).alias("places"))
    members = pairs.join(blocks, "cluster").select("class", F.array(_place(in_block, whole, 0)).alias("places"))
    links = _compare(texts, by_class(members.unionByName(heads)).hint("merge"), shingle_words, percent)

    cut = checkpoint(pairs.join(blocks.where("blocks > 1"), "cluster").withColumn("block", in_block))
    far = cut.join(links.where("a = b").select("cluster", F.col("a").alias("class")), ["cluster", "class"])
    if not far.isEmpty():
        groups = far.groupBy("cluster").agg(F.ceil(F.sum("n") / block_shingles).alias("groups"))
        group = F.pmod(F.xxhash64("class", F.lit(1)), F.col("groups"))
        others = F.filter(_numbers("blocks"), lambda b: b != F.col("block"))
        asked = cut.join(groups, "cluster").select("class", F.transform(_numbers("groups"), lambda g: _place(F.col("block"), g, 0)).alias("places"))
        asking = far.join(groups, "cluster").select("class", F.transform(others, lambda b: _place(b, group, 1)).alias("places"))
        links = links.unionByName(_compare(texts, checkpoint(by_class(asked.unionByName(asking))), shingle_words, percent))
    found = components(links.select("a", "b"))
    return (
        described.join(described.where(some).groupBy("digest").agg(F.min("id").alias("class")), "digest", "left").join(found, F.col("class") == F.col("node"), "left")
        .select("id", "n_shingles", F.coalesce("component", "class", "id").alias("component_id"))
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of distinct 3-word shingles and its group at 90 % similarity."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicate_groups(docs, shingle_words=3, percent=90).withColumnRenamed("id", "doc_id")
