"""Packed sequences are gapless, hold every token once and are close to the least possible number."""

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from denryu.llm.byte_bpe import ByteTokenizer
from denryu.llm.packing import TOKENIZER, best_fit, crossover, evolve, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def made_up_texts():
    rng = random.Random(6)
    bits = ["the", " the", "  ", " ", "\n", "   ", "\t", "!", "é", "　", "\x1c", "'s", "12", "\x00", "<|endoftext|>", " \n", "日本"]
    return ["".join(rng.choices(bits, k=rng.randint(0, 40))) for _ in range(800)]


def test_ids_match_the_tokenizer():
    every_sign = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    texts = ["", " ", "  ", "a  b", "a   b", " " * 1_000_000 + "a", " " * 9_999 + "a", "".join(every_sign), " ".join(every_sign), *made_up_texts()]
    library = Tokenizer.from_file(PATH)
    for plain in (False, True):
        library.encode_special_tokens = plain
        encode = ByteTokenizer(PATH, plain).encode
        assert [t for t in texts if encode(t).tolist() != library.encode(t, add_special_tokens=False).ids] == []


def test_best_fit_and_crossover_keep_every_piece():
    rng = random.Random(7)
    for capacity in (10, 100, 1024):
        demand = Counter(rng.choices(range(1, capacity + 1), k=500))
        a, b = best_fit(demand, capacity), best_fit(demand, capacity, order=sorted(demand))
        for packing in (a, b, crossover(a, b, demand, capacity, rng), evolve(demand, capacity, [b], rng, 10)):
            assert max(map(sum, packing)) <= capacity
            assert sum((Counter(p * n) for p, n in packing.items()), Counter()) == demand
        assert evolve(demand, capacity, [b], rng, 10).total() <= a.total()


def test_sequences_are_whole(spark):
    rng = random.Random(8)
    texts = [None, "", "a " * 5000, "b " * 1023, *(" ".join(rng.choices(["one", "two", "three"], k=rng.randint(1, 1500))) for _ in range(200))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(7, texts[7], 0), (None, "x", 0)], "doc_id long, text string, piece int").repartition(5)
    rows = pack_documents(docs, PATH).collect()
    plain, sequences, starts = Tokenizer.from_file(PATH), defaultdict(list), Counter()
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        ids = [*plain.encode((texts[r.doc_id] or "") if r.doc_id is not None else "x", add_special_tokens=False).ids, 2]
        assert r.ids_crc32 == crc32(np.array(ids[r.start : r.start + r.length], dtype="<u4").tobytes())
        assert r.length == 1024 or r.piece == 0
        starts[r.doc_id] += r.length
    for own in sequences.values():
        own.sort()
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:], strict=False)) and sum(own[-1]) <= 1024
    assert starts[0] == 1 and starts[7] % 2 == 0
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 1024 + 1
    assert pack_documents(docs.limit(0), PATH).count() == 0
