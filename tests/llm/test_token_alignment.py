"""Groups and counts of links match plain loops over the tokens that both libraries give."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from denryu.llm.token_alignment import MODEL, TOKENIZER, add_link_counts, align_tokens, shared_ends

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER, MODEL)]


def made_up_texts() -> list:
    rng = random.Random(9)
    bits = ["the", " the", "  ", " ", "\n", "\t", "strengthening", "é", "　", "12", "▁", "<s>", "<|endoftext|>", "日本語", "🦊", " of", ".", "\x00"]
    return [None, "", " ", "  ", "\n", "a b c " * 3000, *("".join(rng.choices(bits, k=rng.randint(1, 30))) for _ in range(300))]


def tokens_of(text: str, plain: Tokenizer, pieces: SentencePieceProcessor) -> tuple[list, list]:
    signs = {c: bytes([b]) for b, c in zip(range(256), byte_alphabet(), strict=True)}
    a = [(i, b"".join(signs[c] for c in plain.id_to_token(i))) for i in plain.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
    return a, b


def byte_alphabet() -> list[str]:
    keep = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    later = iter(range(256, 512))
    return [chr(b) if b in keep else chr(next(later)) for b in range(256)]


def test_shared_ends():
    rng = random.Random(2)
    for size in (1, 2, 5, 300, 5000):
        for share in (0.1, 0.9):
            a, b = (np.array(sorted({*rng.sample(range(2 * size), int(share * 2 * size)), 2 * size})) for _ in range(2))
            in_a, in_b = shared_ends(a, b)
            assert a[in_a].tolist() == b[in_b].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def test_groups_and_counts_match_plain_loops(spark):
    texts = made_up_texts()
    plain, pieces = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    plain.encode_special_tokens = True
    expected, links = {}, {}
    for i, text in enumerate(texts):
        a, b = tokens_of(text, plain, pieces) if text else ([], [])
        if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
            expected[i], links[i] = (0, 0, 0, ""), []
            continue
        groups, own, rest, done_a, done_b = [], [], iter(b), 0, 0
        group_a, group_b = [], []
        for token, spelled in a:
            group_a.append(token)
            done_a += len(spelled)
            while done_b < done_a:
                other, spelled_b = next(rest)
                group_b.append(other)
                done_b += len(spelled_b)
            if done_a == done_b:
                groups.append(f"{','.join(map(str, group_a))}|{','.join(map(str, group_b))}")
                own.append((group_a[-1], group_b[-1]))
                group_a, group_b = [], []
        expected[i], links[i] = (len(a), len(b), len(groups), ";".join(groups)), own
    counts = Counter(pair for own in links.values() for pair in own)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert sum(1 for e in expected.values() if e[0]) > 100

    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(4)
    aligned = align_tokens(docs, *PATHS)
    for most_frequent in (1_000_000, 20):
        rows = add_link_counts(aligned, most_frequent).collect()
        assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups) for r in rows} == expected
        sums = {i: (len(own), sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own)) for i, own in links.items()}
        assert {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in rows} == sums
    assert add_link_counts(align_tokens(docs.limit(0), *PATHS)).count() == 0
