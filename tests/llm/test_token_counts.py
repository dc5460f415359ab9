"""Token counts against the tokenizer run on each whole text."""

import os
import random

from sentencepiece import SentencePieceProcessor

from denryu.llm.token_counts import MODEL, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def test_matches_the_tokenizer(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "  ", "   ", " a", "a ", "a  ", "a  b", "a   b\n  c ", "\n", "\n ", " \n", "<s> x</s><unk>", "▁a ▁ b", "é𝄞 日本語　x", "\x00 \x07a", "x" * 3000]
    texts += ["".join(rng.choice(["the", "Then ", " ", "  ", "\n", "ing", ".", "ß", "▁", "\t", "9"]) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    encode = SentencePieceProcessor(model_file=PATH).encode
    want = {i: (len((t or "").encode()), len(encode(t or ""))) for i, t in enumerate(texts)}
    for table in (0, 50):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, PATH, table_size=table).collect()}
        assert {i: (texts[i], got[i], want[i]) for i in want if got[i] != want[i]} == {}
    assert count_tokens(docs.limit(0), PATH).count() == 0
