"""Token ids of a byte-level BPE tokenizer, with the bytes of each token."""

from __future__ import annotations

import json
import os
import re

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

#: How these tokenizers cut a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The fast library gives up on much longer runs of white space.
LONG_GAP = 10_000


def byte_signs() -> dict[str, int]:
    """The character by which a byte-level vocabulary writes each byte: printable ones are themselves, others follow from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Encodes as the ``tokenizers`` file at ``path`` does without special tokens, several times faster.

    With ``plain`` the special strings are ordinary text inside a text; otherwise they are one token each.
    """

    def __init__(self, path: str, plain: bool = False) -> None:
        with open(path, encoding="utf-8") as file:
            known = json.load(file)
        self.path, self.plain = path, plain
        self.special = {t["content"]: t["id"] for t in known["added_tokens"]}
        signs = byte_signs()
        ranks = {bytes(map(signs.__getitem__, t)): i for t, i in known["model"]["vocab"].items() if t not in self.special}
        self.bytes = dict(zip(ranks.values(), ranks, strict=True)) | {i: t.encode() for t, i in self.special.items()}
        self.fast = Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={} if plain else self.special)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as unsigned 32-bit numbers."""
        if len(text) > LONG_GAP and re.search(rf"\s{{{LONG_GAP}}}", text):
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            slow = Tokenizer.from_file(self.path)
            slow.encode_special_tokens = self.plain
            ids = slow.encode(text, add_special_tokens=False).ids
        elif self.plain or not any(s in text for s in self.special):
            ids = self.fast.encode_ordinary(text)
        else:
            ids = self.fast.encode(text, allowed_special="all")
        return np.array(ids, dtype="<u4")
