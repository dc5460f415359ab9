"""Words of whole texts and their 64-bit hashes, computed with numpy inside Spark tasks.

A word is a run of bytes other than ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return), the same split as ``bytes.split()``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BLOCK_WORDS = 1 << 16
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value; one to one."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << n.bit_length()
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            globals()[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers, _inverses


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which each word of ``data`` (uint8) starts and ends."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """One uint64 hash per word of ``text``, the same for equal words anywhere.

    A word's hash is a polynomial of its bytes.  Texts are hashed a block of words at a
    time, so memory does not grow with eight bytes for each byte of a very long text.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_spans(data)
    out = np.empty(len(starts), dtype=np.uint64)
    for i in range(0, len(starts), _BLOCK_WORDS):
        s, e = starts[i : i + _BLOCK_WORDS], ends[i : i + _BLOCK_WORDS]
        first, size = s[0], e[-1] - s[0]
        powers, inverses = _power_tables(int(size) + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((data[first : e[-1]] + np.uint64(1)) * powers[:size], out=sums[1:])
        out[i : i + len(s)] = (sums[e - first] - sums[s - first]) * inverses[s - first]
    return mix(out)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, in text order."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, dtype=np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(_BASE) + words[k : k + n]
    return mix(out)


def text_rows(batches: Iterable[pa.RecordBatch], text: str, lower: bool = False) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Each Arrow batch with the UTF-8 bytes of its texts; a null text has none."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]
        yield batch, [t.translate(LOWER) for t in texts] if lower else texts


def list_column(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column with one list per array."""
    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
