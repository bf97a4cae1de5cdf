"""Words of whole Arrow text columns as NumPy arrays.

A batch of texts is one byte buffer with row offsets. Working on that buffer finds and hashes all
words of a batch in a few vectorised passes, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multiplier of the polynomial hash over a word's bytes, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: True for the bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


#: Bytes of a buffer that are hashed at once.
_PIECE = 1 << 22


def batches_of_text(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in parts with about ``size`` bytes of ``text``, or with one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
        for a, b in _pieces(ends, size):
            yield batch.slice(a, b - a)


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the offsets of the rows in them. A null has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the row it belongs to. No word crosses two rows."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[offsets < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    last = inside[:-1] & (first[1:] | ~inside[1:])
    ends = np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def without_words(texts: pa.Array, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, row: np.ndarray, gone: np.ndarray) -> pa.Array:
    """``texts`` without the words that ``gone`` marks. Kept words keep the white space after them."""
    if not gone.any():
        return texts
    rows, whole = texts.to_pylist(), data.tobytes()
    bounds = np.searchsorted(row, np.arange(len(rows) + 1))
    for r in np.unique(row[gone]):
        a, b = bounds[r], bounds[r + 1]
        turns = np.flatnonzero(np.diff(gone[a:b], prepend=True, append=True)) + a
        # A kept stretch runs to the next removed word, or to the end of the text.
        end = [starts[t] if t < b else offsets[r + 1] for t in turns[1::2]]
        rows[r] = b"".join(whole[s:e] for s, e in zip(starts[turns[::2]], end, strict=True)).decode()
    return pa.array(rows, pa.string())


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's bytes, taken from running sums over pieces of the buffer. Memory for them is bounded by
    the size of a piece or of the longest word."""
    hashes = np.empty(len(starts), np.uint64)
    for a, b in _pieces(ends, _PIECE):
        first = starts[a]
        hashes[a:b] = _hash_words(data[first : ends[b - 1]], starts[a:b] - first, ends[a:b] - first)
    return hashes


def _pieces(ends: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Ranges of rows that end in the same ``size`` bytes of a buffer; ``ends`` doesn't fall."""
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(ends)], strict=True)) if len(ends) else []


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    powers = np.full(len(data) + 1, _BASE, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    powers[1:] = _INVERSE
    np.cumprod(powers, out=powers)
    return mix((sums[ends] - sums[starts]) * powers[starts])


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive words, before mixing."""
    n = max(len(words) - length + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return total


#: Maps every ASCII byte that is not a digit or lower-case letter to a space.
_PLAIN = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else 0x20 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Words in lower case as UTF-8: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode().lower().translate(_PLAIN).split()


def plain_buffer(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, with the words of ``plain_words`` between spaces, and the offsets of the rows."""
    plain = [(t or "").encode().lower().translate(_PLAIN) for t in texts]
    return np.frombuffer(b"".join(plain), np.uint8), np.cumsum([0, *map(len, plain)])
