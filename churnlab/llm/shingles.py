"""Word shingles of whole texts as 64-bit hashes, computed on the UTF-8 bytes of many
texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20_240_229)
#: A random odd number for each byte; A-Z have those of a-z, white space has 0.
_BYTE = _RNG.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text hashed at once, longer texts excepted; arrays of about 40 times this size are held.
CHUNK_BYTES = 1 << 18


def stirred(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers over their whole range, one to one."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, _STEP, np.uint64))


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in ``data``, texts end to end, and the number of words in each text."""
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    starts_of_texts = np.concatenate([[0], ends[:-1]])
    inside = starts_of_texts[starts_of_texts < len(data)]
    first[inside] = word[inside]
    starts = np.flatnonzero(first)
    counts = np.searchsorted(starts, ends) - np.searchsorted(starts, starts_of_texts)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    sums = np.add.reduceat(_BYTE[data[starts[0] :]] * _powers(int(lengths.max()))[place], starts - starts[0])
    return stirred(sums), counts


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array without nulls into runs of rows: first row, bytes, end of each text."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row + 1 : end + 1] - offsets[row]
        row = end


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text.

    A-Z count as a-z. A text with fewer words has its whole sequence as one shingle, and
    one without words or a null has none.
    """
    for _, data, ends in text_chunks(texts.fill_null("")):
        hashes, counts = word_hashes(data, ends)
        sums = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
        for k, step in enumerate(_powers(size)):
            sums += stirred(hashes[k : k + len(sums)] + np.uint64(k)) * step
        sums = stirred(sums)
        at = 0
        for n in counts.tolist():
            if n >= size:
                yield np.unique(sums[at : at + n - size + 1])
            elif n:
                own = np.append(hashes[at : at + n], np.uint64(n))
                yield stirred((own * _powers(n + 1)[::-1]).sum(keepdims=True))
            else:
                yield np.zeros(0, np.uint64)
            at += n
