"""Number of tokens of every text, without encoding it.

A byte-level BPE joins neighbouring symbols of a word, always the pair of the lowest rank
next. A heap holds the pairs by rank and a linked list the symbols that are left, so a word
of n bytes takes n log n steps, however long it is. Each join removes one symbol: the count
is the number of bytes minus the number of joins, and no token ids are made.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import map_texts, small_batches

#: How the byte-level vocabularies cut a text into words.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose counts a task remembers, and the most characters of such a word.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 500_000, 64


def byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the characters
    from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


def symbols_left(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when no neighbouring pair has a rank."""
    n = len(symbols)
    symbols = [*symbols, None]  # the last place stands for both ends
    before, after = [*range(-1, n - 1), n], [*range(1, n + 1), n]
    waiting = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(waiting)
    joins = 0
    while waiting:
        rank, i = heappop(waiting)
        j = after[i]
        if ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two was joined to another symbol since
        symbols[i] += symbols[j]
        symbols[j] = None
        after[i] = after[j]
        before[after[j]] = i
        joins += 1
        for left in (before[i], i):
            new = ranks.get((symbols[left], symbols[after[left]]))
            if new is not None:
                heappush(waiting, (new, left))
    return n - joins


class _WordCounts(dict):
    """Tokens of each word, counted when first asked for."""

    def __init__(self, ranks: dict[tuple[str, str], int]):
        self.ranks, self.symbols = ranks, byte_symbols()

    def __missing__(self, word: str) -> int:
        count = symbols_left([self.symbols[byte] for byte in word.encode()], self.ranks)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count


def load_counter(vocabulary: str) -> Callable[[str], int]:
    """The function from a text to its number of tokens under a byte-level BPE file (.json).

    As in the tokenizers library, the text of a special token is one token, and no begin
    or end token is counted.
    """
    import regex
    from tokenizers import Tokenizer

    content = json.loads(Path(vocabulary).read_text(encoding="utf-8"))
    counts = _WordCounts({tuple(pair): rank for rank, pair in enumerate(content["model"]["merges"])})
    special = [regex.escape(token["content"]) for token in content["added_tokens"]]
    special = regex.compile("|".join(special) or r"(?!)")
    word = regex.compile(WORD)
    cut = Tokenizer.from_file(vocabulary).pre_tokenizer.pre_tokenize_str

    def count(text: str) -> int:
        parts = special.split(text)
        total = len(parts) - 1
        for part in parts:
            words = [part[a:b] for _, (a, b) in cut(part)] if _recent(part) else word.findall(part)
            total += sum(map(counts.__getitem__, words))
        return total

    return count


def _recent(text: str) -> bool:
    """True for characters so new that one library may know them as letters and another not."""
    return not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text))


def _counted(vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counter(vocabulary)
        for rows in small_batches(batches):
            tokens = [count(text) if text else 0 for text in rows["text"].to_pylist()]
            size = pa.compute.binary_length(rows["text"]).fill_null(0).cast(pa.int64())
            yield pa.record_batch([rows["doc_id"], size, pa.array(tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count the tokens of each row of ``docs`` (doc_id, text) under a byte-level BPE file.

    One row comes back for each: doc_id, n_bytes (UTF-8 length) and n_tokens. A null or
    empty text has none of either. Repeated rows are counted one by one, a null doc_id is
    kept, an empty table gives no rows, and other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_texts(rows, _counted(vocabulary), "doc_id long, n_bytes long, n_tokens long")
