"""Token counts against the tokenizers library, on made-up texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from churnlab.llm import token_counts


@pytest.fixture(scope="module")
def vocabulary():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def made_up_texts():
    """Random characters of all planes, also recent ones, special strings and very long words."""
    rng = random.Random(2)
    alphabet = [*map(chr, range(9, 127)), "é", "ß", "中", "՘", "\U00010940", "\x85", "\x1c", "　", "’", "<|endoftext|>", "ing", " the"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(80))) for _ in range(400)]
    return [*texts, None, "", " ", "<|endoftext|>" * 3, "<|endoftext", " " * 400_000, "\n" * 400_000 + "x", "ab" * 60_000, "don't we'll"]


def test_counts_equal_the_library(spark, vocabulary):
    texts = made_up_texts()
    library = Tokenizer.from_file(vocabulary)
    want = {(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    rows = [(i, t, 3, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, n_bytes string").repartition(3)
    assert {tuple(r) for r in token_counts.count_tokens(docs, vocabulary).collect()} == want


def test_odd_tables(spark, vocabulary):
    docs = spark.createDataFrame([(None, "a"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert sorted(map(tuple, token_counts.count_tokens(docs, vocabulary).collect()), key=str) == [(1, 3, 2), (1, 3, 2), (None, 1, 1)]
    assert token_counts.count_tokens(docs.limit(0), vocabulary).count() == 0


def test_lowest_rank_joins_first():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "bc"): 2, ("c", "a"): 3}
    assert token_counts.symbols_left(list("abc"), ranks) == 1
    assert token_counts.symbols_left(list("abab"), ranks) == 2
    assert token_counts.symbols_left(list("cabc"), ranks) == 2
    assert token_counts.symbols_left([], ranks) == 0
