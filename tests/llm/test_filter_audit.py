"""The filter audit against a plain replay of every order, on made-up documents."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from churnlab.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, note string, failed string, part int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents():
    rng = random.Random(5)
    texts = [None, "", " \n\x0b", "a\x1cb \x85 c", "É" * 30, "#", "A" * 300, " ".join("wW" for _ in range(5000))]
    for n in (3, 199, 200, 201, 400, 30_000):
        for spread in (2, n // 2 + 1, n):
            texts.append(" ".join(rng.choice(("w", "W", "ö", "|"))[: rng.random() > 0.01] + str(i % spread) for i in range(n)))
    texts += [rng.choice(texts) for _ in range(60)]
    rows = [(i * 7 % len(texts), t, (None, "", "a", "b")[rng.randrange(4)], "x", "y", 1) for i, t in enumerate(texts)]
    return rows + [rows[30], (None, texts[20], "a", "x", "y", 1)]


def failed(rows) -> list[str]:
    smallest = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        tests = [
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search(r"[#$%&*|]", text)),
            doc_id is not None and smallest[text] < doc_id,
        ]
        out.append("".join(f for f, t in zip("ABCDE", tests) if t))
    return out


def test_audit_equals_a_replay_of_every_order(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_ENTRIES", 1000)
    rows = made_up_documents()
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, len(rows), 2)] + [(0, None, 1), (None, 1, 1), (9999, 1, 1)]
    quality, toxic = {0: 0} | {i: q for i, q, _ in labels[:-3]}, {i: t for i, _, t in labels[:-3]} | {0: 1}

    want = defaultdict(Counter)
    for (doc_id, _, source, *_), fails in zip(rows, failed(rows)):
        for order in itertools.permutations("ABCDE"):
            gone = False
            for step, f in enumerate(order, 1):
                row = want[source or "", "".join(order), step]
                removed = f in fails and not gone
                row["removed"] += removed
                row["redundant"] += f in fails and gone
                row["unique_fails"] += fails == f
                row["good_lost"] += removed and quality.get(doc_id) == 1
                row["toxic_lost"] += removed and toxic.get(doc_id) == 1
                want[source or "", f]["shapley"] += removed
                gone = gone or removed
                row["kept"] += not gone
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = filter_audit.audit(filter_audit.failed_filters(docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == 3 * 600
    for r in found:
        key = r["part"], r["filter_order"], r["step"]
        row = want[key] | want[r["part"], r["filter_order"][r["step"] - 1]]
        assert {n: r[n] for n in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")} == {
            n: row[n] for n in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
        }, key


def test_matrix_holds_every_word(spark, monkeypatch):
    """Shards and dictionary give back the word counts of each document."""
    monkeypatch.setattr(filter_audit, "SHARD_ENTRIES", 50)
    rows = made_up_documents()[:40]
    monkeypatch.setattr(filter_audit, "NUMBERED_WORDS", 20)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    matrix, dictionary = filter_audit.document_terms(docs, F.col("doc_id"))
    words = {r["word_id"]: bytes(r["word"]).decode() for r in dictionary.collect()}
    assert len(set(words.values())) == len(words)
    found = {}
    for shard in matrix.collect():
        starts, columns, counts = np.frombuffer(shard["starts"], "<i8"), np.frombuffer(shard["columns"], "<i8"), np.frombuffer(shard["counts"], "<i4")
        for notes, a, b in zip(shard["notes"], starts, starts[1:]):
            found[notes["note"]] = {words[c]: n for c, n in zip(columns[a:b].tolist(), counts[a:b].tolist())}
    assert found == {r[0]: dict(Counter(WORD.findall(r[1] or ""))) for r in rows}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.failed_filters(spark.createDataFrame([], SCHEMA)), none).count() == 0
    one = filter_audit.failed_filters(spark.createDataFrame([(1, None, None, "x", "y", 1)], SCHEMA))
    assert filter_audit.audit(one, none).agg(F.sum("removed")).first()[0] == 120
