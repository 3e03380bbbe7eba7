"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.llm import chat, exact_dedup, jaccard, jobs, language, licenses, mixing, packing, quality, toxicity, warc
from churnlab.workarea import run_area

SCHEMA = "doc_id long, text string, source string, lang string, block string, keep_id long, run string"
WORDS = [a + b for a in ("ka", "lo", "mi", "re", "su", "ta") for b in ("ben", "dor", "fil", "gan", "hem", "nox", "pir")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, odd and very long texts, nulls, clashing column names."""
    base = prose(1, 300)
    near = [" ".join(w if (i + k) % 40 else f"edit{k}" for i, w in enumerate(base.split())) for k in range(12)]
    texts = [base, base, base.upper(), *near, None, "", " \t\n", "one", "one two", "ONE two", prose(2, 4), prose(3, 30_000), "é" * 500, "a" * 3000, *(prose(i, 60) for i in range(10, 40))]
    return [(i, t, (None, "a", "b", "b", "b")[i % 5], "en", "x", 7, "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows, empty):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).digest()) for t, g in groups.items() for i in g}
    for incoming in (F.col("doc_id") % 2 == 0, F.lit(True), F.lit(False), F.lit(None).cast("boolean")):
        found = exact_dedup.find_copies(docs, incoming).collect()
        assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in found} == want
    assert exact_dedup.find_copies(empty, F.lit(True)).count() == 0


def test_first_load_is_dealt_to_buckets(docs, monkeypatch):
    """A large batch is dealt out even when the snapshot is empty."""
    used, positives = [], exact_dedup.positives
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_FILTER", 5)
    monkeypatch.setattr(exact_dedup, "positives", lambda batch, filters, buckets: used.append(buckets) or positives(batch, filters, buckets))
    assert exact_dedup.find_copies(docs, F.lit(True)).count() == docs.count() and used[0] > 5


@pytest.mark.parametrize("n", [1, 2, 3, 10, 1000, 30_000])
def test_fuse_filter(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64))
    built = exact_dedup.build_filter(keys)
    assert exact_dedup.may_contain(keys, *built).all()
    assert exact_dedup.may_contain(keys ^ np.uint64(2**63), *built).mean() < 0.02 or n < 100


def shingles(text: str | None, size: int) -> frozenset:
    words = [w.lower() for w in (text or "").replace("é", "\x00").split()]
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 50), (2, 60)])
def test_near_copies(docs, rows, size, percent):
    sets = {r[0]: shingles(r[1], size) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = {r[0]: (r[1], r[2]) for r in jaccard.near_copies(docs, size, percent).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_copies_in_parts(docs, monkeypatch):
    """Blocks that are cut into many parts give the same groups."""
    want = sorted(jaccard.near_copies(docs, 4, 85).collect())
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 3)
    assert sorted(jaccard.near_copies(docs, 4, 85).collect()) == want


def test_near_copies_of_odd_tables(spark, empty):
    assert jaccard.near_copies(empty).count() == 0
    twice = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert sorted(jaccard.near_copies(twice).collect(), key=str) == [(1, 2, 1), (1, 2, 1), (3, 2, 1), (None, 2, None)]


@pytest.mark.parametrize("group_bytes", [packing.GROUP_BYTES, 20_000])
def test_packing_round_trip(docs, rows, empty, group_bytes):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    coder = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    assert packing.load_encoder(folder)("a <|endoftext|> b").tolist() == coder.encode("a <|endoftext|> b", add_special_tokens=False).ids
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, folder, capacity=256, group_bytes=group_bytes).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for r in rows:
        own = sorted(pieces[r[0]], key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(bytes(p["ids"]) for p in own), "<u4").tolist()
        assert ids == coder.encode(r[1] or "", add_special_tokens=False).ids + [0]
        assert [p["start"] for p in own] == [0, *itertools.accumulate(p["length"] for p in own)][:-1]
    for own in sequences.values():
        own.sort(key=lambda p: p["offset"])
        ends = [0, *itertools.accumulate(p["length"] for p in own)]
        assert [p["offset"] for p in own] == ends[:-1] and ends[-1] <= 256
    assert packing.pack(empty, folder).count() == 0


def test_quality_verdicts_at_two_sizes(spark, sf0001, sf001):
    """Documents without a label stay in similar shares, and labelled ones as their label says."""
    shares = []
    for folder in (sf0001, sf001):
        labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
        found = jobs.quality_verdicts(spark, folder).where("not base_failed").join(labels, "doc_id", "left")
        shares.append({r[0]: r[1] for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()})
    assert abs(shares[0][None] - shares[1][None]) < 0.15
    assert all(s[1] > 0.98 and s[0] < 0.2 for s in shares)


@pytest.mark.parametrize("text", [" " * 2_000_000, "\n" * 2_000_000, "a" + " " * 1_500_000 + "b <|endoftext|>"])
def test_packing_takes_very_long_white_space(text):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ids = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert packing.load_encoder(folder)(text).tolist() == ids


def test_first_fit_decreasing():
    lengths = np.sort(np.random.default_rng(3).integers(1, 101, 400))[::-1]
    where, offset = packing.first_fit_decreasing(lengths, 100)
    rooms: list[int] = []
    for length, at, start in zip(lengths, where, offset):
        fit = next((i for i, room in enumerate(rooms) if room >= length), len(rooms))
        rooms += [100] * (fit == len(rooms))
        assert (at, start) == (fit, 100 - rooms[fit])
        rooms[fit] -= length


def test_mixture(docs, rows, empty):
    weights = lambda sources: [1.0 + i for i in range(len(sources))]
    sizes, draws = mixing.mix(docs, weights, block_words=50, words_per_shard=2000)
    assert sorted(sizes.collect()) == sorted(mixing.mix(docs, weights)[0].collect())
    taken, size = Counter(), {r[0]: len((r[1] or "").split()) for r in rows}
    shards = Counter()
    for r in draws.collect():
        taken[r["doc_id"]] += r["n_words"]
        shards[r["shard"]] += r["n_words"]
    assert all(taken[i] <= 3 * n for i, n in size.items()) and len(shards) > 5
    for source in (None, "a", "b"):
        own = [r[0] for r in rows if r[2] == source]
        target = sizes.where(F.col("doc_id") == own[0]).first()["target"]
        assert abs(sum(taken[i] for i in own) - target) <= 1
    mixed = mixing.mixed_documents(docs, draws)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r["doc_id"]] += len(r["text"].split())
    assert +words == +taken
    assert [x.count() for x in mixing.mix(empty, weights)] == [0, 0]


def test_pipeline_mixes_whole_documents(spark, docs, rows):
    import corpus_pipeline

    texts = {r[0]: r[1] for r in rows}
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {r["source"] for r in mixed} == {None, "a", "b"} and all(r["text"] == texts[r["doc_id"]] for r in mixed)


def test_mixture_counts_written_words(spark, docs, tmp_path, monkeypatch):
    """What is missing from the written mixture doesn't count as taken."""
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    full = {r["doc_id"]: r["taken"] for r in jobs.source_mixture(spark, str(tmp_path)).collect()}
    drawn = mixing.mixed_documents
    monkeypatch.setattr(mixing, "mixed_documents", lambda *given: drawn(*given).where("doc_id % 2 = 0"))
    half = {r["doc_id"]: r["taken"] for r in jobs.source_mixture(spark, str(tmp_path)).collect()}
    assert sum(full.values()) > 0 and half == {i: 0 if i % 2 else n for i, n in full.items()}


def test_quotas():
    assert mixing.capped_targets([100, 10, 0], [1, 9, 5], 3) == [80, 30, 0]
    blocks = [1000, 7, 0, 93]
    tree, other = mixing.SplittingTree(blocks, 9, seed=5), mixing.SplittingTree(blocks, 9, seed=5)
    shards = Counter(tree.shard(s, b) for s, n in enumerate(blocks) for b in range(n))
    assert len(shards) == 9 and max(shards.values()) - min(shards.values()) <= 4
    assert [other.shard(0, b) for b in reversed(range(1000))] == [tree.shard(0, b) for b in reversed(range(1000))]


def test_huge_mixtures_keep_exact_quotas():
    """A tree of millions of shards visits a few nodes for each block, and its halves add up."""
    blocks = [400_000_000, 3, 99_999_997]
    tree = mixing.SplittingTree(blocks, 4_000_000, seed=1)
    near = tree.near(0, 4_000_000, blocks)
    assert sum(near) == sum(blocks) // 2 and all(0 <= n <= b for n, b in zip(near, blocks))
    assert {tree.shard(2, b) < 2_000_000 for b in (0, near[2] - 1)} == {True} and tree.shard(2, near[2]) >= 2_000_000
    assert len(tree.known) < 70


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_permutation(size):
    assert sorted(mixing.permuted(i, size, 3) for i in range(size)) == list(range(size))
    assert size < 1000 or [mixing.permuted(i, size, 3) for i in range(size)] != [mixing.permuted(i, size, 4) for i in range(size)]


def test_repeated_rows_are_drawn_once(spark):
    rows = [(1, "one two three", "a"), (1, "one two three", "a"), (1, "x", "a"), (1, "four five", None), (2, "six", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    draws = mixing.mix(docs, lambda sources: [4.0, 2.0])[1]
    assert sorted(r["text"] for r in mixing.mixed_documents(docs, draws).collect()) == ["four five", "one two three", "six"]


def test_quality(spark, docs, rows, empty):
    good = [(i, prose(i, 80), 1) for i in range(100, 160)]
    junk = [(i, " ".join(w + "%%%" for w in prose(i, 80).split()), 0) for i in range(200, 220)]
    both = spark.createDataFrame([*good, *junk, (1, None, 0), (2, "x y z x y z x y z\nx y z x y z x y z\n" * 20, 0)], "doc_id long, text string, good int")
    found = {r["doc_id"]: r for r in quality.judge(both, both.where("good = 1")).collect()}
    assert all(found[i]["kept"] for i, _, _ in good) and not any(found[i]["kept"] for i, _, _ in junk)
    assert (found[1]["n_words"], found[1]["kept"]) == (0, False)
    assert (found[2]["n_repeat_words"], found[2]["n_dup_lines"], found[2]["base_failed"]) == (360, 39, True)
    assert found[200]["n_symbols"] == 240
    assert quality.judge(docs, empty).count() == len(rows) and quality.judge(empty, empty).count() == 0


def test_licenses(spark, empty):
    texts = [
        "Under the MIT License under the mit license",
        "x y\nLicensed under the Apache License, Version 2.0.\nz",
        "This work is licensed under the GNU General Public License, version 3.",
        "the license of the version is under 3 works",
        "CC-BY-NC\nunder the éMIT license",
        None,
    ]
    found = {r["doc_id"]: r for r in licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    facts = lambda i: tuple(found[i][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"))
    assert facts(0) == (8, 2, 0, 4, "mit", "mit", 1.0)
    assert facts(1) == (11, 1, 5, 5, "apache-2", "apache-2", 1.0)
    assert facts(2) == (12, 0, None, None, "", "gpl-3", 1.0)
    assert facts(3) == (9, 0, None, None, "", "", 0.0)
    assert facts(4) == (7, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1.0)
    assert facts(5) == (0, 0, None, None, "", "", 0.0)
    assert licenses.scan(empty).count() == 0


def test_license_notices_across_lines(spark):
    """Customary notices with their line breaks, and words of notices that stand far apart."""
    texts = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal",
        " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n * are met:",
        "you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by",
        "licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License",
        "Released under the terms of the\nMIT License",
        f"{prose(1, 500)} All rights\n\nreserved. {prose(2, 500)}",
        f"all {prose(3, 9)} rights {prose(4, 9)} reserved",
    ]
    texts += [f"{prose(5, n)} {texts[0]}" for n in range(60)]
    found = {r["doc_id"]: r["labels"] for r in licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(texts))] == ["mit", "bsd", "gpl", "cc-by-nc", "mit", "rights-reserved", ""] + ["mit"] * 60


def test_notice_windows_against_brute_force(spark):
    """Made-up notices and texts of few different words, so that many windows nearly match."""
    rng = random.Random(11)
    notices = [(f"n{k}", " ".join(rng.choices(WORDS[:24], k=k))) for k in (1, 2, 5, 9, 14, 20)] + [("none", "--")]
    texts = [rng.choices(WORDS[: rng.choice((12, 24, 40))], k=rng.randrange(0, 90)) for _ in range(150)]
    for i, text in enumerate(texts):
        if i % 3 == 0:
            at = rng.randrange(len(text) + 1)
            words = rng.choice(notices[:-1])[1].split()
            text[at:at] = [w for w in words if rng.random() < 0.95]
    want = {}
    for i, text in enumerate(texts):
        for label, notice in notices[:-1]:
            own, length = set(notice.split()), len(notice.split()) + licenses.OTHER_WORDS
            most = max(len(own & set(text[j : j + length])) for j in range(max(1, len(text) - length + 1)))
            if most >= licenses.CONTAINMENT * len(own) - 1e-9:
                want.setdefault(i, {})[label] = most / len(own)
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = licenses.scan(rows, notices).collect()
    assert {r["doc_id"]: r["labels"] for r in found} == {i: ",".join(sorted(want.get(i, {}))) for i in range(len(texts))}
    assert all(r["score"] == pytest.approx(max(want.get(r["doc_id"], {"": 0.0}).values())) for r in found)
    assert {r["labels"] for r in licenses.scan(rows, []).collect()} == {""}


def test_toxicity_of_held_out_texts(spark, docs, rows, empty):
    """The insult is made up for the test: one word of forty marks a toxic text."""
    text = lambda i: prose(i, 40) + (" Grobzak" + "ly" * (i % 3) + "!" if i % 4 == 0 else "")
    all_ = spark.createDataFrame([(i, text(i), int(i % 4 == 0)) for i in range(400)], "doc_id long, text string, label int")
    found = toxicity.score_toxicity(all_, all_.where("doc_id < 300")).where("doc_id >= 300").collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in found)
    assert all(r["neighbours"] for r in found if r["score"] >= 0.5)
    assert toxicity.score_toxicity(docs, all_.where("false")).count() == len(rows)
    assert toxicity.score_toxicity(empty, all_).count() == 0


def test_nearest_examples_are_exact():
    rng = random.Random(5)
    terms = [f"={w}" for w in WORDS]
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(1, 9))) for _ in range(500)]
    index = toxicity.build_examples(terms, list(range(500)), texts, [i % 2 for i in range(500)])
    dense = np.zeros((500, len(terms)))
    for i, t in enumerate(texts):
        at, weights = index.vector(t)
        dense[i, at] = weights
    for t in texts[:50]:
        at, weights = index.vector(t)
        _, cosines = index.nearest(at, weights, 10)
        assert np.allclose(cosines, np.sort(dense[:, at] @ weights)[::-1][:10])


def test_language(spark, docs, rows, empty):
    """Two made-up languages with different endings."""
    say = lambda lang, i, n: " ".join(w + {"aa": "ung", "bb": "ção"}[lang] for w in prose(i, n).split())
    known = spark.createDataFrame([(i, say(lang, i, 30), lang) for i in range(40) for lang in ("aa", "bb")], "doc_id long, text string, lang string")
    names, models = language.train_models(known)
    pages = [(i, f"https://www.site{i % 3}.example.{lang}/x", f'<html lang="{lang}"><script>var x</script><p>{say(lang, i + 90, 12)}') for i, lang in enumerate(["aa", "bb"] * 20)]
    pages += [(50, "https://www.site0.example.aa/", '<html lang="aa">ka'), (51, None, None), (52, "", "<p>")]
    found = {r[0]: r for r in language.identify(language.of_pages(spark.createDataFrame(pages, "page_id long, url string, html string")), names, models).collect()}
    assert all(found[i]["language"] == ("aa", "bb")[i % 2] for i in range(40))
    assert found[50]["language"] == "aa"  # the text alone doesn't tell
    assert [(found[i]["language"], found[i]["kept"]) for i in (51, 52)] == [(None, False)] * 2
    assert language.identify(language.of_documents(docs), names, models).count() == len(rows)
    assert language.identify(language.of_documents(docs), *language.train_models(empty)).count() == len(rows)


def test_rare_languages_and_junk(spark):
    """Made-up languages, one of them rare, and text in none of them."""
    say = lambda lang, i: " ".join(w + {"aa": "ung", "bb": "ção"}[lang] for w in prose(i, 30).split())
    known = [(i, say("aa", i), "aa") for i in range(2000)] + [(i, say("bb", i), "bb") for i in range(2000, 2003)]
    names, models = language.train_models(spark.createDataFrame(known, "doc_id long, text string, lang string"), most=100)
    assert names == ["aa", "bb"]
    junk = ["zzqxv wwjkq vvxzq jjqwx " * 9, "QJZXW" * 40]
    texts = [(i, text, None) for i, text in enumerate([say("aa", 5000), say("bb", 5001), *junk])]
    found = language.identify(language.of_documents(spark.createDataFrame(texts, "doc_id long, text string, source string")), names, models)
    assert [tuple(r) for r in found.orderBy("record_id").select("language", "kept").collect()] == [("aa", True), ("bb", True), (None, False), (None, False)]


def test_unknown_clues_tell_nothing(spark):
    """Made-up pages: clues that no other page has leave the language as the text has it, also where one language is rare."""
    say = lambda lang, i, n=30: " ".join(w + {"aa": "ung", "bb": "ção"}[lang] for w in prose(i, n).split())
    names, models = language.train_models(spark.createDataFrame([(i, say(lang, i), lang) for i in range(40) for lang in ("aa", "bb")], "doc_id long, text string, lang string"))
    page = lambda i, lang, code, suffix: (i, f"http://h{i}.example.{suffix}/", f'<html class="{"x" * 900}" lang="{code}"><p>{say(lang, i + 300)}')
    pages = [page(i, "aa", "aa", "aa") for i in range(200)] + [page(i, "bb", "bb", "bb") for i in range(200, 203)]
    short = (900, "http://new.example.qq/", '<html lang="qq"><p>kabenung mi')
    bare = (901, None, "<p>kabenung mi")
    late = (902, "http://late.example.zz/", f'<html class="{"x" * 900}" lang="bb"><p>ka')
    rows = spark.createDataFrame([*pages, short, bare, late], "page_id long, url string, html string")
    assert language.of_pages(rows).where("record_id = 902").first()["declared"] == "bb"
    found = {r[0]: r for r in language.identify(language.of_pages(rows), names, models).collect()}
    assert found[900]["language"] == found[901]["language"] == "aa"
    assert found[900]["confidence"] == pytest.approx(found[901]["confidence"], abs=0.01)


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    """A made-up ARC file."""
    fields = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    about = f"{version} 0 Test\n{fields[version]}\n".encode()
    more = " 200 - - 0 t.arc" if version == 2 else ""
    lines = [f"filedesc://t.arc 0.0.0.0 20200101000000 text/plain {len(about)}\n".encode() + about]
    return b"\n".join([*lines, *(f"{url} 192.0.2.1 20200102030405 text/html{more} {len(body)}\n".encode() + body for url, body in records)])


def test_archives_round_trip(spark):
    head = b"HTTP/1.1 200 OK\r\nX-N: %d\r\n\r\n"
    bodies = [b"same", b"same", b"", b"\r\n\r\nWARC/1.1\r\n\r\n", bytes(range(256)), "é\n".encode() * 9000, b"same"]
    records = [(f"http://e.example/a b{i}", head % i + body) for i, body in enumerate(bodies)]
    files = spark.createDataFrame([("1", arc(1, records[:4])), ("2", arc(2, [*records[4:], ("dns:e.example", b"x")])), ("3", b"")], "path string, content binary")
    folder = warc.convert(files, run_area(spark, "test-archives"), prefer=warc.http_header("X-N").cast("int"))
    found = warc.read(spark, folder).collect()
    by = {int(r["http_headers"]["x-n"]): r for r in found if r["http_headers"]}
    assert len(found) == 8 and sorted(by) == list(range(7))
    assert [by[i]["record_type"] for i in range(7)] == ["revisit"] * 2 + ["response"] * 5
    assert {by[0]["refers_to_id"], by[1]["refers_to_id"]} == {by[6]["record_id"]}
    assert all(bytes(by[i]["payload"]) == bodies[i] for i in range(2, 7))
    assert all(by[i]["payload_digest"] == warc.digest(bodies[i]) for i in range(7))
    assert (by[0]["uri"], by[0]["date"]) == ("http://e.example/a b0", "2020-01-02T03:04:05Z")


def test_archives_as_crawlers_wrote_them(spark):
    """Made-up records with bare line feeds, content types with spaces, and compression by record."""
    import gzip

    heads = [b"HTTP/1.0 200 OK\nX-N: 0\n\n", b"HTTP/1.0 200 OK\r\nX-N: 1\r\n\r\n", b"HTTP/1.0 200 OK\nX-N: 2\n\n"]
    bodies = [b"first\r\n\r\npage", b"second\n\npage", b"third"]
    plain = arc(2, [(f"http://e.example/{i}", head + body) for i, (head, body) in enumerate(zip(heads, bodies))]).replace(b" text/html ", b" text/html; charset=utf-8 ")
    cut = plain.index(b"http://e.example/1")
    files = spark.createDataFrame([("a.arc.gz", gzip.compress(plain[:cut]) + gzip.compress(plain[cut:]))], "path string, content binary")
    found = warc.read(spark, warc.convert(files, run_area(spark, "test-crawls"))).collect()
    assert {int(r["http_headers"]["x-n"]): (r["record_type"], bytes(r["payload"]), r["payload_digest"]) for r in found} == {i: ("response", b, warc.digest(b)) for i, b in enumerate(bodies)}


@pytest.mark.parametrize("cut", [5, 60, -3])
def test_damaged_archives_are_refused(cut):
    with pytest.raises((ValueError, IndexError)):
        list(warc.arc_records(arc(1, [("http://e.example/", b"HTTP/1.1 200 OK\r\n\r\nabc")])[:cut]))


def test_transcripts(spark):
    """Made-up turns; every fifth lacks its speaker marker."""
    mark = {"system": "System: ", "user": "User: ", "assistant": "Bot: "}

    def turns(i: int) -> list[dict]:
        roles = ["system"] * (i % 3 == 0) + ["user", "assistant"] * 2
        return [{"role": r, "text": (mark[r] if (i + k) % 5 else "") + prose(i * 9 + k, 20 if r == "assistant" else 6), "after_blank": 1} for k, r in enumerate(roles)]

    kind = "turns array<struct<role:string,text:string,after_blank:int>>"
    model = chat.fit(spark.createDataFrame([(turns(i),) for i in range(60)], kind))
    given = [(i, "\n\n".join(t["text"] for t in turns(i))) for i in range(60, 90)] + [(1, None), (2, "\n \n")]
    found = {r[0]: r for r in chat.format_transcripts(spark.createDataFrame(given, "conv_id long, transcript string"), model).collect()}
    right = sum([m["role"] for m in found[i]["messages"]] == [t["role"] for t in turns(i)] for i in range(60, 90))
    assert right >= 27
    assert [(found[i]["messages"], found[i]["rendered"]) for i in (1, 2)] == [([], "")] * 2


def test_every_word_of_a_turn_stays(spark):
    """Made-up turns whose own words look like markers or layout tokens."""
    said = lambda i, k: f"{'Note: keep this word' if k % 2 == i % 2 else 'plain words'} {i} {k}\nNote: and this <|end|> <\\|user|>"
    turns = lambda i: [{"role": r, "text": f"{m}: {said(i, k)}", "after_blank": 1} for k, (r, m) in enumerate([("user", "User"), ("assistant", "Bot")] * 2)]
    model = chat.fit(spark.createDataFrame([(turns(i),) for i in range(80)], "turns array<struct<role:string,text:string,after_blank:int>>"))
    assert model.speakers == {"user", "bot"}
    for i in range(80, 90):
        found = chat.split_turns("\n\n".join(t["text"] for t in turns(i)), model)
        assert found == [("user", said(i, 0)), ("assistant", said(i, 1)), ("user", said(i, 2)), ("assistant", said(i, 3))]
        assert chat.parse_rendered(chat.render(found)) == found
    assert chat.split_turns("User: hello\n\nNote: keep this word", model)[-1][1].endswith("Note: keep this word")


def test_pipeline_stages(spark, docs, empty):
    import corpus_pipeline

    for start in (docs, empty):
        kept = start
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, kept, "")
            kept = run_area(spark, "test-pipeline").write(out, name)
            assert name == "packing" or kept.columns == docs.columns
        assert (kept.count() > 0) == (start is docs)
