"""Exact duplicates of texts, found against immutable snapshots.

A snapshot is the set of SHA-256 digests of texts that were accepted earlier. Its digests
are dealt into hash buckets, and each bucket gets a static binary-fuse filter (three
probes, 8-bit fingerprints, about 9 bits per digest). The digests of a new batch are
grouped among themselves first and then probe the filters. Only positives (true copies
and one in 256 of the rest) are joined with the exact digests of the snapshot, where the
bytes of the two texts are compared.

Filters never miss a digest, so the screen saves work and loses no copy.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import hash_buckets, with_ids
from churnlab.workarea import run_area

#: Digests in one filter; bounds the memory of the task that builds or probes it.
DIGESTS_PER_FILTER = 50_000
_FILTER = "bucket int, seed long, segment int, span int, fingerprints binary"


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift in (33, 29):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


def _probes(h: np.ndarray, segment: int, span: int) -> np.ndarray:
    """Three slots for each hash, in three neighbouring segments."""
    first = ((h >> np.uint64(32)) * np.uint64(span)) >> np.uint64(32)
    inside = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & inside)
    third = (first + np.uint64(2 * segment)) ^ (h & inside)
    return np.stack([first, second, third]).astype(np.int64)


def _prints(h: np.ndarray) -> np.ndarray:
    return ((h ^ (h >> np.uint64(24))) & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """A binary-fuse filter of distinct 64-bit keys: seed, segment length, span, fingerprints.

    Keys that are alone in a slot are peeled off in rounds. Going back through the rounds,
    each key sets its own slot so that its three slots xor to its fingerprint. A seed that
    leaves keys unpeeled is replaced by the next.
    """
    n = len(keys)
    segment = 1 << max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
    spare = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    span = max(1, math.ceil(n * spare / segment)) * segment
    seed = 0
    while True:
        h = _mixed(keys, seed)
        slots = _probes(h, segment, span)
        size = span + 2 * segment
        degree = np.bincount(slots.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)  # sum of the keys' numbers: the key itself where one is left
        for slot in slots:
            np.add.at(owner, slot, np.arange(n))
        rounds, left = [], n
        while left:
            alone = np.flatnonzero(degree == 1)
            peeled, at = np.unique(owner[alone], return_index=True)
            if not len(peeled):
                break
            rounds.append((peeled, alone[at]))
            for slot in slots[:, peeled]:
                np.subtract.at(degree, slot, 1)
                np.subtract.at(owner, slot, peeled)
            left -= len(peeled)
        if not left:
            break
        seed += 1
    table, prints = np.zeros(size, np.uint8), _prints(h)
    for peeled, own in reversed(rounds):
        a, b, c = table[slots[:, peeled]]
        table[own] = prints[peeled] ^ a ^ b ^ c
    return seed, segment, span, table.tobytes()


def may_contain(keys: np.ndarray, seed: int, segment: int, span: int, fingerprints: bytes) -> np.ndarray:
    """True for every key of the filter, and for about one in 256 others."""
    h = _mixed(keys, seed)
    a, b, c = np.frombuffer(fingerprints, np.uint8)[_probes(h, segment, span)]
    return (a ^ b ^ c) == _prints(h)


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    """The first eight bytes of each digest."""
    return np.frombuffer(b"".join(d[:8] for d in digests.to_pylist()), np.uint64)


def _built(group: pa.Table) -> pa.Table:
    seed, segment, span, table = build_filter(np.unique(_keys(group["digest"])))
    return pa.table(
        {
            "bucket": pa.array([group["bucket"][0].as_py()], pa.int32()),
            "seed": pa.array([seed], pa.int64()),
            "segment": pa.array([segment], pa.int32()),
            "span": pa.array([span], pa.int32()),
            "fingerprints": pa.array([table], pa.binary()),
        }
    )


def _screened(batch: pa.Table, filters: pa.Table) -> pa.Table:
    if not batch.num_rows or not filters.num_rows:
        return batch.slice(0, 0).select(["digest"])
    f = filters.to_pylist()[0]
    seen = may_contain(_keys(batch["digest"]), f["seed"], f["segment"], f["span"], f["fingerprints"])
    return batch.filter(pa.array(seen)).select(["digest"])


def snapshot_filters(entries: DataFrame, buckets: int) -> DataFrame:
    """One static filter for each hash bucket of a snapshot's distinct digests."""
    return entries.select("digest", _bucket(buckets)).groupBy("bucket").applyInArrow(_built, _FILTER)


def positives(batch: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The distinct digests of a batch that the snapshot may hold."""
    dealt = batch.select("digest", _bucket(buckets))
    return dealt.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(_screened, "digest binary")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")


def find_copies(docs: DataFrame, incoming: Column) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by equal text.

    ``incoming`` marks the rows of the new batch; the others form the snapshot. One row
    comes back for each input row: doc_id, keep_id (largest doc_id of its group),
    group_size, kept and digest (SHA-256 of the UTF-8 text). A null text counts as empty.
    Rows repeated with the same doc_id count one by one towards group_size and share their
    verdict. An empty table gives no rows; other columns are ignored.
    """
    area = run_area(docs.sparkSession, "exact-copies")
    text = F.coalesce("text", F.lit(""))
    rows = area.write(
        docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.coalesce(incoming, F.lit(True)).alias("new")), "digests"
    )
    grouped = lambda side: side.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    snapshot, batch = area.write(grouped(rows.where("not new")), "snapshot"), area.write(grouped(rows.where("new")), "batch")

    buckets = hash_buckets(max(snapshot.count(), batch.count()), DIGESTS_PER_FILTER)
    seen = positives(batch, snapshot_filters(snapshot, buckets), buckets)
    both = area.write(
        seen.join(batch, "digest").join(snapshot.toDF("digest", "old_id", "old_size"), "digest"), "exact_matches"
    )
    same = _same_bytes(docs.select("doc_id", text.alias("text")), both)
    merged = same.select("digest", F.greatest("keep_id", "old_id").alias("keep_id"), (F.col("group_size") + F.col("old_size")).alias("group_size"))
    alone = snapshot.unionByName(batch).where("group_size > 1").join(merged.select("digest"), "digest", "left_anti")
    groups = area.write(merged.unionByName(alone), "groups")
    return (
        rows.select("doc_id", "digest")
        .join(groups, "digest", "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
            "digest",
        )
    )


def _same_bytes(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """The matches whose two representative texts are equal byte for byte. One pair is
    compared for each digest, however many copies there are."""
    ids = matches.select(F.explode(F.array("keep_id", "old_id")).alias("doc_id"))
    few = with_ids(texts, ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return (
        matches.join(few.toDF("keep_id", "new_text"), "keep_id")
        .join(few.toDF("old_id", "old_text"), "old_id")
        .where("cast(new_text as binary) = cast(old_text as binary)")
    )
