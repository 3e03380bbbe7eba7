"""Similarity join of documents by the Jaccard index of their word shingles.

Overlaps are counted as a sparse matrix product: documents by shingles, times its
transpose, in blocks of documents that may hold a match.

* Two sets that are similar enough differ in few shingles. Both are cut into classes by
  hash, so few classes differ, and sets that match agree in all of at least one of the
  classes that each puts first. Only the hashes of these classes are indexed. They hold
  several shingles each, so common phrases and passages bring few documents together.
* Documents that share such a class and are near enough in size meet in the block of
  the smallest id among them. Blocks over ``BLOCK_DOCS`` are cut by set size, as sizes too far apart
  can't match, and then at random; each pair of parts is a task of its own.
* A task multiplies its part of the matrix in column tiles and drops pairs whose overlap is
  below the bound that their two sizes set. It returns a spanning forest of the links, so
  large groups of near copies don't grow into all their pairs.

Documents with the same set are one row of the matrix. No document or pair is dropped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlab.llm.common import map_texts, sent_if_small, small_batches, with_ids
from churnlab.llm.components import smallest_reachable
from churnlab.llm.shingles import shingle_sets, stirred
from churnlab.workarea import run_area

#: Documents in one part of a block; a task holds the sets of two parts.
BLOCK_DOCS = 256
#: Shingles in one dense tile of the product.
TILE = 4096


def class_hashes(s: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the classes by which a set meets every set that it matches.

    A match differs from a set of n shingles in at most d = n(100 - percent)/percent of them,
    so at most d classes differ. In any order that depends on the classes' content alone,
    the first d + 1 classes that hold something then include a common one. Large classes
    come first, as few sets share them. Should a set fill no more than d classes, its
    matches may fill as few, and they all meet under one more hash.

    The number of classes depends on the power of two below n. Sets that can match one of
    the next power are cut by that number too.
    """
    n, low = len(s), 1 << (len(s).bit_length() - 1)
    most = n * (100 - percent) // percent
    out = []
    for power in (low, 2 * low) if n * 100 // percent >= 2 * low else (low,):
        classes = 2 * power * (100 - percent) // percent * 13 // 10 + 4
        at = ((s >> np.uint64(32)) * np.uint64(classes)) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        content = stirred(np.add.reduceat(stirred(s), starts) + np.uint64(power))
        out.append(content[np.lexsort((content, -np.diff(np.append(starts, n))))[: most + 1]])
        if len(starts) <= most:
            out.append(stirred(np.array([power], np.uint64)))
    return np.concatenate(out)


def _signed(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, digests, heads = [], [], []
            for s in shingle_sets(batch["text"], size):
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                heads.append(class_hashes(s, percent).view(np.int64) if len(s) else np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, heads)])
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *heads]))),
                ],
                names=["doc_id", "n_shingles", "digest", "classes"],
            )

    return run


def _as_sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [s.tobytes() for s in shingle_sets(batch["text"], size)]
            yield pa.record_batch([batch["doc_id"], pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    return run


def links_of_block(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs of sets whose Jaccard index is ``percent`` or more."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)  # whole numbers up to 2^24 are exact
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, TILE):
        low, high = np.searchsorted(column, [at, at + TILE])
        rows, here = np.unique(owner[low:high], return_inverse=True)
        tile = np.zeros((len(rows), TILE), np.float32)
        tile[here, column[low:high] - at] = 1
        overlap[np.ix_(rows, rows)] += tile @ tile.T
    overlap = overlap.astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - overlap
    root = list(range(len(sets)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    forest = []
    for a, b in np.argwhere(np.triu((100 * overlap >= percent * union) & (union > 0), 1)).tolist():
        x, y = top(a), top(b)
        if x != y:
            root[y] = x
            forest.append((a, b))
    return forest


def _linked(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        pairs = links_of_block([np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()], percent) if len(ids) > 1 else []
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})

    return run


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Blocks of documents that may match: block, doc_id, n_shingles.

    The documents that share a class are put in order of set size and cut where
    the next is too large to match the one before. Each run of two or more is part of the
    block of its smallest doc_id.
    """
    steps = 4  # of set size, between sizes that can just match
    size = F.floor(steps * F.log("n_shingles") / math.log(100 / percent) + 1e-9)
    lead = sets.select("doc_id", "n_shingles", F.explode("classes").alias("class")).withColumn("size", size)
    by_size = Window.partitionBy("class").orderBy("size", "doc_id")
    opens = F.coalesce(F.col("size") - F.lag("size").over(by_size) > steps, F.lit(True))
    ends = F.coalesce(F.lead("size").over(by_size) - F.col("size") > steps, F.lit(True))
    lead = lead.withColumn("opens", opens).withColumn("ends", ends).withColumn("run", F.sum(F.col("opens").cast("int")).over(by_size))
    block = F.min("doc_id").over(Window.partitionBy("class", "run"))
    return lead.where("not (opens and ends)").select(block.alias("block"), "doc_id", "n_shingles").distinct()


def _parts(members: DataFrame, percent: int) -> DataFrame:
    """Deal the documents of each block (block, doc_id, n_shingles) to tasks (doc_id, block, task).

    A block of up to ``BLOCK_DOCS`` documents is one task. In larger ones, set sizes fall into
    grades of ratio percent/100, so matches lie in the same grade or in neighbours. Each grade
    is dealt into parts at random, and every two parts that may match get a task, named by
    grade and part of both. Only large blocks are looked up, so none is gathered by its key.
    """
    large = members.groupBy("block").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") > BLOCK_DOCS)
    grade = F.floor(F.log("n_shingles") / math.log(100 / percent) + 1e-9).cast("int")
    graded = members.join(sent_if_small(large), "block", "left").withColumn("grade", F.when(F.col("docs").isNotNull(), grade))
    counts = graded.where("grade is not null").groupBy("block", "grade").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("parts"))
    near = lambda by, name: counts.select("block", (F.col("grade") + by).alias("grade"), F.col("parts").alias(name))
    split = (
        counts.join(near(-1, "above"), ["block", "grade"], "left")
        .join(near(1, "below"), ["block", "grade"], "left")
        .na.fill(0, ["above", "below"])
    )
    task = "transform(sequence(0, {n} - 1), p -> struct({a} as grade_a, {i} as part_a, {b} as grade_b, {j} as part_b))"
    same = task.format(n="parts", a="grade", i="least(p, part)", b="grade", j="greatest(p, part)")
    above = task.format(n="above", a="grade", i="part", b="grade + 1", j="p")
    below = task.format(n="below", a="grade - 1", i="p", b="grade", j="part")
    one = task.format(n="1", a="0", i="0", b="0", j="0")
    none = f"filter({one}, t -> false)"
    tasks = f"if(parts is null, {one}, concat({same}, if(above > 0, {above}, {none}), if(below > 0, {below}, {none})))"
    return (
        graded.join(sent_if_small(split), ["block", "grade"], "left")
        .withColumn("part", F.expr("cast(pmod(xxhash64(doc_id, 5), parts) as int)"))
        .select("doc_id", "block", F.explode(F.expr(tasks)).alias("task"))
    )


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) by chains of similar texts.

    Two documents link when the Jaccard index of their shingle sets is ``percent`` hundredths
    or more. One row comes back for each document: doc_id, n_shingles, and component_id, the
    smallest doc_id that links lead to. Texts that are null or have no words have no shingles
    and link with nothing. Rows repeated with one doc_id come back as often and share
    their component; rows with a null doc_id keep a null component. An empty table gives no
    rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    area = run_area(spark, "near-copies")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = area.write(
        map_texts(texts, _signed(shingle_words, percent), "doc_id long, n_shingles long, digest binary, classes array<long>"), "signatures"
    )
    sets = signed.where("n_shingles > 0 and doc_id is not null")
    first = sets.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.max("n_shingles").alias("n_shingles"))
    first = area.write(first, "distinct_sets")

    firsts = sent_if_small(first.select(F.col("first_id").alias("doc_id")))
    members = area.write(_blocks(sets.join(firsts, "doc_id", "left_semi"), percent), "members")
    parts = area.write(_parts(members, percent), "parts")
    wanted = with_ids(texts, parts.select("doc_id").distinct(), "doc_id", "left_semi")
    shingles = map_texts(wanted, _as_sets(shingle_words), "doc_id long, shingles binary")
    links = shingles.join(sent_if_small(parts), "doc_id").groupBy("block", "task").applyInArrow(_linked(percent), "a long, b long")

    found = area.write(smallest_reachable(links, area), "components")
    group = first.join(found, first["first_id"] == found["node"], "left").select("digest", F.coalesce("component", "first_id").alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
        .join(group, "digest", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    )
