"""Mixing of sources to target weights, in exact block quotas dealt to output shards.

The documents of each source are laid end to end in a random order, and the mixture reads
that stream of words from its start, again and again, until the source's quota is met.
The stream is cut into blocks of equal length. A splitting tree deals the blocks out: at
each node a multivariate-hypergeometric draw halves the block counts of all sources
between two sets of shards, so every shard gets an exact number of blocks and a fair
share of each source. The blocks of a source go to their shards in permuted order, and
each shard is then shuffled by itself.

The driver holds one row for each source, as it does for the weights. Documents never
leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from churnlab.llm.common import SPACES, hash_buckets, sent_if_small, words
from churnlab.workarea import run_area

#: Documents of a source in one ordered run of its stream.
DOCS_PER_RUN = 2000
#: Blocks of a mixture at most; longer ones take longer blocks, as the sampler counts up to 10^9.
MOST_BLOCKS = 500_000_000
#: Nodes of the splitting tree that a task remembers.
KNOWN_NODES = 200_000


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most_copies: float) -> list[float]:
    """Words wanted from each source: shares of the total by weight, none above
    ``most_copies`` times its size; what a cap cuts off is shared out again by weight."""
    targets, open_, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0], float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most_copies * sizes[i]]
        for i in full or open_:
            targets[i] = most_copies * sizes[i] if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


class SplittingTree:
    """Deals the blocks of all sources out to shards by recursive halving.

    A node halves its shards, and a multivariate-hypergeometric draw splits its blocks of each
    source between the two halves. The draw is seeded by the node's place in the tree, so every
    task finds the same split, and computes only the nodes on the way to the shards it needs.
    """

    def __init__(self, blocks: Sequence[int], shards: int, seed: int):
        self.blocks, self.shards, self.seed = tuple(blocks), shards, seed
        self.known: dict[tuple[int, int], list[int]] = {}

    def near(self, first: int, last: int, quota: list[int]) -> list[int]:
        """Blocks of each source that go to the first half of the shards from ``first`` to ``last``."""
        found = self.known.get((first, last))
        if found is None:
            rng = np.random.default_rng([self.seed, first, last])
            rest = sum(quota)
            room, found = rest * ((first + last) // 2 - first) // (last - first), []
            for own in quota:  # one source after the other, given those before it
                rest -= own
                found.append(int(rng.hypergeometric(own, rest, room)) if own and room else 0)
                room -= found[-1]
            if len(self.known) >= KNOWN_NODES:
                self.known.clear()
            self.known[first, last] = found
        return found

    def shard(self, source: int, place: int) -> int:
        """The shard of the block of ``source`` that is at ``place`` in the source's permuted order."""
        first, last, quota = 0, self.shards, list(self.blocks)
        while last - first > 1:
            near, middle = self.near(first, last, quota), (first + last) // 2
            if place < near[source]:
                last, quota = middle, near
            else:
                place -= near[source]
                first, quota = middle, [q - n for q, n in zip(quota, near)]
        return first


def permuted(number: int, size: int, seed: int) -> int:
    """The place of ``number`` in a seeded permutation of the numbers below ``size``.

    Four rounds mix the two halves of its bits, again until the result is below ``size``.
    """
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    while True:
        left, right = number >> half, number & mask
        for round_ in range(4):
            mixed = (right + seed * 4 + round_ + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1
            mixed = (mixed ^ mixed >> 29) * 0xBF58476D1CE4E5B9 & (1 << 64) - 1
            left, right = right, left ^ (mixed >> 32 & mask)
        number = left << half | right
        if number < size:
            return number


def _shard_of(blocks: Sequence[int], shards: int, seed: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def run(source: pa.Array, block: pa.Array) -> pa.Array:
        tree = SplittingTree(blocks, shards, seed)
        found = {(s, b): tree.shard(s, permuted(b, blocks[s], seed + s)) for s, b in set(zip(source.to_pylist(), block.to_pylist()))}
        return pa.array([found[at] for at in zip(source.to_pylist(), block.to_pylist())], pa.int64())

    return run


def mix(
    docs: DataFrame,
    weight_of: Callable[[Sequence[str | None]], Sequence[float]],
    most_copies: float = 3.0,
    block_words: int = 4096,
    words_per_shard: int = 4_000_000,
    seed: int = 11,
    whole_documents: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Draw a mixture of the sources of ``docs`` (doc_id, text, source).

    ``weight_of`` gives the weights of the sources, which it gets in code-point order with
    null last. Two frames come back. Sizes: doc_id, size (words), source_size and target
    for every document. Draws: one row for each copy of a document in the mixture, with doc_id,
    source, copy (from 0), n_words, block, shard and place, by which the shard is ordered. The last
    document of a quota may be drawn in part: its first ``n_words`` words. With
    ``whole_documents`` it is drawn whole, and a source may exceed its target by part of it.

    Each source gives its target in words, rounded. Texts without words are never drawn.
    Rows that repeat a doc_id and source are one document, as long as the longest of them;
    rows without a doc_id are left out. An empty table gives two empty frames. Reruns agree.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    area = run_area(spark, "mixture")
    sized = docs.where("doc_id is not null").select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    sized = area.write(sized.groupBy("doc_id", "source").agg(F.max("size").alias("size")), "sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    totals = [r["size"] for r in found]
    targets = capped_targets(totals, weight_of([r["source"] for r in found]), most_copies)
    quotas = [min(round(t), math.floor(most_copies * s)) for t, s in zip(targets, totals)]
    table = spark.createDataFrame(
        [(r["source"], i, r["size"], t, q, hash_buckets(r["rows"], DOCS_PER_RUN)) for i, (r, t, q) in enumerate(zip(found, targets, quotas))],
        "source string, source_no int, source_size long, target double, quota long, runs long",
    )
    rows = sized.join(F.broadcast(table), sized["source"].eqNullSafe(table["source"])).drop(table["source"])
    sizes = rows.select("doc_id", "size", "source_size", "target")

    # Where each document starts in its source's stream: words of the runs before, then of the run's documents before it.
    keyed = rows.where("size > 0").withColumn("key", F.xxhash64("doc_id", F.lit(seed))).withColumn("run", F.pmod("key", "runs"))
    runs = keyed.groupBy("source_no", "run").agg(F.sum("size").alias("run_size"))
    before = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("source_no", "run").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("source_no", "run", F.coalesce(F.sum("run_size").over(before), F.lit(0)).alias("run_start"))
    placed = keyed.withColumn("in_run", F.coalesce(F.sum("size").over(within), F.lit(0))).join(runs, ["source_no", "run"])
    placed = placed.withColumn("start", F.col("run_start") + F.col("in_run")).where("start < quota")

    block_words = max(block_words, math.ceil(sum(quotas) / MOST_BLOCKS))
    blocks = [math.ceil(q / block_words) for q in quotas]
    shards = max(1, round(sum(quotas) / words_per_shard))
    shard_of = F.arrow_udf(_shard_of(blocks, shards, seed), LongType())
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(quota - start - 1) div source_size")))
    draws = (
        placed.withColumn("copy", copies)
        .withColumn("start", F.expr("start + copy * source_size"))
        .withColumn("block", F.expr(f"start div {block_words}"))
        .select(
            "doc_id",
            "source",
            "copy",
            (F.col("size") if whole_documents else F.least("size", F.col("quota") - F.col("start"))).alias("n_words"),
            "block",
            shard_of("source_no", "block").alias("shard"),
            F.xxhash64("doc_id", "copy", F.lit(seed + 1)).alias("place"),
        )
    )
    return sizes, draws


def _each_once(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each doc_id and source. The texts only move if some are repeated."""
    key = ["doc_id", "source"]
    if not docs.where("doc_id is not null").groupBy(*key).count().where("count > 1").limit(1).count():
        return docs
    longest = F.struct(F.size(words(F.col("text"))).alias("n"), F.struct(*docs.columns).alias("row"))
    return docs.groupBy(*key).agg(F.max(longest)["row"].alias("row")).select("row.*")


def mixed_documents(docs: DataFrame, draws: DataFrame) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns, shard by shard in shuffled order.

    A document drawn more than once comes back as often; one drawn in part keeps its first
    words. Rows that repeat a doc_id and source are drawn as one, the longest text of them.
    ``n_chars``, where there is one, follows the text.
    """
    docs = _each_once(docs)
    drawn = draws.select(F.col("doc_id").alias("drawn_id"), F.col("source").alias("drawn_source"), F.col("n_words").alias("drawn_words"), F.col("shard").alias("drawn_shard"), F.col("place").alias("drawn_place"))
    drawn = sent_if_small(run_area(docs.sparkSession, "mixture").write(drawn, "draws"))
    text = F.coalesce("text", F.lit(""))
    lead = F.when(text.rlike(f"^[{SPACES}]"), 1).otherwise(0)
    rest = F.element_at(F.split(text, f"[{SPACES}]+", (F.col("drawn_words") + lead + 1).cast("int")), -1)
    whole = F.size(words(F.col("text"))) <= F.col("drawn_words")
    kept = docs.join(drawn, (F.col("doc_id") == F.col("drawn_id")) & F.col("source").eqNullSafe(F.col("drawn_source")))
    kept = kept.withColumn("text", F.when(whole, F.col("text")).otherwise(F.substring(text, F.lit(1), F.length(text) - F.length(rest))))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.repartition("drawn_shard").sortWithinPartitions("drawn_shard", "drawn_place").select(docs.columns)
