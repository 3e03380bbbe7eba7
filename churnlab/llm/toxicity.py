"""Toxicity by the nearest labelled examples.

Terms are words and word beginnings. Those that labelled toxic documents use clearly more
often than clean ones make up the vocabulary; the rest would drown them. Examples and texts
are TF-IDF vectors over it, compared by exact cosine through a block-max inverted index: it
bounds the best cosine that each block of examples can reach, and reads blocks until no
other can enter the nearest. The neighbours vote, weighted by cosine, and are the evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import map_texts, small_batches
from churnlab.workarea import run_area

#: Labelled documents that the examples and the vocabulary come from, at most.
MAX_EXAMPLES = 20_000
#: Lengths of word beginnings that are terms besides the whole words.
BEGINNINGS = (4, 5, 6)
HEAD = min(BEGINNINGS)
NEIGHBOURS = 15
#: Votes of an average document that every text gets besides its neighbours' votes.
PRIOR_VOTES = 0.5
BLOCK = 64
_WORD = re.compile(r"[^\W\d_]+")
SCORED = "doc_id long, score double, neighbours array<long>, terms array<string>"


def term_counts(text: str, known: dict[str, int], heads: set[str]) -> Counter:
    """How often each known term stands in a text. ``heads`` are the first letters of the terms."""
    out: Counter = Counter()
    for word in _WORD.findall(text.lower()):
        if word[:HEAD] in heads:
            for term in (f"={word}", *(word[:k] for k in BEGINNINGS if len(word) >= k)):
                if term in known:
                    out[term] += 1
    return out


def heads_of(terms: Iterable[str]) -> set[str]:
    return {t.removeprefix("=")[:HEAD] for t in terms}


@dataclass
class Examples:
    """Unit TF-IDF vectors of the labelled examples, as an inverted index in blocks."""

    terms: dict[str, int]
    heads: set[str]
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    #: For each term the weights of all examples that use it, by block: row, weight.
    postings: list[dict[int, tuple[np.ndarray, np.ndarray]]]
    #: The largest weight of each term (row) in each block (column).
    most: np.ndarray
    #: Share of toxic documents among all examples and among those without any term.
    share: float
    share_without: float

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        counts = term_counts(text, self.terms, self.heads)
        if not counts:
            return np.zeros(0, np.int64), np.zeros(0)
        at = np.array(sorted(self.terms[t] for t in counts), np.int64)
        names = {self.terms[t]: n for t, n in counts.items()}
        weights = np.array([1 + np.log(names[i]) for i in at.tolist()]) * self.idf[at]
        return at, weights / np.linalg.norm(weights)

    def nearest(self, at: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of largest cosine, ties by position, and their cosines."""
        bound = weights @ self.most[at]
        rows, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or len(rows) == k and bound[block] < cosines[-1] - 1e-12:
                break
            dots = np.zeros(BLOCK)
            for term, weight in zip(at.tolist(), weights.tolist()):
                if block in self.postings[term]:
                    inside, own = self.postings[term][block]
                    dots[inside] += weight * own
            hit = np.flatnonzero(dots > 0)
            rows, cosines = np.append(rows, hit + block * BLOCK), np.append(cosines, dots[hit])
            best = np.lexsort((rows, -np.round(cosines, 12)))[:k]
            rows, cosines = rows[best], cosines[best]
        return rows, cosines

    def judge(self, text: str) -> tuple[float, list[int], list[str]]:
        """Score, neighbours and terms of a text."""
        at, weights = self.vector(text)
        if not len(at):
            return self.share_without, [], []
        rows, cosines = self.nearest(at, weights, NEIGHBOURS)
        score = (cosines @ self.labels[rows] + PRIOR_VOTES * self.share) / (cosines.sum() + PRIOR_VOTES)
        names = list(self.terms)
        return float(score), self.ids[rows].tolist(), [names[i] for i in at.tolist()]


def build_examples(terms: list[str], ids: list[int], texts: list[str], labels: list[int]) -> Examples:
    """Index labelled texts over a vocabulary."""
    known, heads = {t: i for i, t in enumerate(terms)}, heads_of(terms)
    counts = [term_counts(t, known, heads) for t in texts]
    # Examples with the same terms share blocks, so that few blocks can reach a high cosine.
    order = sorted(range(len(texts)), key=lambda i: (not counts[i], sorted(known[t] for t in counts[i]), ids[i]))
    ids, texts, labels, counts = ([x[i] for i in order] for x in (ids, texts, labels, counts))
    used = np.zeros(len(terms))
    for c in counts:
        used[[known[t] for t in c]] += 1
    idf = np.log((1 + len(texts)) / (1 + used)) + 1
    blocks = -(-len(texts) // BLOCK)
    out = Examples(known, heads, idf, np.array(ids, np.int64), np.array(labels, float), [{} for _ in terms], np.zeros((len(terms), blocks)), 0.0, 0.0)
    pairs: dict[tuple[int, int], list[tuple[int, float]]] = {}
    for row, text in enumerate(texts):
        for term, weight in zip(*(x.tolist() for x in out.vector(text))):
            pairs.setdefault((term, row // BLOCK), []).append((row % BLOCK, weight))
    for (term, block), found in pairs.items():
        inside, weights = np.array([x[0] for x in found]), np.array([x[1] for x in found])
        out.postings[term][block], out.most[term, block] = (inside, weights), weights.max()
    without = [y for c, y in zip(counts, labels) if not c]
    smooth = lambda ys: (sum(ys) + 0.1) / (len(ys) + 1.0)
    out.share, out.share_without = smooth(labels), min(smooth(without), 0.49)
    return out


def telling_terms(examples: DataFrame) -> list[str]:
    """Terms that toxic examples (text, label) use significantly more often than clean ones.

    The test is a log-likelihood ratio, and its bar rises with the number of terms tried.
    """
    word_lists = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    begins = ", ".join(f"left(x, {k})" for k in BEGINNINGS)
    terms = F.expr(f"array_distinct(flatten(transform(w, x -> filter(array(concat('=', x), {begins}), t -> left(t, 1) = '=' or length(t) >= {min(BEGINNINGS)}))))")
    rows = examples.select("label", word_lists.alias("w")).select("label", F.explode(terms).alias("term"))
    totals = examples.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    counts = rows.groupBy("term").agg(F.sum("label").alias("a"), F.count(F.lit(1)).alias("n"))
    counts = run_area(examples.sparkSession, "toxicity").write(counts.where("a > 1"), "terms")
    toxic, all_ = totals["toxic"], totals["all"]
    if not toxic or toxic == all_:
        return []
    share = toxic / all_
    gain = lambda x, n, p: F.when(x > 0, x * F.log(x / (n * p))).otherwise(0.0)
    tested = counts.withColumn("g", 2 * (gain(F.col("a"), F.col("n"), share) + gain(F.col("n") - F.col("a"), F.col("n"), 1 - share)))
    bar = 2 * float(np.log(10.0 * max(1, counts.count())))
    return sorted(r["term"] for r in tested.where((F.col("g") > bar) & (F.col("a") > F.col("n") * max(0.5, min(0.9, 3 * share)))).select("term").collect())


def _scored(examples: Examples) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores, near, terms = zip(*(examples.judge(t or "") for t in batch["text"].to_pylist()))
            yield pa.record_batch(
                [batch["doc_id"], pa.array(scores, pa.float64()), pa.array(near, pa.list_(pa.int64())), pa.array(terms, pa.list_(pa.string()))],
                names=["doc_id", "score", "neighbours", "terms"],
            )

    return run


def score_toxicity(docs: DataFrame, labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by ``labelled`` (doc_id, label 0 or 1).

    One row comes back for each: doc_id, score (0 to 1), neighbours (doc_ids of the nearest
    examples) and terms (what the text shares with them). Only the text of a row counts for
    its score. A text without any telling term, null and empty ones included, gets the share
    of toxic documents among such examples. Without labels every score is 0.1. Repeated rows
    are scored one by one; an empty table gives no rows; other columns are ignored.
    """
    few = labelled.where("label is not null and doc_id is not null").dropDuplicates(["doc_id"])
    few = few.select("doc_id", F.col("label").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    known = texts.where("text is not null").join(F.broadcast(few), "doc_id").dropDuplicates(["doc_id"])
    known = run_area(docs.sparkSession, "toxicity").write(known, "examples")
    terms = telling_terms(known)
    # The driver indexes at most max_examples texts, each cut down to its telling terms.
    has = F.array_join(F.filter(F.split(F.lower("text"), r"\P{L}+"), _telling(terms)), " ") if terms else F.lit("")
    rows = known.select("doc_id", has.alias("text"), "label").orderBy("doc_id").collect()
    examples = build_examples(terms, [r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows])
    return map_texts(texts, _scored(examples), SCORED)


def _telling(terms: list[str]) -> Callable[[Column], Column]:
    whole, begins = [t[1:] for t in terms if t[0] == "="], [t for t in terms if t[0] != "="]

    def test(word: Column) -> Column:
        hits = [F.substring(word, 1, k).isin([t for t in begins if len(t) == k]) for k in BEGINNINGS if any(len(t) == k for t in begins)]
        hits += [word.isin(whole)] if whole else []
        out = hits[0]
        for h in hits[1:]:
            out = out | h
        return out

    return test
