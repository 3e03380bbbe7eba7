"""Quality filter: base rules, then how much a text resembles trusted documents.

Words and pairs of neighbouring words are hashed into a fixed number of buckets. Two
multinomials over the buckets are counted: one of trusted documents and one of the whole
corpus. A text's score is the mean log-likelihood ratio of its n-grams, so length doesn't
count. Every document above the threshold stays; nothing is sampled. All steps are Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import words
from churnlab.workarea import run_area

_WHITE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
#: Hash buckets of the n-grams; the table of their weights has one row each.
BUCKETS = 1 << 16
#: Trusted documents that the target multinomial is counted on, at most.
TRUSTED_DOCS = 50_000
#: Lowest mean log-likelihood ratio of a document that stays.
THRESHOLD = -0.13
#: N-grams added to the found and to the expected ones of each bucket.
SMOOTHING = 5.0


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _hashed_words() -> Column:
    return F.transform(words(F.col("text")), lambda word: F.xxhash64(word)).alias("w")


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in windows of three words that stand twice or more in the text."""
    windows = F.expr("slice(transform(w, (x, i) -> xxhash64(x, get(w, i + 1), get(w, i + 2))), 1, greatest(n_words - 2, 0))")
    in_order = F.expr("if(size(array_distinct(windows)) = size(windows), array(), array_sort(transform(windows, (h, i) -> struct(h as h, i as i))))")
    twice = "filter(in_order, (x, j) -> coalesce(x.h = get(in_order, j - 1).h, false) or coalesce(x.h = get(in_order, j + 1).h, false))"
    places = f"size(array_distinct(flatten(transform({twice}, x -> array(x.i, x.i + 1, x.i + 2)))))"
    docs = docs.withColumn("windows", windows).withColumn("in_order", in_order)
    return docs.withColumn("n_repeat_words", F.expr(places).cast("long")).drop("windows", "in_order")


def base_rules(docs: DataFrame) -> DataFrame:
    """Counts and base verdict of each row of ``docs`` (doc_id, text), and the hashes of its words as ``w``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.select(
        "doc_id",
        _hashed_words(),
        _without(text, _WHITE).cast("long").alias("word_chars"),
        (F.length(text) - _without(text, _SYMBOLS)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    out = out.withColumn("n_words", F.size("w")).withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    out = _repeated_words(out.drop("lines"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.withColumn("n_words", F.col("n_words").cast("long")).withColumn("base_failed", failed)


#: Bucket of a word, and of a word with the next one, from the array ``w`` of word hashes.
_ONE = f"cast(x & {BUCKETS - 1} as int)"
_TWO = f"cast(xxhash64(x, get(w, i + 1)) & {BUCKETS - 1} as int)"


def bucket_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The log-likelihood ratio of each bucket: trusted documents against all of ``docs``."""
    few = trusted.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCS).distinct().withColumn("trusted", F.lit(1))
    marked = docs.select("doc_id", _hashed_words()).join(F.broadcast(few), "doc_id", "left")
    counts = marked.select("trusted", F.explode(F.expr(f"concat(transform(w, x -> {_ONE}), transform(w, (x, i) -> {_TWO}))")).alias("bucket"))
    counts = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("corpus"), F.count("trusted").alias("target"))
    counts = run_area(docs.sparkSession, "quality").write(counts, "buckets")
    total = counts.agg(F.coalesce(F.sum("corpus"), F.lit(0)), F.coalesce(F.sum("target"), F.lit(0))).first()
    # Without a preference, trusted documents hold their share of a bucket's n-grams. The counts
    # added to both sides let buckets with little evidence say little, at any size of the corpus.
    expected = F.col("corpus") * F.lit(float(total[1]) / (total[0] or 1))
    return counts.select("bucket", F.log((F.col("target") + SMOOTHING) / (expected + SMOOTHING)).alias("weight"))


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text) given the doc_ids of trusted documents.

    One row comes back for each: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, score and kept. A null text has no words and fails the base
    rules, and a text without words scores 0. Repeated rows are judged one by one; an empty
    table gives no rows; other columns are ignored.
    """
    base = base_rules(docs)
    keys = [c for c in base.columns if c != "w"]
    # Both buckets of a word travel in one number, which halves the rows.
    pair = F.explode_outer(F.expr(f"transform(w, (x, i) -> shiftleft({_ONE}, 16) | {_TWO})")).alias("pair")
    grams = base.withColumn("row", F.monotonically_increasing_id()).select("row", *keys, pair)
    weights = bucket_weights(docs, trusted)
    one, two = weights.toDF("one", "weight_one"), weights.toDF("two", "weight_two")
    scored = grams.join(F.broadcast(one), F.shiftrightunsigned("pair", 16) == F.col("one"), "left")
    scored = scored.join(F.broadcast(two), F.col("pair").bitwiseAND(BUCKETS - 1) == F.col("two"), "left")
    mean = F.avg((F.col("weight_one") + F.col("weight_two")) / 2)
    scored = scored.groupBy("row", *keys).agg(F.coalesce(mean, F.lit(0.0)).alias("score"))
    return scored.drop("row").withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
