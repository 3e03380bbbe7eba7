"""Language identification by fusing the text with what its address and markup say.

A multinomial over hashed byte trigrams gives the likelihood of a text in each language.
The evidence beside the text is learnt from the corpus itself by grouped aggregation of
the text-only posteriors: how often pages of each language declare a markup language or
stand under an address suffix, and which languages each host serves. A host's prior is
smoothed by that of its domain, and the domain's by the whole corpus, so hosts with few
pages lean on their neighbours. Bayes' rule adds the four up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import map_texts, small_batches
from churnlab.llm.shingles import text_chunks
from churnlab.workarea import RunArea, run_area

#: Hash buckets of the byte trigrams.
BUCKETS = 1 << 16
#: Labelled documents of each language that its trigram model is counted on, about, at most.
TRAINING_DOCS = 10_000
#: Neighbouring trigrams repeat each other: long texts weigh as much as this many alone.
TEXT_WEIGHT = 50.0
#: Pages of the next wider group that a host or domain counts besides its own.
SMOOTHING = 5.0
#: How far a text's mean log-likelihood must be from a model's score of unseen trigrams to its score
#: of its own language for the text to fit that language.
LEAST_FIT = 0.4
#: Trigrams of a perfect fit that each text gets besides its own: two or three letters prove nothing.
BENEFIT = 2.0


def _buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that starts at each byte; white space is one symbol, A-Z are a-z."""
    fold = np.arange(256, dtype=np.uint32)
    fold[65:91] += 32
    fold[[9, 10, 11, 12, 13]] = 32
    x = np.append(fold[data], np.uint32([32, 32]))
    code = (x[:-2] << np.uint32(16)) | (x[1:-1] << np.uint32(8)) | x[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes of letters: a-z, A-Z and everything beyond ASCII."""
    return ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in small_batches(batches):
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            data = np.frombuffer(text.encode(), np.uint8)
            if lang not in totals:
                totals[lang] = np.zeros(BUCKETS, np.int64)
            totals[lang] += np.bincount(_buckets(data)[_letters(data)], minlength=BUCKETS)
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])], names=["lang", "bucket", "n"])


def train_models(labelled: DataFrame, most: int = TRAINING_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages, and their log-probability of each trigram bucket, from texts with a known ``lang``.

    About ``most`` texts of each language are drawn by a hash, and all of a language with fewer.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) * F.col("size") < F.lit(most << 30)
    sample = known.join(F.broadcast(sizes), "lang").where((F.col("size") <= most) | drawn).select("lang", "text")
    rows = map_texts(sample, _counted, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), BUCKETS), 0.05)
    counts[rows["lang"].map({lang: i for i, lang in enumerate(languages)}).astype(int), rows["bucket"]] += rows["n"]
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _fits(means: np.ndarray, models: np.ndarray) -> np.ndarray:
    """Where each mean log-likelihood (columns: languages) lies between the model's score of unseen
    trigrams (0) and the one it expects of its own language (1). Both depend on how much text the
    model was counted on."""
    unseen = models.min(axis=1).astype(np.float64)
    own = (np.exp(models, dtype=np.float64) * models).sum(axis=1)
    return (means - unseen) / np.maximum(own - unseen, 1e-9)


def _likelihoods(models: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Weighted log-likelihood of each text in each language, trigrams used, and best fit."""
    table = np.ascontiguousarray(models.T)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, used = [], []
            for _, data, ends in text_chunks(batch["text"].fill_null("")):
                letters = _letters(data)
                buckets = _buckets(data)
                for low, high in zip([0, *ends[:-1].tolist()], ends.tolist()):
                    own = buckets[low:high][letters[low:high]]
                    found.append(table[own].sum(axis=0, dtype=np.float64))
                    used.append(len(own))
            n = np.maximum(1, np.array(used, np.float64))
            means = np.array(found).reshape(-1, len(models)) / n[:, None]
            weighted = means * (n * TEXT_WEIGHT / (n + TEXT_WEIGHT))[:, None]
            fits = (_fits(means, models).max(axis=1, initial=-99.0) * n + BENEFIT) / (n + BENEFIT)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * len(models), pa.int32()), pa.array(weighted.ravel()))
            yield pa.record_batch(
                [*(batch[c] for c in batch.schema.names if c != "text"), lists, pa.array(used, pa.int64()), pa.array(fits)],
                names=[*(c for c in batch.schema.names if c != "text"), "text_score", "letters", "fit"],
            )

    return run


def _posterior(score: str) -> Column:
    """Probabilities from an array of log-scores."""
    return F.expr(f"transform({score}, x -> exp(x - array_max({score})) / aggregate({score}, 0D, (a, y) -> a + exp(y - array_max({score}))))")


def _sums(frame: DataFrame, keys: list[str], languages: int) -> DataFrame:
    """Expected pages of each language in each group."""
    totals = frame.groupBy(*keys).agg(*(F.sum(F.element_at("p", i + 1)).alias(f"n{i}") for i in range(languages)))
    return totals.select(*keys, F.array(*(f"n{i}" for i in range(languages))).alias("n"))


def identify(records: DataFrame, languages: list[str], models: np.ndarray, area: RunArea | None = None) -> DataFrame:
    """Find the language of every row of ``records``.

    Columns: record_id, text, declared (markup language), suffix, domain and host; all may
    be null, and null evidence doesn't count. One row comes back for each: record_id,
    language, confidence (its posterior) and kept. Rejected are texts without letters and
    texts that fit no language, whose language is null. Without any known language, texts
    with letters are kept and none is named. Repeated rows are judged one by one;
    an empty table gives no rows.
    """
    n = len(languages)
    if not n:
        none = F.lit(None)
        letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
        return records.select(F.col("record_id").cast("long"), none.cast("string").alias("language"), none.cast("double").alias("confidence"), letters.alias("kept"))
    area = area or run_area(records.sparkSession, "languages")
    keys = ["record_id", "declared", "suffix", "domain", "host"]
    schema = ", ".join(f"{c} string" for c in keys[1:])
    scored = records.select(F.col("record_id").cast("long"), *(F.col(c).cast("string") for c in keys[1:]), "text")
    scored = map_texts(scored, _likelihoods(models), f"record_id long, {schema}, text_score array<double>, letters long, fit double")
    scored = area.write(scored, "text_scores").withColumn("sure", (F.col("letters") > 0) & (F.col("fit") >= LEAST_FIT))
    seen = scored.where("sure").withColumn("p", _posterior("text_score"))

    total = _sums(seen, [], n).first()["n"]
    corpus = [(x or 0.0) + 1.0 for x in total]
    share = F.array(*(F.lit(x / sum(corpus)) for x in corpus))
    smoothed = lambda own, wider: F.expr(f"transform({own}, (x, i) -> (x + {SMOOTHING} * {wider}[i]) / (aggregate({own}, 0D, (a, y) -> a + y) + {SMOOTHING}))")
    domains = _sums(seen.where("domain is not null"), ["domain"], n).withColumn("wider", share)
    domains = domains.select("domain", smoothed("n", "wider").alias("domain_prior"))
    hosts = _sums(seen.where("host is not null"), ["host", "domain"], n).join(domains, "domain", "left").withColumn("wider", F.coalesce("domain_prior", share))
    hosts = area.write(hosts.select("host", F.col("domain").alias("host_domain"), smoothed("n", "wider").alias("prior")), "host_priors")
    out = scored.join(hosts, [scored["host"] == hosts["host"], scored["domain"].eqNullSafe(hosts["host_domain"])], "left").drop(hosts["host"], "host_domain")

    logs = ["transform(coalesce(prior, wider), x -> ln(x))", "text_score"]
    out = out.withColumn("wider", share)
    out = out.withColumn("own", F.when(F.col("sure"), _posterior("text_score")))
    for clue in ("declared", "suffix"):
        # Chance that a page of each language shows this value, by the other pages that do and
        # one page of the corpus's mixture. A value on no other page so tells nothing.
        table = _sums(seen.where(F.col(clue).isNotNull()), [clue], n).withColumnRenamed("n", f"{clue}_pages")
        out = out.join(area.write(table, clue), clue, "left")
        others = lambda i: F.greatest(F.lit(0.0), F.col(f"{clue}_pages")[i] - F.coalesce(F.col("own")[i], F.lit(0.0)))
        given = F.array(*(F.log((others(i) + x / sum(corpus)) / F.lit(x)) for i, x in enumerate(corpus)))
        out = out.withColumn(f"{clue}_log", F.when(F.col(f"{clue}_pages").isNotNull(), given))
        logs.append(f"coalesce({clue}_log, array_repeat(0D, {n}))")
    score = logs[0]
    for more in logs[1:]:
        score = f"zip_with({score}, {more}, (x, y) -> x + y)"
    out = out.withColumn("score", F.expr(score)).withColumn("p", _posterior("score")).withColumn("confidence", F.array_max("p"))
    names = F.array(*(F.lit(x) for x in languages)) if languages else F.array().cast("array<string>")
    best = F.get(names, (F.array_position("p", F.col("confidence")) - 1).cast("int"))
    return out.select("record_id", F.when(F.col("sure"), best).alias("language"), F.when(F.col("sure"), F.col("confidence")).alias("confidence"), F.col("sure").alias("kept"))


def of_documents(docs: DataFrame) -> DataFrame:
    """Records of documents (doc_id, text, source): the source is the host, without markup or address."""
    none = F.lit(None).cast("string")
    return docs.select(F.col("doc_id").alias("record_id"), "text", none.alias("declared"), none.alias("suffix"), none.alias("domain"), F.col("source").alias("host"))


def of_pages(pages: DataFrame) -> DataFrame:
    """Records of web pages (page_id, url, html): visible text, declared language and address."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&[A-Za-z0-9#]{1,10};", " ")
    filled = lambda c: F.when(c != "", c)
    return pages.select(
        F.col("page_id").alias("record_id"),
        visible.alias("text"),
        filled(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]{2,3})\b", 1))).alias("declared"),
        filled(F.regexp_extract(host, r"\.([^.]+)$", 1)).alias("suffix"),
        filled(F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1)).alias("domain"),
        filled(host).alias("host"),
    )
