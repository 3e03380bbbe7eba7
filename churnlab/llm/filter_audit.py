"""How corpus filters interact: what each would remove first, later or alone.

The corpus becomes a sparse matrix of documents by words in compressed rows, cut into
shards. A shard first numbers its own words. The distinct words of all shards then form one
dictionary, and each shard's numbers are exchanged for those of the dictionary; only the
word lists are joined, never the entries. Row sums are a document's words, and its entries
are its distinct words.

Filters are named by letters. Each document becomes one mask of the filters it fails, and a
source needs one count for each mask. Every order of the filters follows from these counts.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import permutations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import hash_buckets, map_texts, small_batches
from churnlab.workarea import run_area

#: Entries (a document's distinct words) after which a shard is closed.
SHARD_ENTRIES = 1 << 19
#: Words of the shards' lists that are numbered in one group.
NUMBERED_WORDS = 200_000
FILTERS = "ABCDE"
_CAPITALS, _SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
_ENTRIES = "notes array<struct<note: {note}, characters: bigint, capitals: bigint, symbols: bigint>>, starts binary, columns binary, counts binary"


def _binary(numbers: list[int] | np.ndarray, kind: str) -> pa.Array:
    return pa.array([np.asarray(numbers, kind).tobytes()], pa.binary())


def _numbers(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(column[0].as_py(), kind)


class _Shard:
    """Rows of the matrix, whose columns are numbered by the shard's own word list."""

    def __init__(self):
        self.notes: list[pa.Array] = []
        self.lengths, self.columns, self.counts = [], [], []
        self.words: dict[bytes, int] = {}

    def add(self, notes: pa.Array, texts: list[str | None]) -> None:
        totals = []
        for text in texts:
            data = (text or "").encode()
            held = lambda characters: len(data) - len(data.translate(None, characters))
            totals.append((len(text or ""), held(_CAPITALS), held(_SYMBOLS)))
            # Bytes are split at exactly the six white-space characters of ASCII.
            row = Counter(data.split())
            self.lengths.append(len(row))
            self.columns += [self.words.setdefault(word, len(self.words)) for word in row]
            self.counts += row.values()
        totals = [pa.array(column, pa.int64()) for column in zip(*totals)]
        self.notes.append(pa.StructArray.from_arrays([notes, *totals], ["note", "characters", "capitals", "symbols"]))

    def closed(self) -> pa.RecordBatch:
        notes = pa.concat_arrays(self.notes)
        return pa.record_batch(
            {
                "notes": pa.ListArray.from_arrays(pa.array([0, len(notes)], pa.int32()), notes),
                "starts": _binary(np.cumsum([0, *self.lengths]), "<i8"),
                "columns": _binary(self.columns, "<i4"),
                "counts": _binary(self.counts, "<i4"),
                "width": pa.array([len(self.words)], pa.int64()),
                "words": pa.array([b" ".join(self.words)], pa.binary()),
            }
        )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = _Shard()
    for rows in small_batches(batches):
        shard.add(rows["note"], rows["text"].to_pylist())
        if len(shard.columns) >= SHARD_ENTRIES:
            yield shard.closed()
            shard = _Shard()
    if shard.notes:
        yield shard.closed()


def _dealt(groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each shard's word list cut into hash buckets, with the places of the words in the list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, words in zip(batch["shard"].to_pylist(), batch["words"].to_pylist()):
                words = np.array(words.split(), object)
                bucket = np.fromiter((crc32(word) % groups for word in words), np.int64, len(words))
                places = np.argsort(bucket, kind="stable")
                used, starts = np.unique(bucket[places], return_index=True)
                parts = np.split(places, starts[1:]) if len(used) else []
                yield pa.record_batch(
                    {
                        "bucket": pa.array(used),
                        "shard": pa.array([shard] * len(used), pa.int64()),
                        # Places rise within a bucket; their small steps take less room.
                        "steps": pa.array([np.diff(part, prepend=0).astype("<i4").tobytes() for part in parts], pa.binary()),
                        "words": pa.array([b" ".join(words[part]) for part in parts], pa.binary()),
                    }
                )

    return run


def _ranked(bucket: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """For each word of a bucket its rank among the distinct ones, and these in order. Ranks
    don't depend on the order of the rows, so a repeated task gives the same ones."""
    coded = pa.array(b" ".join(bucket["words"].to_pylist()).split(), pa.binary()).dictionary_encode()
    order = pa.compute.sort_indices(coded.dictionary)
    rank = np.empty(len(order), "<i4")
    rank[order.to_numpy()] = np.arange(len(order))
    return rank[coded.indices.to_numpy()], coded.dictionary.take(order)


def _numbered(bucket: pa.Table) -> pa.Table:
    ends = np.cumsum([len(steps) // 4 for steps in bucket["steps"].to_pylist()])
    ranks = [own.tobytes() for own in np.split(_ranked(bucket)[0], ends[:-1])]
    return bucket.drop_columns("words").append_column("ranks", pa.array(ranks, pa.binary()))


def _listed(groups: int) -> Callable[[pa.Table], pa.Table]:
    """The distinct words of a bucket and their numbers in the whole dictionary."""

    def run(bucket: pa.Table) -> pa.Table:
        words = _ranked(bucket)[1]
        return pa.table({"word": words, "word_id": pa.array(np.arange(len(words)) * groups + bucket["bucket"][0].as_py())})

    return run


def _renumbered(groups: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(shard: pa.Table, words: pa.Table) -> pa.Table:
        ids = np.empty(shard["width"][0].as_py(), np.int64)
        for bucket, steps, ranks in zip(*(words[name].to_pylist() for name in ("bucket", "steps", "ranks"))):
            ids[np.cumsum(np.frombuffer(steps, "<i4"))] = np.frombuffer(ranks, "<i4").astype(np.int64) * groups + bucket
        columns = _binary(ids[_numbers(shard["columns"], "<i4")], "<i8")
        return shard.select(["notes", "starts", "columns", "counts"]).set_column(2, "columns", columns)

    return run


def document_terms(docs: DataFrame, note: Column) -> tuple[DataFrame, DataFrame]:
    """The sparse matrix of ``docs`` (text) by word, and its dictionary (word, word_id).

    Each shard holds, for its documents in order, ``notes`` (the value of ``note``, and the
    text's characters, capitals A-Z and symbols ``#$%&*|``), and in little-endian numbers
    ``starts`` (64-bit, one more than documents), ``columns`` (64-bit word_ids) and
    ``counts`` (32-bit). Words are the runs between white space of ASCII, case kept. A null
    or empty text gives an empty row, and an empty table no shards.
    """
    area = run_area(docs.sparkSession, "document-terms")
    noted = docs.select(note.alias("note"), "text")
    entries = _ENTRIES.format(note=noted.schema["note"].dataType.simpleString())
    shards = map_texts(noted, _counted, f"{entries}, width long, words binary")
    shards = area.write(shards.withColumn("shard", F.monotonically_increasing_id()), "shards")

    groups = hash_buckets(shards.agg(F.sum("width")).first()[0] or 0, NUMBERED_WORDS)
    dealt = shards.select("shard", "words").mapInArrow(_dealt(groups), "bucket long, shard long, steps binary, words binary").groupBy("bucket")
    numbered = dealt.applyInArrow(_numbered, "bucket long, shard long, steps binary, ranks binary").groupBy("shard")
    matrix = shards.drop("words").groupBy("shard").cogroup(numbered).applyInArrow(_renumbered(groups), entries)
    return matrix, dealt.applyInArrow(_listed(groups), "word binary, word_id long")


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            shard = batch.slice(i, 1)
            starts = _numbers(shard["starts"], "<i8")
            sums = np.concatenate([[0], np.cumsum(_numbers(shard["counts"], "<i4"), dtype=np.int64)])
            yield pa.record_batch({"of": shard["notes"].flatten(), "n_words": pa.array(np.diff(sums[starts])), "n_distinct": pa.array(np.diff(starts))})


def row_totals(matrix: DataFrame) -> DataFrame:
    """Row sum (n_words) and number of entries (n_distinct) of each document of a matrix, with what its notes hold."""
    kind = matrix.schema["notes"].dataType.elementType.simpleString()
    return matrix.select("notes", "starts", "counts").mapInArrow(_totals, f"of {kind}, n_words long, n_distinct long").select("of.*", "n_words", "n_distinct")


def failed_filters(docs: DataFrame) -> DataFrame:
    """The filters that each row of ``docs`` (doc_id, text, source) fails: doc_id, part and ``failed``.

    ``failed`` has a bit for each filter, A being the lowest. A: under 200 words. B: fewer
    distinct words than half of the words. C: over 2% capital letters A-Z. D: holds one of
    ``#$%&*|``. E: equal to the text of a smaller doc_id. A null text counts as empty and a
    null source as the part ''. Repeated rows are judged one by one and are no copies of each
    other; a null doc_id is smaller than none and greater than none.
    """
    note = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
    )
    totals = row_totals(document_terms(docs, note)[0])
    rows = run_area(docs.sparkSession, "filter-audit").write(totals.select("note.*", *totals.columns[1:]), "totals")
    # The id is part of the join key, so a text with many copies isn't one key.
    first = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    rows = rows.join(first.withColumn("first", F.lit(True)), ["doc_id", "digest"], "left")
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    fails = [F.col("n_words") < 200, 100 * F.col("n_distinct") < 50 * F.col("n_words"), 100 * F.col("capitals") > 2 * F.col("characters"), F.col("symbols") > 0, copy]
    return rows.select("doc_id", "part", sum(test.cast("int") * (1 << bit) for bit, test in enumerate(fails)).alias("failed"))


def audit(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply the filters in each of their 120 orders to the documents of each part.

    ``failed`` comes from ``failed_filters``; ``labels`` (doc_id, quality, toxic) marks some
    documents. One row comes back per part, order and step: the documents kept after the
    step, removed by it, redundant (its filter fails them, but they were gone), unique_fails
    (only its filter fails them), good_lost and toxic_lost (removed ones labelled quality 1
    and toxic 1), and shapley (removed by its filter, summed over all orders). Repeated
    labels count as 1 if any of them is. An empty table gives no rows.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counts = failed.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("masks"))

    steps = [
        {"filter_order": "".join(order), "step": i + 1, "own": 1 << FILTERS.index(order[i]), "earlier": sum(1 << FILTERS.index(f) for f in order[:i])}
        for order in permutations(FILTERS)
        for i in range(len(order))
    ]
    every_step = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, earlier int>>")

    total = lambda which, amount="n": F.expr(f"aggregate(masks, 0L, (sum, m) -> sum + if({which}, {amount}, 0L))")
    removed = "m.failed & own != 0 and m.failed & earlier = 0"
    return parts.select("part", "masks", F.inline(every_step)).select(
        "part",
        "filter_order",
        "step",
        total("m.failed & (own | earlier) = 0", "m.n").alias("kept"),
        total(removed, "m.n").alias("removed"),
        total("m.failed & own != 0 and m.failed & earlier != 0", "m.n").alias("redundant"),
        total("m.failed = own", "m.n").alias("unique_fails"),
        total(removed, "m.good").alias("good_lost"),
        total(removed, "m.toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        total("m.failed & own != 0", "m.n * (120 div bit_count(m.failed))").alias("shapley"),
    )
