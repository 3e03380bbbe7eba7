"""Compression of vectors into short codes, one byte for each part of a vector.

Vectors are cut into equal parts. Each part position has a codebook, improved by rounds of
Lloyd's algorithm in whole numbers, so results don't depend on the order of the rows. A part
whose entry stayed where it was keeps its exact distance and is compared with the moved
entries only; the other parts are compared with all entries. Only the codebooks and their
sums pass through the driver, and their size depends on the settings alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import sent_if_small, small_batches
from churnlab.workarea import run_area

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Each component is stored as a whole number of this fraction.
SCALE = 256
#: Whole numbers beyond this bound count as the bound, so that sums of squares fit in 64 bits.
BOUND = 1 << 24
_CODED = "vec_id long, label {label}, vector array<int>, codes binary, distances binary, error long"


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each row of one part position to each of some entries."""
    return ((parts[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


def assign(parts: np.ndarray, books: np.ndarray, moved: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> None:
    """Bring ``codes`` and ``distances`` (row, part) up to date with ``books`` (part, entry, component).

    ``moved`` (part, entry) marks the entries that differ from those of the last call. The
    nearest entry wins, and the one of the lower index among equals.
    """
    for p, book in enumerate(books):
        active = np.flatnonzero(moved[p])
        if not len(active):
            continue
        lost = moved[p][codes[:, p]]
        rows = np.flatnonzero(lost)
        if len(rows):
            every = _distances(parts[rows, p], book)
            codes[rows, p] = every.argmin(axis=1)
            distances[rows, p] = every.min(axis=1)
        rows = np.flatnonzero(~lost)
        if len(rows):
            some = _distances(parts[rows, p], book[active])
            best, nearest = active[some.argmin(axis=1)], some.min(axis=1)
            code, distance = codes[rows, p], distances[rows, p]
            better = (nearest < distance) | ((nearest == distance) & (best < code))
            codes[rows[better], p] = best[better]
            distances[rows[better], p] = nearest[better]


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width).astype(np.int64)


def _vectors(rows: pa.RecordBatch, width: int) -> np.ndarray:
    """The parts of all vectors, one in each row."""
    return rows["vector"].flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _assigned(books: np.ndarray, moved: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches, 2000):
            vectors = _vectors(rows, width).reshape(-1, parts, width)
            codes, distances = _matrix(rows["codes"], "u1", parts), _matrix(rows["distances"], "<i8", parts)
            assign(vectors, books, moved, codes, distances)
            binary = lambda matrix, kind: pa.array([row.tobytes() for row in matrix.astype(kind)], pa.binary())
            same = {name: rows[name] for name in ("vec_id", "label", "vector")}
            yield pa.record_batch({**same, "codes": binary(codes, "u1"), "distances": binary(distances, "<i8"), "error": pa.array(distances.sum(axis=1))})

    return run


def _summed(parts: int, entries: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sum and number of the parts of each entry, over the rows of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for rows in batches:
            slots = (_matrix(rows["codes"], "u1", parts) + np.arange(parts) * entries).ravel()
            np.add.at(sums, slots, _vectors(rows, width))
            counts += np.bincount(slots, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.record_batch({"slot": pa.array(used, pa.int32()), "n": pa.array(counts[used]), "sums": pa.array(sums[used].tolist(), pa.list_(pa.int64()))})

    return run


def _updated(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = books.shape
    sums = coded.select("vector", "codes").mapInArrow(_summed(parts, entries, width), "slot int, n long, sums array<long>")
    means = [F.sum(F.col("sums")[i]).alias(f"sum_{i}") for i in range(width)]
    new = books.reshape(-1, width).copy()
    for slot, n, *sums in sums.groupBy("slot").agg(F.sum("n"), *means).collect():
        new[slot] = np.array(sums) // n
    return new.reshape(books.shape)


def whole_numbers(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """The usable rows of ``vectors`` (vec_id, embedding, label) in 32-bit whole numbers."""
    usable = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.greatest(F.lit(-BOUND), F.least(F.lit(BOUND), F.floor(x.cast("double") * SCALE))).cast("int"))
    return vectors.where(usable & finite).select(F.col("vec_id").cast("long"), "label", steps.alias("vector"))


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Code the rows of ``vectors`` (vec_id, embedding, label); also return the codebooks (part, entry, component).

    One row comes back for each usable vector: vec_id, label, codes (one byte per part) and
    error (squared distance to its entries, in whole numbers). Left out are vectors that are
    null, hold null or non-finite components, or differ in length from that of the smallest
    vec_id or from a multiple of ``parts``. The codebooks start as the parts of the first
    ``entries`` vectors by vec_id, or of all where there are fewer. Repeated rows are coded
    one by one, a null vec_id sorts last, an empty table gives no rows and empty codebooks,
    and other columns are ignored.
    """
    area = run_area(vectors.sparkSession, "vector-codes")
    whole = whole_numbers(vectors, parts)
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    size = len(first[0]["vector"]) if first else parts
    books = np.array([r["vector"] for r in first if len(r["vector"]) == size], np.int64).reshape(-1, parts, size // parts).swapaxes(0, 1)
    if not first:
        return whole.select("vec_id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")), books

    schema = _CODED.format(label=whole.schema["label"].dataType.simpleString())
    # All parts start at entry 0. Every entry counts as moved, so the first round compares with all.
    unset = [F.lit(bytes(parts)).alias("codes"), F.lit(bytes(8 * parts)).alias("distances")]
    coded, moved = whole.where(F.size("vector") == size).select("*", *unset), np.ones(books.shape[:2], bool)
    for round_ in range(rounds):
        coded = area.write(coded.mapInArrow(_assigned(books, moved), schema), f"round-{round_}")
        new = _updated(coded, books)
        books, moved = new, (new != books).any(axis=2)
    coded = coded.mapInArrow(_assigned(books, moved), schema)
    return area.write(coded.select("vec_id", "label", "codes", "error"), "codes"), books


def label_errors(coded: DataFrame) -> DataFrame:
    """Add label_error: the errors summed over all rows of the same label, null being one."""
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return coded.join(sent_if_small(totals), F.col("label").eqNullSafe(F.col("of_label")), "left").drop("of_label")


def fingerprint(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as comma-joined decimals."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
