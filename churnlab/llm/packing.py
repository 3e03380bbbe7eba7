"""Packing of documents into token sequences of a fixed length.

Documents are tokenized and closed with an end id, cut at the sequence length, and the
pieces are packed by first-fit decreasing. A tournament tree over the free room of the
open sequences finds the first that fits in logarithmic time. Packing runs on its own in
randomised groups of documents that need not talk to each other; a few thousand pieces are
enough for little padding. The text sets the number of groups, and the pieces of a long
document go to different groups, so none outgrows a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import hash_buckets, map_texts, small_batches

#: Text that one group packs, in bytes; a byte gives one token at most.
GROUP_BYTES = 8 << 20
#: Bytes that a document counts besides its text, so that groups of short ones stay small too.
DOCUMENT_BYTES = 64
#: White space in a row that the fast encoder surely takes.
LONG_SPACE = 50_000
_PIECES = "doc_id long, start long, doc_tokens long, ids binary"
PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoder(folder: str) -> Callable[[str], np.ndarray]:
    """The byte-level BPE with 50,257 ids in ``folder``, as a function from text to ids.

    Its rank file gives the ids of its tokenizer file several times faster. As there, the
    text of the end-of-text token becomes its own id. Texts with a very long run of white
    space, which the fast encoder can't take, go to the tokenizer file itself.
    """
    import base64
    import re
    from pathlib import Path

    import tiktoken
    from tokenizers import Tokenizer

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(folder, "byte_bpe_50k.tiktoken").read_bytes().splitlines())}
    special = {"<|endoftext|>": len(ranks)}
    coder = tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    space, whole = re.compile(r"\s+"), []

    def encode(text: str) -> np.ndarray:
        if len(text) > LONG_SPACE and max((m.end() - m.start() for m in space.finditer(text)), default=0) > LONG_SPACE:
            whole[:] = whole or [Tokenizer.from_file(str(Path(folder, "byte_bpe_50k.json")))]
            return np.array(whole[0].encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(coder.encode(text, allowed_special="all") if "<|endoftext|>" in text else coder.encode_ordinary(text), np.uint32)

    return encode


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths are in falling order.

    The tree's leaves hold the free room of each sequence and its inner nodes the most room
    below them, so a walk from the root finds the first sequence with enough room.
    """
    n = len(lengths)
    leaves = 1 << max(0, n - 1).bit_length()
    room = [capacity] * (2 * leaves)
    where, offset = np.empty(n, np.int64), np.empty(n, np.int64)
    for i, length in enumerate(lengths.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        where[i], offset[i] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return where, offset


def _tokenized(folder: str, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(folder)
        for rows in small_batches(batches):
            out: list[tuple] = []
            for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()):
                ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4")
                out += [(doc_id, at, len(ids), ids[at : at + capacity].tobytes()) for at in range(0, len(ids), capacity)]
            doc, start, tokens, data = zip(*out)
            yield pa.record_batch(
                [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(tokens, pa.int64()), pa.array(data, pa.binary())],
                names=["doc_id", "start", "doc_tokens", "ids"],
            )

    return run


def _packed(capacity: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        lengths = pa.compute.binary_length(group["ids"]).to_numpy() // 4
        doc = group["doc_id"].fill_null(-(2**63)).to_numpy()
        order = np.lexsort((group["start"].to_numpy(), doc, -lengths))
        group, lengths = group.take(pa.array(order)), lengths[order]
        where, offset = first_fit_decreasing(lengths, capacity)
        return pa.table(
            {
                "doc_id": group["doc_id"],
                "start": group["start"],
                "length": pa.array(lengths, pa.int64()),
                "doc_tokens": group["doc_tokens"],
                "sequence_id": pa.array(group["pack"].to_numpy() * 2**32 + where, pa.int64()),
                "offset": pa.array(offset, pa.int64()),
                "ids": group["ids"],
            }
        )

    return run


def pack(docs: DataFrame, tokenizer_folder: str, capacity: int = 1024, end_id: int = 0, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row comes back for each piece: its document, the document's ids before it (start),
    length, the document's tokens with the closing ``end_id``, sequence_id, offset in that
    sequence, and ids (little-endian unsigned 32-bit). A null text counts as empty and gives
    the end id alone. Repeated rows are packed one by one, a null doc_id is kept, an empty
    table gives no rows, and other columns are ignored. Reruns give the same sequences.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(DOCUMENT_BYTES).cast("long"))).first()[0]
    groups = hash_buckets(size or 0, group_bytes)
    pieces = map_texts(docs.select(F.col("doc_id").cast("long"), "text"), _tokenized(tokenizer_folder, capacity, end_id), _PIECES)
    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "start", F.lit(17)), F.lit(groups)))
    return dealt.groupBy("pack").applyInArrow(_packed(capacity), PACKED)
