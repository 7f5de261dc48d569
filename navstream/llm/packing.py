"""Packing tokenized documents into sequences of fixed length.

A document is cut into pieces of the sequence length and one shorter rest.  Full pieces are
sequences of their own.  The rests are packed first-fit decreasing, longest first, each into the
first open sequence with room for it; a tournament tree over the room left finds that sequence in
logarithmic time.  Documents are dealt at random into groups of about ``GROUP_DOCS`` and each group
is packed on its own, so the work spreads over the cluster and a group's size does not grow with
the input.  A sequence is padded at its end to the full length unless its length is a power of two.

Defined results: a null text counts as empty and gives one piece, the end id; repeated rows are packed
one by one; an empty table gives no pieces; other columns of the input are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navstream.llm.arrow import map_columns, texts_of
from navstream.llm.tokens import token_ids

GROUP_DOCS = 16_384
PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each size; sizes are at most ``capacity``."""
    width = 1 << max(1, (len(sizes) - 1).bit_length())
    room = [capacity] * (2 * width)  # a node holds the most room of any bin below it
    bins, offsets = np.empty(len(sizes), "i8"), np.empty(len(sizes), "i8")
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < width:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - width, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int) -> DataFrame:
    """The pieces of each tokenized text, ``end_id`` included."""

    def task(batches) -> Iterator[dict]:
        ids, end = token_ids(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), ids.whole(texts_of(batch))):
                found += end
                for at in range(0, len(found), 4 * length):
                    piece = found[at : at + 4 * length]
                    rows.append((doc_id, at // 4, len(piece) // 4, crc32(piece), len(found) // 4))
            yield dict(zip(("doc_id", "start", "length", "ids_crc32", "doc_tokens"), map(list, zip(*rows))))

    return map_columns(docs.select(F.col("doc_id").cast("bigint"), "text"), PIECES, task)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 1024) -> DataFrame:
    """Lay out all texts in sequences of at most ``length`` tokens.

    Takes ``doc_id`` and ``text``.  Returns one row per piece: ``doc_id``, ``start`` and ``length`` of the
    piece in its document, ``ids_crc32`` of its ids, ``doc_tokens``, and its ``sequence_id`` and ``offset``.
    """
    groups = max(1, math.ceil(docs.count() / GROUP_DOCS))

    def pack(pieces: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(pieces.column("length").to_numpy(), length)
        group = pieces.column("pack_group")[0].as_py()
        placed = pieces.drop_columns("pack_group").append_column("sequence_id", pa.array((group << 32) + bins))
        return placed.append_column("offset", pa.array(offsets))

    dealt = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", "doc_tokens"), F.lit(groups))
    pieces = cut_documents(docs, tokenizer_file, end_id, length).withColumn("pack_group", dealt)
    return pieces.groupBy("pack_group").applyInArrow(pack, f"{PIECES}, sequence_id bigint, offset bigint")
