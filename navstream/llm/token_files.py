"""Token ids of all texts in Huffman-coded files.

Layout of a token file folder:

* ``code``: ``token``, ``bits``: the length of each id's code word.  The code is canonical: code
  words are numbered in order of length, then of id, so the lengths are all that is stored.
* ``blocks``: runs of whole documents in ascending ``doc_id`` order.  A row holds the coded ids
  (``payload``, high bits first), the bit offset of every 128th id (``checkpoints``), and the ids
  and token counts of its documents.  A block is read without any other block, and a part of it
  from the checkpoint before it.

Code lengths come from the counts of all ids and are limited to 18 bits, so that one table lookup
decodes an id.  The work per document stays in Arrow batches; only one count per vocabulary entry
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from navstream.llm.arrow import map_columns, texts_of
from navstream.llm.tokens import token_ids
from navstream.sources.workspace import new_run_folder

MOST_BITS = 18
CHECKPOINT_EVERY = 128
BLOCK_TOKENS = 1 << 17
#: Documents whose ids are counted at a time.
COUNTED_DOCS = 500


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Optimal code lengths of at most ``MOST_BITS`` bits for positive counts (package-merge)."""
    if len(counts) < 2:
        return np.ones(len(counts), "i4")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype("i8")
    rows, packages = [], leaves[:0]
    for _ in range(MOST_BITS):
        both = np.concatenate([leaves, packages])
        by_weight = np.argsort(both, kind="stable")
        rows.append(by_weight < len(leaves))
        both = both[by_weight]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(len(leaves), "i4"), 2 * len(leaves) - 2
    for is_leaf in reversed(rows):
        n_leaves = int(is_leaf[:taken].sum())
        lengths[:n_leaves] += 1
        taken = 2 * (taken - n_leaves)
    found = np.empty_like(lengths)
    found[order] = lengths
    return found


class Code:
    """The canonical code for ``tokens`` with the given code lengths."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((tokens, lengths))
        self.tokens, self.lengths = tokens[order].astype("u4"), lengths[order].astype("i8")
        spans = np.int64(1) << (MOST_BITS - self.lengths)  # table entries that start with each code word
        self.first = np.cumsum(spans) - spans

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded ids, and the bit offset of every ``CHECKPOINT_EVERY``-th."""
        if not hasattr(self, "bits_of"):
            size = int(self.tokens.max()) + 1
            self.bits_of, self.word_of = np.zeros(size, "i8"), np.zeros(size, "u8")
            self.bits_of[self.tokens] = self.lengths
            self.word_of[self.tokens] = self.first >> (MOST_BITS - self.lengths)
        bits = self.bits_of[ids]
        starts = np.cumsum(bits) - bits
        into = starts >> 5
        placed = self.word_of[ids] << (64 - (starts & 31) - bits).astype("u8")
        new = np.flatnonzero(np.diff(into, prepend=-1))
        placed = np.bitwise_or.reduceat(placed, new)
        words = np.zeros(int(into[-1]) + 2, "u8")
        words[into[new]] = placed >> np.uint64(32)
        words[into[new] + 1] |= placed & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes(), starts[::CHECKPOINT_EVERY]

    def decode(self, payload: bytes, checkpoints: np.ndarray, n_tokens: int) -> np.ndarray:
        """The ids of a block; all stretches between checkpoints are read side by side."""
        if not hasattr(self, "table"):
            spans = np.int64(1) << (MOST_BITS - self.lengths)
            self.table = np.zeros(1 << MOST_BITS, "u4")
            self.table_bits = np.ones(1 << MOST_BITS, "i8")
            self.table[: spans.sum()] = np.repeat(self.tokens, spans)
            self.table_bits[: spans.sum()] = np.repeat(self.lengths, spans)
        words = np.concatenate([np.frombuffer(payload, ">u4"), np.zeros(CHECKPOINT_EVERY, ">u4")]).astype("u8")
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at = np.array(checkpoints, "i8")
        found = np.empty((CHECKPOINT_EVERY, len(at)), "u4")
        for i in range(CHECKPOINT_EVERY):
            ahead = pairs[at >> 5] >> (64 - MOST_BITS - (at & 31)).astype("u8")
            entry = (ahead & np.uint64((1 << MOST_BITS) - 1)).astype("i8")
            found[i] = self.table[entry]
            at += self.table_bits[entry]
        return found.T.ravel()[:n_tokens]


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the compressed ids of each text, with ``end_id`` after it."""

    def task(batches) -> Iterator[dict]:
        ids, end = token_ids(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            found = [x + end for x in ids.whole(texts_of(batch))]
            yield {
                "doc_id": batch.column("doc_id"),
                "n_tokens": [len(x) // 4 for x in found],
                "ids": [pa.compress(x, "zstd", asbytes=True) for x in found],
            }

    columns = docs.select(F.col("doc_id").cast("bigint"), "text")
    return map_columns(columns, "doc_id bigint, n_tokens bigint, ids binary", task)


def _unpacked(batch: pa.RecordBatch) -> list[np.ndarray]:
    sizes = batch.column("n_tokens").to_pylist()
    return [np.frombuffer(pa.decompress(x.as_buffer(), 4 * n, "zstd"), "<u4") for x, n in zip(batch.column("ids"), sizes)]


def _count_ids(batches) -> Iterator[dict]:
    counts, held = np.zeros(0, "i8"), []

    def add() -> np.ndarray:
        more = np.bincount(np.concatenate(held), minlength=len(counts))
        more[: len(counts)] += counts
        held.clear()
        return more

    for batch in batches:
        for ids in _unpacked(batch):
            held.append(ids)
            if len(held) >= COUNTED_DOCS:
                counts = add()
    if held:
        counts = add()
    used = np.flatnonzero(counts)
    yield {"token": used, "n": counts[used]}


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Write the ids of every text, each followed by ``end_id``, to a new folder ``path``.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A null text counts as empty and is
    written as ``end_id`` alone.  Documents without an id come first; rows that share an id follow
    each other.  An empty table gives an empty folder of files that reads back as no rows.
    """
    spark = docs.sparkSession
    tokenized = new_run_folder(spark, "token-ids")
    tokenize(docs, tokenizer_file, end_id).write.parquet(tokenized)
    ids = spark.read.parquet(tokenized)
    counts = map_columns(ids, "token int, n bigint", _count_ids).groupBy("token").agg(F.sum("n").alias("n"))
    rows = counts.orderBy("token").collect()  # one row per vocabulary entry at most
    tokens, lengths = np.array([r.token for r in rows], "i8"), code_lengths(np.array([r.n for r in rows], "i8"))
    code_rows = [(int(t), int(n)) for t, n in zip(tokens, lengths)]
    spark.createDataFrame(code_rows, "token int, bits int").coalesce(1).write.parquet(f"{path}/code")

    def task(batches) -> Iterator[dict]:
        code, part, first = Code(tokens, lengths), TaskContext.get().partitionId(), 0
        names, runs, held = [], [], 0

        def block() -> dict:
            payload, checkpoints = code.encode(np.concatenate(runs))
            sizes = [len(x) for x in runs]
            return {
                "part": [part], "first_token": [first], "n_tokens": [held], "payload": [payload],
                "checkpoints": [checkpoints], "doc_ids": [names], "doc_tokens": [sizes],
            }

        for batch in batches:
            for name, found in zip(batch.column("doc_id").to_pylist(), _unpacked(batch)):
                names.append(name)
                runs.append(found)
                held += len(found)
                if held >= BLOCK_TOKENS:
                    yield block()
                    names, runs, first, held = [], [], first + held, 0
        if runs:
            yield block()

    ddl = (
        "part int, first_token bigint, n_tokens bigint, payload binary, checkpoints array<bigint>, "
        "doc_ids array<bigint>, doc_tokens array<bigint>"
    )
    in_order = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    map_columns(in_order, ddl, task).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token file folder back.

    Returns per document ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers).
    """
    rows = spark.read.parquet(f"{path}/code").collect()
    tokens, lengths = np.array([r.token for r in rows], "i8"), np.array([r.bits for r in rows], "i8")
    blocks = spark.read.parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))

    def task(batches) -> Iterator[dict]:
        code = Code(tokens, lengths)
        for batch in batches:
            for block in batch.to_pylist():
                ids = code.decode(block["payload"], block["checkpoints"], block["n_tokens"]).astype("<u4")
                ends = np.cumsum(block["doc_tokens"])
                starts = ends - block["doc_tokens"]
                yield {
                    "doc_id": block["doc_ids"],
                    "start": block["part_start"] + block["first_token"] + starts,
                    "n_tokens": block["doc_tokens"],
                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)],
                }

    with_start = blocks.join(F.broadcast(parts), "part")  # one row per written file
    return map_columns(with_start, "doc_id bigint, start bigint, n_tokens bigint, ids binary", task)
