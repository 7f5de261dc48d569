"""Finding benchmark passages in training documents.

Benchmark items and documents are reduced to words of letters and digits, ASCII lower case.  The windows of
all items, ten consecutive words each, go to every task as a hash table from window to items; a task slides
over the words of its documents.  A window can only match where all its words occur in the benchmark, so only
such places are looked up, and a lookup compares the words themselves, which verifies the hit.

A table of more than ``WINDOWS_PER_PASS`` windows is split by hash and the documents are scanned once for each
part, so no task holds more than that, however large the benchmark is.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navstream.llm.arrow import map_columns, texts_of

WINDOWS_PER_PASS = 500_000
#: Bytes of UTF-8 text: ASCII upper case becomes lower case, other ASCII than letters and digits a space.
WORD_BYTES = bytes(x if x > 127 or chr(x).isalnum() else 32 for x in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Each distinct ``window`` of words with the ``item_id`` it occurs in; a shorter item is one window."""

    def task(batches) -> Iterator[dict]:
        for batch in batches:
            rows = set()
            for item, text in zip(batch.column("item_id").to_pylist(), texts_of(batch)):
                words = words_of(text)
                rows |= {(item, b" ".join(words[i : i + length])) for i in range(max(1, len(words) - length + 1)) if words}
            yield {"item_id": [x for x, _ in rows], "window": [x.decode() for _, x in rows]}

    return map_columns(benchmark.select(F.col("item_id").cast("string"), "text"), "item_id string, window string", task).distinct()


class WindowIndex:
    """The windows of a set of items, ready to be looked up in documents."""

    def __init__(self, rows: list[tuple[str | None, str]]):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[bytes, list[str]] = defaultdict(list)
        self.lengths: set[int] = set()
        for item, window in rows:
            words = window.encode().split(b" ")
            numbers = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words]
            self.lengths.add(len(words))
            self.items[np.array(numbers, "u4").tobytes()] += [item] if item is not None else []

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurring window, and the items of these windows."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), "u4", len(words))
        hit, items = np.zeros(len(words), bool), set()
        unknown = np.concatenate([[0], np.cumsum(numbers == 0)])
        for length in self.lengths:
            for at in np.flatnonzero(unknown[length:] == unknown[:-length]).tolist() if len(words) >= length else ():
                found = self.items.get(numbers[at : at + length].tobytes())
                if found is not None:
                    hit[at : at + length] = True
                    items.update(found)
        return hit, items


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Find the words of each document that lie in a benchmark window.

    Takes documents with ``text`` and a benchmark with ``item_id`` and ``text``.  Returns a struct ``row`` with all
    columns of the document, ``n_words``, ``n_hit``, ``spans`` (first and last hit word of each stretch, from 0) and
    ``item_ids``, the items found as sorted strings.  A null or empty text has no words.  Items without an id mark
    words but are not named; items that repeat an id count as one.
    """
    windows = benchmark_windows(benchmark, length).checkpoint()
    passes = max(1, math.ceil(windows.count() / WINDOWS_PER_PASS))
    ranges = "array<struct<first: bigint, last: bigint>>"
    found = docs.select(F.struct("*").alias("row"), F.lit(None).cast(ranges).alias("spans"), F.lit(None).cast("array<string>").alias("item_ids"))
    ddl = f"row {found.schema['row'].dataType.simpleString()}, n_words bigint, n_hit bigint, spans {ranges}, item_ids array<string>"
    sc = docs.sparkSession.sparkContext
    for part in range(passes):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == part).collect()  # WINDOWS_PER_PASS or so
        index = sc.broadcast(WindowIndex([tuple(x) for x in rows]))

        def task(batches, index=index) -> Iterator[dict]:
            for batch in batches:
                docs = batch.column("row")
                texts = docs.field("text").to_pylist()
                earlier = zip(batch.column("spans").to_pylist(), batch.column("item_ids").to_pylist())
                out = {"row": docs, "n_words": [], "n_hit": [], "spans": [], "item_ids": []}
                for text, (spans, known) in zip(texts, earlier):
                    words = words_of(text or "")
                    hit, items = index.value.find(words)
                    for span in spans or ():
                        hit[span["first"] : span["last"] + 1] = True
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype("i1")))
                    out["n_words"].append(len(words))
                    out["n_hit"].append(int(hit.sum()))
                    out["spans"].append([{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2).tolist()])
                    out["item_ids"].append(sorted(items.union(known or ())))
                yield out

        found = map_columns(found.select("row", "spans", "item_ids"), ddl, task)
        if part + 1 < passes:  # else all passes would run, and hold their windows, at the same time
            found = found.checkpoint()
    return found
