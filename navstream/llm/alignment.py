"""Which tokens of two tokenizers stand for the same text.

Both tokenizers encode every text, and their tokens are laid over its bytes.  For each token of one side an as-of join,
keyed by document, finds the token of the other side that covers its first byte.  Both directions together give all
overlaps; where both tokens start at the same byte, a new group begins, so a group is the shortest stretch of text that
both sides cut out alike.  Tokens of one group are linked, each with each.

How often two ids are linked is counted in documents over the whole corpus.  Counts are looked up once for each block of
texts and not for each text: a block holds a common pair thousands of times.

Defined results: a text that is null or empty has no tokens, and neither has one that either tokenizer can't give back
byte for byte.  Repeated rows are aligned and counted one by one, a null ``doc_id`` is kept, other columns are ignored,
and an empty table gives no rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from navstream.llm.arrow import map_columns, texts_of

#: Characters of text aligned at a time, and in a block that shares its looked-up counts.
ALIGNED_AT_ONCE = 1 << 20
BLOCK_CHARS = 1 << 23
#: Bits of a key that hold a byte's place.
KEY_BITS = 40
#: Where the byte-level tokenizer splits a text before it merges anything.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: A byte that has no piece of its own, as the vocabulary writes it.
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
#: The characters that stand for bytes in a byte-level vocabulary: printable Latin-1 for itself, other bytes from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
SYMBOL_BYTES = {chr(x): x for x in PRINTABLE} | {
    chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in PRINTABLE)
}
ALIGNED = (
    "doc_id bigint, block bigint, n_a bigint, n_b bigint, n_groups bigint, n_overlaps bigint, n_links bigint, "
    "groups_sha256 string, a array<int>, b array<int>, times array<int>"
)
TOTALS = "n_a bigint, n_b bigint, n_groups bigint, n_overlaps bigint, n_links bigint, groups_sha256 string"


class Vocabulary:
    """The bytes of every token of one side."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = np.frombuffer(b"".join(tokens), "u1")
        self.lengths = np.array(list(map(len, tokens)))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def __len__(self) -> int:
        return len(self.lengths)

    def changed(self, ids: list[np.ndarray], texts: list[bytes]) -> np.ndarray:
        """Whether the bytes of the ids differ from the text, for each text."""
        size, length = np.array(list(map(len, texts))), np.array([self.lengths[x].sum() for x in ids])
        changed = size != length
        same = np.flatnonzero(~changed)
        joined = np.concatenate([np.empty(0, "i8"), *(ids[i] for i in same)])
        lengths = self.lengths[joined]
        places = np.arange(lengths.sum()) + np.repeat(self.starts[joined] - np.cumsum(lengths) + lengths, lengths)
        wrong = np.flatnonzero(self.bytes[places] != np.frombuffer(b"".join(texts[i] for i in same), "u1"))
        changed[same[np.searchsorted(np.cumsum(size[same]), wrong, side="right")]] = True
        return changed


def byte_level_encoding(file: str) -> Encoding:
    """The tokenizer of a byte-level vocabulary file, whose ids are in the order of its merges."""
    with open(file, encoding="utf-8") as opened:
        spec = json.load(opened)
    special = {token["content"] for token in spec["added_tokens"]}
    ranks = {bytes(map(SYMBOL_BYTES.get, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return Encoding(file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def piece_bytes(piece: str) -> bytes:
    found = BYTE_PIECE.fullmatch(piece)
    return bytes([int(found[1], 16)]) if found else piece.replace("\u2581", " ").encode()


class Aligner:
    """Aligns texts and writes their groups."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.b = byte_level_encoding(byte_file), SentencePieceProcessor(model_file=piece_file)
        tokens = {self.a.encode_single_token(x): x for x in self.a.token_byte_values()}
        in_order = [tokens.get(i, b"") for i in range(self.a.n_vocab)]
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.vocabularies = Vocabulary(in_order), Vocabulary(list(map(piece_bytes, pieces)))
        self.ids_a, self.ids_b = map(len, self.vocabularies)
        # every id as text, with each sign that can follow it
        self.written = [f"{i}{sign}" for n, signs in ((self.ids_a, ",|"), (self.ids_b, ",;")) for sign in signs for i in range(n)]

    def tokenize(self, texts: list[str]) -> list[list[np.ndarray]]:
        """For each side the ids of each text with a space before it, and none for texts that either side changes."""
        spaced = [" " + text for text in texts]
        found = [
            [np.array(self.a.encode_ordinary(text), "i8") for text in spaced],
            [np.array(self.b.encode(text), "i8") for text in texts],  # it adds the space itself
        ]
        whole, changed = list(map(str.encode, spaced)), np.array([not text for text in texts])
        for ids, vocabulary in zip(found, self.vocabularies):
            changed |= vocabulary.changed(ids, whole)
        for i in np.flatnonzero(changed).tolist():
            for ids in found:
                ids[i] = ids[i][:0]
        return found

    def align(self, texts: list[str]) -> dict[str, object]:
        """The columns of ``ALIGNED`` that follow from the texts."""
        docs, sides = len(texts), []
        for ids, vocabulary in zip(self.tokenize(texts), self.vocabularies):
            sizes, ids = np.array(list(map(len, ids))), np.concatenate(ids)
            doc, ends = np.repeat(np.arange(docs), sizes), np.cumsum(vocabulary.lengths[ids])
            starts = ends - vocabulary.lengths[ids]
            # the key is the document, then the byte; every document has a token of both sides at its first byte
            sides.append((sizes, ids, doc, pd.DataFrame({"key": (doc << KEY_BITS) + starts, "start": starts})))
        (n_a, a, doc_a, tokens_a), (n_b, b, doc_b, tokens_b) = sides
        # the token of the other side that covers each token's first byte starts there too, or before it
        covering_a = pd.merge_asof(tokens_a, tokens_b, on="key", suffixes=("", "_other"))
        covering_b = pd.merge_asof(tokens_b, tokens_a, on="key", suffixes=("", "_other"))
        begins_a, begins_b = ((found["start"] == found["start_other"]).to_numpy() for found in (covering_a, covering_b))
        overlaps = np.concatenate([doc_a, doc_b[~begins_b]])  # those with equal starts are found from both sides
        group_a, group_b = np.cumsum(begins_a) - 1, np.cumsum(begins_b) - 1
        doc_of_group = doc_a[begins_a]
        size_a, size_b = np.bincount(group_a, minlength=len(doc_of_group)), np.bincount(group_b, minlength=len(doc_of_group))
        pairs = self._linked_ids(a, b, group_a, group_b, doc_of_group, docs)
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.bincount(doc_of_group, minlength=docs),
            "n_overlaps": np.bincount(overlaps, minlength=docs),
            "n_links": _sums(size_a * size_b, np.searchsorted(doc_of_group, np.arange(docs + 1))),
            "groups_sha256": self._digests(a, b, group_a, group_b, n_a + n_b),
        } | pairs

    def _linked_ids(self, a, b, group_a, group_b, doc_of_group, docs: int) -> dict[str, pa.Array]:
        """The different pairs of linked ids of each document, with the number of their links."""
        group_a, a, times_a = _distinct(group_a, a, self.ids_a)
        group_b, b, times_b = _distinct(group_b, b, self.ids_b)
        first_b = np.searchsorted(group_b, np.arange(len(doc_of_group) + 1))
        partners = np.diff(first_b)[group_a]
        left = np.repeat(np.arange(len(a)), partners)
        right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + np.repeat(first_b[group_a], partners)
        code = (doc_of_group[group_a[left]] * self.ids_a + a[left]) * self.ids_b + b[right]
        order = np.argsort(code)
        code = code[order]
        first = np.flatnonzero(np.diff(code, prepend=-1))
        times = np.add.reduceat((times_a[left] * times_b[right])[order], first) if len(first) else np.empty(0, "i8")
        doc, pair = np.divmod(code[first], self.ids_a * self.ids_b)
        ends = pa.array(np.searchsorted(doc, np.arange(docs + 1)), "int32")
        columns = {"a": pair // self.ids_b, "b": pair % self.ids_b, "times": times}
        return {name: pa.ListArray.from_arrays(ends, pa.array(values, "int32")) for name, values in columns.items()}

    def _digests(self, a, b, group_a, group_b, sizes) -> list[str]:
        """The hash of each document's groups as text: ids of one side, a bar, and those of the other."""
        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        signs = np.empty(len(a) + len(b), "i8")
        signs[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + self.ids_a * last_a
        signs[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = b + 2 * self.ids_a + self.ids_b * last_b
        found, at = [], 0
        for size in sizes.tolist():
            text = "".join(map(self.written.__getitem__, signs[at : at + size].tolist()))
            found.append(sha256(text[:-1].encode()).hexdigest() if text else "")
            at += size
        return found


def _distinct(group: np.ndarray, ids: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each id once for each group, in order of group, and how often it is there."""
    code = np.sort(group * n_ids + ids)
    first = np.flatnonzero(np.diff(code, prepend=-1))
    return code[first] // n_ids, code[first] % n_ids, np.diff(first, append=len(code))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the stretches of ``values`` between neighbouring ``bounds``."""
    total = np.concatenate([[0], np.cumsum(values)])
    return np.diff(total[bounds])


@lru_cache(1)  # tasks of one worker process share it
def aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def align_texts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align every text; takes ``doc_id`` and ``text``.

    Returns for each the number of its tokens, groups, overlaps and links, ``groups_sha256``, and the different pairs of
    linked ids as the arrays ``a`` and ``b``, with the number of their links in ``times``.  Texts of one ``block`` lie together.
    """

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        both, seen, first_block = aligner(byte_file, piece_file), 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            texts, at = texts_of(batch), 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and (end == at or size + len(texts[end]) <= ALIGNED_AT_ONCE):
                    size, end = size + len(texts[end]), end + 1
                block = np.full(end - at, first_block + seen // BLOCK_CHARS)
                yield {"doc_id": batch.column("doc_id").slice(at, end - at), "block": block} | both.align(texts[at:end])
                at, seen = end, seen + size

    return map_columns(docs.select(F.col("doc_id").cast("bigint"), "text"), ALIGNED, task)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add what the corpus says of each text's links to a stored result of :func:`align_texts`.

    The count of a pair of ids is the number of texts that link them.  ``n_best`` is how many links of a text have the
    highest count of their ``a``, and ``count_sum`` the sum of the counts over its links.
    """
    pairs = aligned.select("block", F.inline(F.arrays_zip("a", "b")))
    in_blocks = pairs.groupBy("block", "a", "b").agg(F.count("*").alias("texts"))
    counts = in_blocks.groupBy("a", "b").agg(F.sum("texts").alias("count"))
    # at most one row for each id of the other vocabulary
    best = F.col("count") == F.max("count").over(Window.partitionBy("a"))
    known = in_blocks.join(counts.withColumn("best", best), ["a", "b"])
    known = known.select(F.col("block").alias("in_block"), "a", "b", "count", "best")

    def look_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        def code(table: dict[str, np.ndarray]) -> np.ndarray:
            return table["a"].astype("i8") << 32 | table["b"]

        flat = {name: texts.column(name).combine_chunks().flatten().to_numpy() for name in ("a", "b", "times")}
        counted = {name: known.column(name).to_numpy() for name in ("a", "b", "count", "best")}
        keys = code(counted)
        order = np.argsort(keys)
        place = order[np.searchsorted(keys, code(flat), sorter=order)] if len(keys) else np.empty(0, "i8")
        sizes = texts.column("a").combine_chunks().value_lengths().to_numpy()
        bounds, times = np.concatenate([[0], np.cumsum(sizes)]), flat["times"].astype("i8")
        found = texts.drop_columns(["block", "a", "b", "times"])
        found = found.append_column("n_best", pa.array(_sums(times * counted["best"][place], bounds)))
        return found.append_column("count_sum", pa.array(_sums(times * counted["count"][place], bounds)))

    blocks = aligned.groupBy("block").cogroup(known.groupBy("in_block"))
    return blocks.applyInArrow(look_up, f"doc_id bigint, {TOTALS}, n_best bigint, count_sum bigint")
