"""Exact token counts at every prefix of a text.

``count_prefixes`` finds how many tokens each prefix of a text encodes to, by
dynamic programming: the encoding of a prefix is the encoding of a shorter prefix
and one more token, and only one vocabulary token both ends the prefix and stays
unmerged beside the token before it.  The counts are kept as one signed byte per
character, the step from the prefix before.  ``tokens_before`` and
``characters_within`` answer truncation and budget questions from these steps
without encoding anything again.

Defined results: a null text counts as empty, with no tokens; repeated rows are
counted one by one; other columns of the input are ignored.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from navstream.llm.arrow import map_columns, texts_of
from navstream.llm.tokens import PieceTable

#: White space as the tokenizer's split pattern sees it.
SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}")
#: Endings that the split pattern takes whole, but not their first letter alone.
ENDINGS = ("'re", "'ve", "'ll")
#: Letters before this one are letters to every version of the split pattern.
LAST_LATIN = "\u0250"
#: The characters that stand for bytes in the vocabulary: printable Latin-1 for itself, other bytes from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate(x for x in range(256) if x not in PRINTABLE)}
#: Pieces whose counts each task remembers.
KEPT_PIECES = 200_000
#: Token pairs that each task remembers, and the longest token in them, in bytes.
KEPT_NEIGHBOURS = 1_000_000
KEPT_TOKEN = 16


class PrefixCounter:
    """Token counts at every prefix, for a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        self.vocabulary = spec["model"]["vocab"]
        self.longest = max(map(len, self.vocabulary))
        self.special = [x["content"] for x in spec["added_tokens"]]
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.piece = lru_cache(KEPT_PIECES)(self.piece)

    def stays(self, before: str, token: str) -> bool:
        """Whether ``token`` is left unmerged right after the token ``before`` (or at the start)."""
        left = token in self.vocabulary
        if left:
            found = [x.value for x in self.tokenizer.model.tokenize(before + token)]
            left = found == [x for x in (before, token) if x]
        if len(token) <= KEPT_TOKEN:
            if len(self.neighbours) >= KEPT_NEIGHBOURS:
                self.neighbours.clear()
            self.neighbours[before, token] = left
        return left

    def piece(self, symbols: str) -> list[int]:
        """Counts at every prefix of one piece, given in the tokenizer's byte symbols."""
        counts, last, known = [0], [""], self.neighbours
        for end in range(1, len(symbols) + 1):
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                pair = last[start], symbols[start:end]
                stays = known.get(pair)
                if stays or stays is None and self.stays(*pair):
                    counts.append(counts[start] + 1)
                    last.append(pair[1])
                    break
        return counts

    def plain(self, text: str) -> list[int]:
        """Counts at every prefix of a text without special tokens, the empty prefix first."""
        if text[text[:1] == " " :].isalpha() and max(text) < LAST_LATIN:  # one word is one piece
            return [0, *self.at_characters(text, self.piece(text.encode().decode("latin-1").translate(BYTE_SYMBOLS)), 0)]
        counts = [0] * (len(text) + 1)
        total = 0
        totals = {0: 0}
        for symbols, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            steps = self.piece(symbols)
            counts[start + 1 : end + 1] = self.at_characters(text[start:end], steps, total)
            if text[start:end] in ENDINGS:
                counts[start + 2] = total + 2
            total += steps[-1]
            totals[end] = total
        for run in SPACES.finditer(text):  # a prefix that ends in white space takes the whole run as one piece
            symbols = "".join(x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(run[0]))
            steps = self.piece(symbols)
            counts[run.start() + 1 : run.end() + 1] = self.at_characters(run[0], steps, totals[run.start()])
        return counts

    @staticmethod
    def at_characters(text: str, counts: list[int], base: int) -> list[int]:
        """``counts`` by byte, read at the end of each character of ``text``."""
        if len(counts) == len(text) + 1:
            return [base + x for x in counts[1:]]
        return [base + counts[at] for at in accumulate(len(x.encode()) for x in text)]

    def counts(self, text: str) -> list[int]:
        """Counts at every prefix of ``text``, the empty prefix first; special tokens count as one."""
        parts = self.special_split.split(text) if self.special_split else [text]
        if len(parts) == 1:
            return self.plain(text)
        found = [0]
        for i in range(0, len(parts), 2):
            special = parts[i + 1] if i + 1 < len(parts) else ""
            base = found[-1]
            counts = self.plain(parts[i] + special[:-1])  # until it is complete, a special token is ordinary text
            found += [base + x for x in counts[1:]]
            if special:
                found.append(base + self.plain(parts[i])[-1] + 1)
        return found

    def steps(self, text: str) -> bytes:
        """The change in the count at each character, one signed byte each."""
        counts = self.counts(text)
        return array("b", map(sub, counts[1:], counts)).tobytes()


@lru_cache(1)  # tasks of one worker process share it
def prefix_steps(tokenizer_file: str) -> PieceTable:
    """A table whose ``whole(texts)`` gives the steps of each text."""
    counter = PrefixCounter(tokenizer_file)
    return PieceTable(lambda pieces: map(counter.steps, pieces))


def count_prefixes(docs: DataFrame, tokenizer_file: str, budget: int, keep_steps: bool = False) -> DataFrame:
    """Count the tokens of each text and the characters of it that fit a token budget.

    Takes ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and
    ``fitting_chars`` (the longest prefix of at most ``budget`` tokens); with ``keep_steps`` also
    ``prefix_steps``, from which the functions below answer further questions.
    """
    ddl = "doc_id bigint, n_bytes bigint, n_tokens bigint, fitting_chars bigint" + ", prefix_steps binary" * keep_steps

    def task(batches) -> Iterator[dict]:
        table = prefix_steps(tokenizer_file)
        for batch in batches:
            kept = list(table.whole(texts_of(batch)))
            counts = [np.cumsum(np.frombuffer(steps, "i1"), dtype="i4") for steps in kept]
            yield {
                "doc_id": batch.column("doc_id"),
                "n_bytes": batch.column("n_bytes"),
                "n_tokens": [int(x[-1]) if len(x) else 0 for x in counts],
                "fitting_chars": [_fitting(x, budget) for x in counts],
            } | ({"prefix_steps": kept} if keep_steps else {})

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return map_columns(docs.select(F.col("doc_id").cast("bigint"), "text", size.alias("n_bytes")), ddl, task)


def _fitting(counts: np.ndarray, budget: int) -> int:
    if not len(counts) or counts[-1] <= budget:
        return len(counts)
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


@F.pandas_udf(LongType())
def tokens_before(prefix_steps: pd.Series, n_chars: pd.Series) -> pd.Series:
    """Tokens of the first ``n_chars`` characters."""
    return pd.Series([int(np.frombuffer(s, "i1")[: max(n, 0)].sum(dtype="i8")) for s, n in zip(prefix_steps, n_chars)])


@F.pandas_udf(LongType())
def characters_within(prefix_steps: pd.Series, budget: pd.Series) -> pd.Series:
    """Characters of the longest prefix that encodes to at most ``budget`` tokens."""
    return pd.Series([_fitting(np.cumsum(np.frombuffer(s, "i1"), dtype="i4"), b) for s, b in zip(prefix_steps, budget)])
