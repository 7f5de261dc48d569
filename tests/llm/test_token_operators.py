"""Token files, prefix counts and packing against the tokenizer itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from made_documents import documents, no_documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from navstream.llm import packing, prefix_counts, token_files
from navstream.llm.jobs import tokenizer_file
from navstream.llm.tokens import PieceEncoder, PieceTable, token_ids

FILE = tokenizer_file()
TOKENIZER = Tokenizer.from_file(FILE)


def ids_of(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def test_every_prefix_has_its_exact_count():
    parts = [" ", "  ", "\n", "\t", "the", "'re", "'s", "'l", "é", "日本", "12", "...", "<|endoftext|>", "<|endof", "\x1c", " ", " word", "🙂", "-" * 70, "ed", "_", ".", "?!", ".\n", "\r\n", "²", "e\u0301"]
    draw = random.Random(7)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 9))) for _ in range(2000)]
    for text, ids, steps in zip(texts, token_ids(FILE).whole(texts), prefix_counts.prefix_steps(FILE).whole(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == ids_of(text), repr(text)
        counts = np.cumsum(np.frombuffer(steps, "i1")).tolist()
        assert counts == [len(ids_of(text[:i])) for i in range(1, len(text) + 1)], repr(text)


def test_latin_words_skip_the_search_for_splits(monkeypatch):
    letters = [chr(i) for i in range(0x41, 0x250) if chr(i).isalpha() and chr(i) not in "ªµº"]
    draw = random.Random(5)
    words = [f" {letter}" for letter in letters] + [" " + "".join(draw.choices(letters, k=draw.randint(2, 12))) for _ in range(3000)]
    encoder, searched = PieceEncoder(FILE), []
    monkeypatch.setattr(encoder, "ids", lambda text: searched.append(text) or np.array(ids_of(text), "<u4"))
    found = encoder([*words, " слово", "x1"])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [ids_of(word) for word in [*words, " слово", "x1"]]
    assert searched == [" слово", "x1"]


def test_repeated_words_are_looked_up_once(monkeypatch):
    table, asked = PieceTable(PieceEncoder(FILE)), []
    look_up = table._values
    monkeypatch.setattr(table, "_values", lambda texts: asked.extend(texts) or look_up(texts))
    texts = ["one two, " * 500 + "end", "", " two, two,", "a  b \n c\n d \x1c e"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in table.whole(texts)] == [ids_of(text) for text in texts]
    assert len(asked) < 12


def test_counts_answer_budget_questions(spark):
    docs = documents(spark)
    counts = prefix_counts.count_prefixes(docs, FILE, budget=5, keep_steps=True)
    asked = counts.withColumn("fits", prefix_counts.characters_within("prefix_steps", F.lit(5).cast("bigint")))
    asked = asked.withColumn("first", prefix_counts.tokens_before("prefix_steps", F.lit(9).cast("bigint"))).collect()
    texts = sorted(len(ids_of(row.text)) for row in docs.collect())
    assert sorted(row.n_tokens for row in asked) == texts
    by_id = {row.doc_id: row.text or "" for row in docs.collect()}
    for row in asked:
        text = by_id[row.doc_id]
        assert row.n_bytes == len(text.encode()) and row.first == len(ids_of(text[:9]))
        fits = max(i for i in range(min(len(text), 200) + 1) if len(ids_of(text[:i])) <= 5)
        assert row.fits == row.fitting_chars == fits
    assert prefix_counts.count_prefixes(no_documents(spark), FILE, 5).count() == 0


def test_token_files_round_trip(spark, scratch):
    docs = documents(spark)
    path = os.path.join(scratch, "tokens")
    token_files.write_token_files(docs, FILE, 2, path)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, 0, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    texts, start = {row.doc_id: row.text for row in docs.collect()}, 0
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == ids_of(texts[row.doc_id]) + [2]
        assert (row.start, row.n_tokens) == (start, len(row.ids) // 4)
        start += row.n_tokens
    empty = os.path.join(scratch, "none")
    token_files.write_token_files(no_documents(spark), FILE, 2, empty)
    assert token_files.read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 50, 3000])
def test_code_is_prefix_free_limited_and_reversible(n):
    counts = np.maximum(1, (1e15 * 0.6 ** np.arange(n)).astype("i8"))  # so uneven that plain Huffman codes would be longer
    lengths = token_files.code_lengths(counts)
    assert lengths.max() <= token_files.MOST_BITS and (0.5 ** lengths.astype(float)).sum() <= 1
    code = token_files.Code(np.arange(n) * 7, lengths)
    ids = (np.random.default_rng(n).integers(0, n, 1000) * 7).astype("u4")
    payload, checkpoints = code.encode(ids)
    assert (code.decode(payload, checkpoints, len(ids)) == ids).all()
    last = len(checkpoints) - 1  # a block can be read from a checkpoint on
    rest = code.decode(payload, checkpoints[last:], len(ids) - last * token_files.CHECKPOINT_EVERY)
    assert (rest == ids[last * token_files.CHECKPOINT_EVERY :]).all()


def test_packing_places_every_token_once(spark):
    docs = documents(spark)
    pieces = packing.pack_documents(docs, FILE, end_id=0, length=64).toPandas()
    assert pieces["length"].sum() == sum(len(ids_of(row.text)) + 1 for row in docs.collect())
    placed = pieces.sort_values(["sequence_id", "offset"])
    filled = placed.groupby("sequence_id")["length"].cumsum()
    assert (filled - placed["length"] == placed["offset"]).all() and filled.max() <= 64
    assert packing.pack_documents(no_documents(spark), FILE, 0).count() == 0


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    sizes = np.random.default_rng(1).integers(1, 11, 200)
    bins, offsets = packing.first_fit_decreasing(sizes, 10)
    room = [10] * len(sizes)
    for i in np.argsort(-sizes, kind="stable"):
        want = next(b for b, left in enumerate(room) if left >= sizes[i])
        assert (bins[i], offsets[i]) == (want, 10 - room[want])
        room[want] -= sizes[i]
