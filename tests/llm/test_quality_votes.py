"""Counts of the quality rules against a plain version, and the learnt verdicts on made-up good and poor texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from made_documents import WORDS, documents, no_documents, text_of

from navstream.llm import quality_votes


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def test_counts(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choices(["a", "b", " ", " ", "#", "\n", " ", "é|"], k=draw.randint(0, 80))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in quality_votes.judge_texts(docs).collect():
        counts = plain_counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.kept and row.base_failed)


def test_odd_documents(spark):
    docs = documents(spark)
    rows = quality_votes.judge_texts(docs).collect()
    assert len(rows) == docs.count() and all(row.base_failed and not row.kept for row in rows if row.doc_id in (3, 4, 5, 6))
    assert quality_votes.judge_texts(no_documents(spark)).count() == 0


@pytest.mark.parametrize("poor_share", [0.0, 0.1, 0.4])
def test_poor_texts_go_and_good_ones_stay(spark, poor_share):
    """Made-up junk of four kinds, beside prose; some of the last kind is poor by one rule only."""
    draw, rows = random.Random(4), []
    spoil = [
        lambda words: " | ".join(words),
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(word + draw.choice(["%%%", "&&&", "###"]) for word in words),
        lambda words: " ".join(word for word in words for _ in range(4)),
    ]
    for i in range(1000):
        words = draw.choices(WORDS, k=draw.randint(30, 90))
        poor = i < 1000 * poor_share
        rows.append((i, spoil[i % 4](words) if poor else " ".join(words).capitalize() + "."))
    found = quality_votes.judge_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert np.mean([row.kept == (row.doc_id >= 1000 * poor_share) for row in found]) > 0.98


def test_every_rule_can_vote_poor():
    good = quality_votes.measure(text_of(1, 200))[1]
    assert len(good) == len(quality_votes.RULES) and all(limit < 1 for _, limit in quality_votes.RULES.values())
