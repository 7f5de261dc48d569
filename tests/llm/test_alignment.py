"""Token alignment against a plain version that compares the tokens' places one by one."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

from made_documents import documents, no_documents
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from navstream.llm import alignment
from navstream.llm.jobs import tokenizer_file

FILES = tokenizer_file(), tokenizer_file("piece_bpe_32k.model")
BYTE_LEVEL = Tokenizer.from_file(FILES[0])
BYTE_LEVEL.encode_special_tokens = True
PIECES = SentencePieceProcessor(model_file=FILES[1])
PARTS = [" ", "   ", "\n", "\t", "the", "token", "é", "日本", "▁", "<0x41>", "<s>", "<|endoftext|>", "...", "'ll", "\x00", "\x1c", "🙂", "12", "　"]


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """The groups of a text, from decoded prefixes of both sides."""
    if not text or "▁" in text:
        return []
    spaced, sides = " " + text, []
    encoded = BYTE_LEVEL.encode(spaced, add_special_tokens=False)
    symbols = [len(BYTE_LEVEL.id_to_token(i)) for i in encoded.ids]  # one symbol stands for one byte
    pieces = PIECES.encode(text)
    lengths = [1 if PIECES.is_byte(i) else len(PIECES.id_to_piece(i).replace("▁", " ").encode()) for i in pieces]
    for ids, sizes in ((encoded.ids, symbols), (pieces, lengths)):
        assert sum(sizes) == len(spaced.encode())
        sides.append([(sum(sizes[: k + 1]), i) for k, i in enumerate(ids)])
    groups, last = [], 0
    for end in sorted({end for end, _ in sides[0]} & {end for end, _ in sides[1]}):
        groups.append(tuple([i for at, i in side if last < at <= end] for side in sides))
        last = end
    return groups


def rated(spark, docs, scratch, name="aligned"):
    path = os.path.join(scratch, name)
    alignment.align_texts(docs, *FILES).write.parquet(path)
    return alignment.rate_links(spark.read.parquet(path))


def test_alignment_and_counts(spark, scratch, monkeypatch):
    monkeypatch.setattr(alignment, "ALIGNED_AT_ONCE", 300)
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 1000)
    draw = random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(300)] + [None, "the the token"] * 2
    rows = [(i, text) for i, text in enumerate(texts)]
    got = {row.doc_id: row for row in rated(spark, spark.createDataFrame(rows, "doc_id int, text string"), scratch).collect()}
    groups = list(map(plain_groups, texts))
    links = [Counter((a, b) for side_a, side_b in found for a in side_a for b in side_b) for found in groups]
    counts = Counter(pair for found in links for pair in found)
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    assert len(got) == len(texts)
    for i, found in enumerate(groups):
        row, written = got[i], ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        n_a, n_b = sum(len(a) for a, _ in found), sum(len(b) for _, b in found)
        assert (row.n_a, row.n_b, row.n_groups, row.n_overlaps) == (n_a, n_b, len(found), n_a + n_b - len(found))
        assert row.groups_sha256 == (sha256(written.encode()).hexdigest() if written else "")
        assert row.n_links == links[i].total()
        assert row.n_best == sum(n for (a, b), n in links[i].items() if counts[a, b] == best[a])
        assert row.count_sum == sum(n * counts[pair] for pair, n in links[i].items())


def test_odd_documents(spark, scratch):
    docs = documents(spark)
    rows = rated(spark, docs, scratch).collect()
    assert sorted((row.doc_id is None, row.doc_id or 0) for row in rows) == sorted((x.doc_id is None, x.doc_id or 0) for x in docs.collect())
    empty = [row for row in rows if row.doc_id in (3, 4)]
    assert {(row.n_a, row.n_b, row.n_links, row.n_best, row.count_sum, row.groups_sha256) for row in empty} == {(0, 0, 0, 0, 0, "")}
    assert rated(spark, no_documents(spark), scratch, "none").count() == 0
