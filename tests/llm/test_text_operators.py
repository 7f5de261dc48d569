"""Near-duplicates, decontamination, languages, scores and licences on small made-up documents."""

from __future__ import annotations

import math
import os
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from made_documents import WORDS, documents, no_documents, text_of
from pyspark.sql import functions as F
from table_checks import data_dir
from xxhash import xxh64_intdigest

from navstream.llm import class_model, components, decontamination, language_id, licences, simhash
from navstream.sources.tables import read_table


def plain_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicate_groups(spark):
    docs = documents(spark)
    rows = simhash.near_duplicate_groups(docs, 4, 4).collect()
    assert len(rows) == docs.count()
    found = {row.doc_id: (row.fingerprint, row.component_id) for row in rows}
    for row in docs.collect():
        assert found[row.doc_id][0] == f"{plain_fingerprint(row.text):016x}"
    assert found[1][1] == 0 and found[10][1] == 2
    assert {found[i] for i in (3, 4, 5)} == {("0" * 16, 3)}
    assert simhash.near_duplicate_groups(no_documents(spark), 4, 4).count() == 0


@pytest.mark.parametrize("at_once", [1 << 22, 5000])
def test_all_close_fingerprints_are_linked(spark, monkeypatch, at_once):
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 63, 30)
    flips = [sum(1 << int(b) for b in draw.choice(63, size=draw.integers(0, 6), replace=False)) for _ in range(300)]
    prints = np.unique([int(base[i % 30]) ^ flip for i, flip in enumerate(flips)])
    groups = list(range(len(prints)))
    for _ in prints:
        groups = [min(groups[j] for j in np.flatnonzero(np.bitwise_count(prints ^ x) <= 4)) for x in prints]
    if at_once < 1 << 20:  # slices of the same work
        found = np.concatenate(list(simhash._collisions(prints.view("u8"), np.arange(len(prints)), np.full(len(prints), 2), 64)))
        monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", at_once)
        sliced = np.concatenate(list(simhash._collisions(prints.view("u8"), np.arange(len(prints)), np.full(len(prints), 2), 64)))
        links = [{tuple(x) for x in np.stack(simhash._spanning_links(part, len(prints)), axis=1).tolist()} for part in (found, sliced)]
        assert links[0] == links[1]
        return
    links = simhash.close_fingerprints(spark.createDataFrame([(int(x),) for x in prints], "fingerprint bigint"), 4)
    roots = {row.node: row.root for row in components.connected_components(links).collect()}
    assert [roots.get(int(x), int(x)) for x in prints] == [int(prints[g]) for g in groups]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (3, 2)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {(r.node, r.root) for r in found.collect()} == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 140)}


@pytest.mark.parametrize("per_pass", [500_000, 20])
def test_benchmark_words(spark, monkeypatch, per_pass):
    monkeypatch.setattr(decontamination, "WINDOWS_PER_PASS", per_pass)
    passage = " ".join(f"w{i}" for i in range(30))
    items = [(1, passage), (2, "Tiny item."), (3, None), (4, "  "), (1, passage), (None, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [f"x {passage.upper()} y", "a TINY, item", "w0 w1 w2 w3 w4 w5 w6 w7 w8", None, "", "x w3-w4-w5-w6-w7-w8-w9-w10-w11-w12 y w29"]
    docs = spark.createDataFrame(list(enumerate(texts)), "row bigint, text string")
    found = decontamination.mark_benchmark_words(docs, benchmark).orderBy("row.row").collect()
    assert [(r.n_words, r.n_hit, r.item_ids) for r in found] == [(32, 30, ["1"]), (3, 2, ["2"]), (9, 0, []), (0, 0, []), (0, 0, []), (13, 10, ["1"])]
    assert [tuple(x) for x in found[0].spans] == [(1, 30)]
    assert decontamination.mark_benchmark_words(no_documents(spark), benchmark).count() == 0
    assert decontamination.mark_benchmark_words(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_languages_of_held_out_documents(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    held_out = F.col("doc_id") % 4 == 0
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs.where(held_out), model)
    assert found.where("row.lang = lang_pred").count() >= 0.97 * found.count()
    assert found.where("rejected").count() <= 0.01 * found.count()
    odd = language_id.identify_languages(documents(spark), model).collect()
    assert len(odd) == 13 and all(0 <= row.score <= 1 for row in odd)
    assert {row.row.doc_id for row in odd if row.lang_pred == "und"} == {3, 4, 5, 7}
    untaught = language_id.fit_languages(no_documents(spark))
    assert {row.lang_pred for row in language_id.identify_languages(documents(spark), untaught).collect()} == {"und"}
    assert model.predict("Это предложение написано по-русски и никому не нужно")[2]


def test_unlearnt_language_in_the_same_script_is_rejected(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents").where("length(text) > 200")
    odd = F.lit("Una palabra rara")  # one odd text labelled as French must not loosen the limits of other languages
    learnt = docs.where("lang != 'de'").select("text", "lang").union(docs.limit(1).select(odd, F.lit("fr")))
    found = language_id.identify_languages(docs, language_id.fit_languages(learnt))
    n = {r["lang"]: (r["n"], r["rejected"]) for r in found.groupBy("row.lang").agg(F.count("*").alias("n"), F.count_if("rejected").alias("rejected")).collect()}
    assert n["de"][1] >= 0.9 * n["de"][0]
    assert all(rejected <= 0.02 * size for lang, (size, rejected) in n.items() if lang != "de")


def test_languages_of_few_texts_in_many_copies_are_learnt(spark, monkeypatch):
    monkeypatch.setattr(language_id, "FIT_TEXTS", 1)  # so that a share of all rows would leave out nearly every text
    rows = [(text_of(i), f"l{i}") for i in range(20) for _ in range(50)] + [("?!", f"l{i}") for i in range(20)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert set(model.languages) == {f"l{i}" for i in range(20)}


def test_scores_of_the_class_model(spark, monkeypatch):
    monkeypatch.setattr(class_model, "SHARED_WORDS", 20)  # so that rare words are joined
    docs = documents(spark)
    learnt = docs.where("doc_id % 2 = 0")
    found = class_model.score_texts(docs, class_model.fit_class_model(learnt)).collect()
    counts = Counter()
    for row in learnt.collect():
        counts.update([*(row.text or "").encode().lower().split(), None])
    size = sum(counts.values()) + len(counts) + 1
    assert len(found) == docs.count()
    for row in found:
        tokens = [*(row.row.text or "").encode().lower().split(), None]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(x in counts for x in tokens))
        assert row.base_score == pytest.approx(sum(math.log10((counts[x] + 1) / size) for x in tokens))
        assert row.score < 0
    assert class_model.score_texts(no_documents(spark), class_model.fit_class_model(no_documents(spark))).count() == 0


def test_words_with_the_same_ending_have_classes_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(class_model, "FREQUENT_TYPES", 7)
    monkeypatch.setattr(class_model, "SHARED_WORDS", 20)  # so that most classes are joined
    rows = [(f"the {i}able falls",) for i in range(40)] + [(f"they {i}able it",) for i in range(40, 80)]
    rows += [("the dog falls",), ("they eat it",)] * 20
    model = class_model.fit_class_model(spark.createDataFrame(rows, "text string"))
    texts = [("the 7able falls",), ("the 77able falls",), ("they 77able it",), ("they 7able it",)]
    noun, not_noun, verb, not_verb = (r.score for r in class_model.score_texts(spark.createDataFrame(texts, "text string"), model).collect())
    assert noun > not_noun + 0.5 and verb > not_verb + 0.5


def test_scoring_stores_no_texts(spark):
    draw = np.random.default_rng(3)
    docs = spark.createDataFrame([(i, " ".join(draw.choice(WORDS, 20_000))) for i in range(6)], "doc_id bigint, text string")
    model = class_model.fit_class_model(docs)
    assert {bytes(r.word): r.n for r in model.words.collect()} == Counter(w for r in docs.collect() for w in [*r.text.encode().split(), class_model.END])

    def stored() -> int:
        folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    before = stored()
    scores = class_model.score_texts(docs, model, keep=["doc_id"])
    assert stored() - before < 20_000  # the texts have half a million characters
    whole = {r.row.doc_id: r.score for r in class_model.score_texts(docs, model).collect()}
    assert {r.row.doc_id: r.score for r in scores.collect()} == whole and scores.select("row.*").columns == ["doc_id"]


def test_no_exchange_improves_the_classes():
    pairs = np.random.default_rng(2).poisson(np.outer(np.arange(1, 25), np.arange(24, 0, -1)) / 9.0).astype(float)

    def likelihood(classes: np.ndarray) -> float:
        member = np.eye(4)[classes]
        table = member.T @ pairs @ member
        parts = [x * np.log(np.maximum(x, 1e-300)) for x in (table, table.sum(axis=0), table.sum(axis=1))]
        return parts[0].sum() - parts[1].sum() - parts[2].sum()

    found = class_model.exchange_classes(pairs, 4)
    moves = [np.where(np.arange(24) == t, c, found) for t in range(24) for c in range(4)]
    assert max(map(likelihood, moves)) <= likelihood(found) + 1e-6


def test_licence_paragraphs(spark):
    lines = {
        "Released under the MIT License.": "mit",
        "Licensed under the Apache License, Version 2.0.": "apache",
        "Copyright 2021 Jane Doe. All rights reserved.": "all-rights-reserved",
        "Our drivers are licensed in two countries.": "unknown",
    }
    rows = [(i, f"{text_of(i)}\n{line}\n{text_of(i + 1)}") for i, line in enumerate(lines)] + [(8, None), (9, "")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {(r.doc_id, r.paragraph, r.text): r.family for r in found.collect()} == {(i, 1, line): family for i, (line, family) in enumerate(lines.items())}
    assert "Python" not in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("width", [1000, 80, 40])
def test_every_notice_is_found_whole_and_wrapped(spark, width):
    notices = [(family, text) for family, texts in licences.NOTICES.items() for text in texts]
    rows = [(i, f"{text_of(i)}\n\n" + "\n".join(textwrap.wrap(text, width)) + f"\n\n{text_of(i + 1)}") for i, (_, text) in enumerate(notices)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(i, 2, family) for i, (family, _) in enumerate(notices)]


def test_licences_in_new_sentences(spark):
    """Made-up sentences that the classifier is not trained on: notices, and mentions that put nothing under a licence."""
    texts = {
        "He studied at MIT before the license was granted to the firm.": "unknown",
        "We did not release this under the MIT License.": "unknown",
        "This code isn't available under the Apache License.": "unknown",
        "SPDX-License-Identifier: LGPL-2.1-only": "lgpl",
        "SPDX-License-Identifier: GPL-2.0-only": "gpl",
        "This service is free software under the terms of the GNU Affero General Public License, version 3.": "agpl",
        "The drawings are licensed under CC BY-ND 4.0.": "cc-by-nd",
        "The software is distributed under the MIT License.": "mit",
        "This module is released under the ISC License.": "isc",
        "This library is licensed under the GNU Lesser General Public License v3.": "lgpl",
        "Distributed under the terms of the GNU General Public License v3.": "gpl",
    }
    rows = [(i, text) for i, text in enumerate(texts)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.text: r.family for r in found.collect()} == texts
