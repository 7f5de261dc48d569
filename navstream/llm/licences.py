"""Finding licence paragraphs in documents and naming their licence family.

A multinomial logistic regression over sparse word n-grams (single words and pairs) predicts the family of each
paragraph that holds a licence word or two neighbouring words typical of a notice.  It is trained on short notices of each family and on sentences that only mention
such words, each also with words left out.  A prediction counts if its probability is at least what notices with more
words left out get, and if a notice of that family is largely contained in the paragraph; otherwise the family is
``unknown``.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StopWordsRemover, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
#: A paragraph with any of these is about a licence, though perhaps of no known family.
CUES = r"(?i)licen[cs]e|copyright|\(c\)\s+\d|©|rights\s+reserved|public\s+domain|creative\s+commons|warrant(y|ies)|redistribut|\bSPDX\b"
#: Usual notices of each family.
NOTICES = {
    "agpl": [
        "GNU Affero General Public License",
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "Released under the AGPL, version 3 or later.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "all-rights-reserved": ["All rights reserved.", "Copyright (c) the authors. All rights reserved.", "No part of this work may be reproduced without permission. All rights reserved."],
    "apache": [
        "Apache License 2.0",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
        "This project is released under the Apache 2.0 license.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "Licensed under CC BY 3.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "Available under the Creative Commons Attribution license."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Shared under CC BY-NC-SA 4.0 for non-commercial use."],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "Shared under CC BY-ND 4.0 without changes."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "Text is available under the Creative Commons Attribution-ShareAlike License.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "gpl": [
        "GNU General Public License",
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Released under the GPL, version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Released under the LGPL, version 2.1 or later.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "mit": [
        "MIT License",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Released under the Mozilla Public License 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "public-domain": ["This work is in the public domain.", "Released into the public domain under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."],
    UNKNOWN: [
        "A driving licence was issued to the owner after the test.",
        "The warranty covers parts and labour for two years.",
        "She holds a licence to sell food in the market.",
        "The copyright office opened a new branch in the city.",
        "You need a license to fish in this lake.",
        "Licensed under terms that are available on request.",
        "This product is licensed to the customer named on the invoice.",
        "The court heard a dispute about copyright and the press.",
        "Goods may be redistributed among the shops of the region.",
        "The public domain of the old town was sold to a builder.",
    ],
}
#: Sentences that name a licence ({}) and yet put nothing under it.
MENTIONS = [
    "This is not released under the {} License.",
    "The authors did not license their work under the {} License.",
    "They did not publish the code under the {} License.",
    "Our firm does not release software under the {} License.",
    "It was never available under the {} License.",
    "We compared the {} License with others before the license was chosen.",
    "A student at {} asked for a license.",
    "The license was sold by {} to a firm.",
]
MENTIONED = ["Apache", "BSD", "MIT", "GPL", "LGPL", "AGPL", "ISC", "Mozilla Public", "Creative Commons", "GNU General Public"]
#: Share of a notice's words and word pairs that a paragraph of its family holds at least.
LEAST_SIMILARITY = 0.5
#: Share of altered notices that may fall below the probability that a prediction needs.
MISSED_SHARE = 0.02
#: Probability that any prediction needs: the family is likelier than all others together.
LEAST_PROBABILITY = 0.5
#: Longer lines are not wrapped: each is a paragraph.
WRAPPED_CHARACTERS = 120


def grams_of(text: Column) -> Column:
    """The distinct words and pairs of neighbouring words of ``text``, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0)))))


def _altered(notices: DataFrame, n_dropped: int) -> DataFrame:
    """Each notice once for every place in it, without the ``n_dropped`` words from there on."""
    words = F.split("text", " ")
    places = notices.select("family", words.alias("words"), F.explode(F.sequence(F.lit(0), F.size(words) - 1)).alias("at"))
    kept = F.filter("words", lambda word, i: (i < F.col("at")) | (i >= F.col("at") + n_dropped))
    return places.select("family", F.concat_ws(" ", kept).alias("text"))


class LicenceModel:
    """Families, the weights of each n-gram for them, and the probability that a prediction needs."""

    def __init__(self, spark: SparkSession):
        notices = spark.createDataFrame([(f, t) for f, texts in NOTICES.items() for t in texts], "family string, text string")
        mentions = spark.createDataFrame([(UNKNOWN, text.format(name)) for text in MENTIONS for name in MENTIONED], notices.schema)
        rows = notices.union(_altered(notices, 1)).union(mentions).withColumn("grams", grams_of(F.col("text"))).coalesce(1).cache()
        vectors = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=1.0).fit(rows)
        families = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(rows)
        learner = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=60)
        fitted = learner.fit(families.transform(vectors.transform(rows)))
        rows.unpersist()
        self.families = families.labels
        self.intercepts = [float(x) for x in fitted.interceptVector.toArray()]
        columns = fitted.coefficientMatrix.toArray().T
        self.weights = {gram: [float(x) for x in w] for gram, w in zip(vectors.vocabulary, columns) if w.any()}
        scored = _altered(notices, 2).where(F.length("text") > 0).select("family", self.prediction(F.col("text")).alias("p"))
        right = scored.where((F.col("family") == F.col("p.family")) & (F.col("family") != UNKNOWN))
        self.least_probability = max(LEAST_PROBABILITY, right.agg(F.percentile("p.probability", F.lit(MISSED_SHARE))).first()[0])

    def prediction(self, text: Column) -> Column:
        """The likeliest ``family`` of a text and its ``probability``."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "map<string, array<double>>")
        known = F.array_intersect(grams_of(text), F.lit(list(self.weights)))
        logits = F.aggregate(
            known, F.lit(self.intercepts), lambda total, gram: F.zip_with(total, F.element_at(weights, gram), lambda a, b: a + b)
        )
        largest = F.array_max(logits)
        total = F.aggregate(logits, F.lit(0.0), lambda total, x: total + F.exp(x - largest))
        family = F.element_at(F.lit(self.families), F.array_position(logits, largest).cast("int"))
        return F.struct(family.alias("family"), (1 / total).alias("probability"))


def _similarity(grams: Column, family: Column) -> Column:
    """The largest share of a notice of ``family`` that ``grams`` holds."""
    notices = F.from_json(F.lit(json.dumps(NOTICES)), "map<string, array<string>>")
    shares = F.transform(F.element_at(notices, family), lambda x: F.size(F.array_intersect(grams_of(x), grams)) / F.size(grams_of(x)))
    return F.array_max(shares)


def _typical_pairs() -> str:
    """A pattern for neighbouring words of the notices, other than everyday ones and numbers."""
    everyday, following = set(StopWordsRemover.loadDefaultStopWords("english")), defaultdict(set)
    for text in (text for family, texts in NOTICES.items() if family != UNKNOWN for text in texts):
        words = re.findall(r"[a-z0-9]+", text.lower())
        for first, second in zip(words, words[1:]):
            if not {first, second} & everyday and not (first + second).isdigit():
                following[first].add(second)
    return r"(?i)\b(?:" + "|".join(rf"{first}\W+(?:{'|'.join(sorted(following[first]))})" for first in sorted(following)) + r")\b"


def _paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` and ``text`` of the paragraphs of ``docs``, with wrapped lines joined by a space.

    A line goes on in the next one if neither is blank or long, and the next one's first word would have made it about
    as long as the next one is.
    """
    lines = docs.select("doc_id", F.explode(F.array(F.split("text", r"\R"))).alias("lines"))

    def with_break(line: Column, i: Column) -> Column:
        before = F.get("lines", i - 1)
        filled = F.length(before) + 1 + F.length(F.regexp_extract(line, r"^\s*\S+", 0))
        short = F.greatest(F.length(before), F.length(line)) <= WRAPPED_CHARACTERS
        wrapped = (i > 0) & short & (F.trim(before) != "") & (F.trim(line) != "") & (4 * filled > 3 * F.length(line))
        return F.concat(F.when(wrapped, " ").when(i > 0, "\n").otherwise(""), line)

    joined = F.array_join(F.transform("lines", with_break), "")
    return lines.select("doc_id", F.posexplode(F.split(joined, "\n")).alias("paragraph", "text"))


def find_licences(docs: DataFrame) -> DataFrame:
    """The licence paragraphs of all documents.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A paragraph is a line of the text, or several if it is wrapped.
    Returns for each one that has a licence word or is a notice of a known family ``doc_id``, ``paragraph`` (its number from 0,
    where blank lines count), ``text``, ``family``, ``probability`` and ``similarity`` to the nearest notice of the predicted
    family.  Null and empty texts have no paragraphs; repeated rows give repeated results.
    """
    model = LicenceModel(docs.sparkSession)
    cue = F.col("text").rlike(CUES)
    about = cue | F.col("text").rlike(_typical_pairs())
    lines = _paragraphs(docs.select(F.col("doc_id").cast("bigint"), "text").where(about)).where(about)
    found = lines.withColumn("p", model.prediction(F.col("text")))
    found = found.withColumn("similarity", _similarity(grams_of(F.col("text")), F.col("p.family")))
    sure = (F.col("p.probability") >= model.least_probability) & (F.col("similarity") >= LEAST_SIMILARITY)
    family = F.when(sure, F.col("p.family")).otherwise(UNKNOWN).alias("family")
    return found.where(cue | sure).select("doc_id", "paragraph", "text", family, "p.probability", "similarity")
