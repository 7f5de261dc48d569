"""Language identification by nearest centroid.

A text becomes a vector of its letter trigrams (three bytes of lower-case UTF-8), hashed to a fixed number of
features, weighted by TF-IDF and scaled to length one.  Each language has several centroids, found by
clustering labelled texts, so a language may have unlike kinds of text.  A text gets the language of the
centroid with the largest cosine.  It is rejected if it is further from that centroid than nearly all labelled
texts of that language and about its length are, measured on texts that the centroids were not fitted to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navstream.llm.arrow import map_columns, texts_of

UNKNOWN = "und"
FEATURES = 1 << 14
CENTROIDS = 4
#: Labelled texts per language, about, that centroids are fitted to; document frequencies use all.
FIT_TEXTS = 1000
#: A text is rejected below this share of the cosine that all but ``MISSED_SHARE`` of held-out texts of its language reach.
REJECTION_MARGIN = 0.8
MISSED_SHARE = 0.01
#: With so many held-out texts the margin is halved, with fewer it is lower still.
FEW_TEXTS = 10
LENGTH_CLASSES = 16
#: ASCII other than letters becomes a space.
LETTER_BYTES = bytes(x if x > 127 or chr(x).isalpha() else 32 for x in range(256))


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of ``text`` and how often each occurs."""
    letters = b" ".join(text.lower().encode().translate(LETTER_BYTES).split())
    b = np.frombuffer(b" " + letters + b" ", "u1").astype("u4")
    keys = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(18)
    counts = np.bincount(keys, minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray  # one row per centroid, of length one
    idf: np.ndarray
    least: np.ndarray  # by centroid and length class: the cosine below which a text is rejected

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found, counts = trigrams(text)
        weights = (1 + np.log(counts)) * self.idf[found]
        return found, weights / max(np.linalg.norm(weights), 1e-12)

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, cosine to its centroid and whether the text is rejected."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, True
        found, weights = self.vector(text)
        cosines = self.centroids[:, found] @ weights
        best = int(np.argmax(cosines))
        cosine = min(1.0, max(0.0, float(cosines[best])))
        return self.languages[best], cosine, bool(cosine < self.least[best, length_class(len(found))])


def length_class(n_features: int) -> int:
    return min(LENGTH_CLASSES - 1, int(n_features).bit_length())


def _clusters(vectors: np.ndarray) -> np.ndarray:
    """Spherical k-means: unit centroids of unit vectors, started from far-apart ones."""
    centroids = vectors[:1]
    for _ in range(min(CENTROIDS, len(vectors)) - 1):
        centroids = np.concatenate([centroids, vectors[[np.argmin((vectors @ centroids.T).max(axis=1))]]])
    for _ in range(10):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centroids)
    return centroids


def _least_cosines(texts: list[str], vectors: np.ndarray, model: LanguageModel) -> np.ndarray:
    """By length class, the cosine below which a text is not in the language of ``texts``; NaN if they are too few to tell.

    Every fourth text is held out, and cut to several lengths.
    """
    held = np.arange(len(texts)) % 4 == 1
    if not held.any():
        return np.full(LENGTH_CLASSES, np.nan)
    centroids, cosines = _clusters(vectors[~held]), [[] for _ in range(LENGTH_CLASSES)]
    for i in np.flatnonzero(held).tolist():
        cuts = {texts[i][: 1 << bits] for bits in range(2, 13)} | {texts[i]}
        for features, weights in map(model.vector, filter(has_letter, cuts)):
            cosines[length_class(len(features))].append((centroids[:, features] @ weights).max())
    least, margin = np.zeros(LENGTH_CLASSES), REJECTION_MARGIN * held.sum() / (held.sum() + FEW_TEXTS)
    for size, found in enumerate(cosines):
        least[size] = margin * np.quantile(found, MISSED_SHARE) if found else least[size - 1] if size else 0.0
    return np.minimum.accumulate(least[::-1])[::-1]  # no stricter for shorter texts


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null, or the text has no letter, teach nothing.

    Document frequencies come from all rows, centroids from about ``FIT_TEXTS`` different texts of each language, and one at least.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")

    def count_texts(batches) -> Iterator[dict]:
        counts = np.zeros(FEATURES + 1, "i8")
        for batch in batches:
            for text in filter(has_letter, texts_of(batch)):
                counts[trigrams(text)[0]] += 1
                counts[FEATURES] += 1
        yield {"feature": np.arange(FEATURES + 1), "n": counts}

    counted = map_columns(labelled.select("text"), "feature int, n bigint", count_texts).groupBy("feature").agg(F.sum("n"))
    texts_with = np.zeros(FEATURES + 1)
    for feature, n in counted.collect():  # one row per feature
        texts_with[feature] = n
    idf = np.log((1 + texts_with[-1]) / (1 + texts_with[:-1])) + 1
    blank = LanguageModel([], np.zeros((0, FEATURES), "f4"), idf, np.zeros((0, LENGTH_CLASSES)))

    def fit(texts: pa.Table) -> pa.Table:
        usable = sorted(filter(has_letter, texts.column("text").to_pylist()))
        found = [blank.vector(text) for text in usable]
        vectors = np.zeros((len(found), FEATURES), "f4")
        for row, (features, weights) in zip(vectors, found):
            row[features] = weights
        centroids = _clusters(vectors) if found else vectors
        least = _least_cosines(usable, vectors, blank)
        lang = texts.column("lang")[0].as_py()
        return pa.table({"lang": [lang] * len(centroids), "centroid": list(centroids), "least": [least] * len(centroids)}, schema)

    schema = pa.schema({"lang": pa.string(), "centroid": pa.list_(pa.float32()), "least": pa.list_(pa.float64())})
    usable = labelled.where(F.col("text").rlike(r"\p{L}"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    share = F.lit(FIT_TEXTS) / F.approx_count_distinct("text", 0.02)
    sizes = usable.groupBy("lang").agg(F.greatest(share, F.min(draw)).alias("share"))
    # there is one size per language; copies of a text count once, however many they are
    sample = usable.join(F.broadcast(sizes), "lang").where(draw <= F.col("share")).select("lang", "text").distinct()
    fitted = sample.groupBy("lang").applyInArrow(fit, "lang string, centroid array<float>, least array<double>")
    rows = fitted.orderBy("lang").collect()  # CENTROIDS rows per language
    if not rows:
        return blank
    least = np.array([r.least for r in rows])
    least = np.nan_to_num(np.where(np.isnan(least), np.fmin.reduce(least), least))  # a single text has the limits of other languages
    return LanguageModel([r.lang for r in rows], np.array([r.centroid for r in rows], "f4"), idf, least)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each text.

    Takes documents with ``text``.  Returns a struct ``row`` with all columns of the document, ``lang_pred``, ``score``
    (the cosine, 0 to 1) and ``rejected``.  A text that is null or has no letter is ``und``, has score 0 and is rejected,
    and so is every text if the model has learnt no language.  Only the text decides.
    """
    found = docs.select(F.struct("*").alias("row"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches) -> Iterator[dict]:
        for batch in batches:
            row = batch.column("row")
            found = [shared.value.predict(text or "") for text in row.field("text").to_pylist()]
            yield {"row": row} | dict(zip(("lang_pred", "score", "rejected"), map(list, zip(*found))))

    ddl = f"row {found.schema['row'].dataType.simpleString()}, lang_pred string, score double, rejected boolean"
    return map_columns(found, ddl, task)
