"""Language-model scores of texts from a class-based bigram model.

Every word that the model learns from has a class of its own choice, and a class predicts the next one.  The probability
of a word is that of its class after the class before, times its smoothed share in the class, so every text has a score.

Exchange clustering of the most frequent words, and of common last letters for all others, gives the classes to start
from.  Then each word moves to the class that fits all places where it occurs.  Only words that were never seen keep the
class of their last letters.

The counts and classes of about ``SHARED_WORDS`` frequent words go to every task; those of all other words stay a table that
the rare words of the texts are joined with.  A task settles all places that have no rare word, so only what stands next to a
rare word is stored and joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navstream.llm.arrow import map_columns, texts_of

#: Stands for the end of a text; no word can contain it.
END = b"\n"
FREQUENT_TYPES = 640
ENDING_TYPES = 383
ENDING_BYTES = 3
CLASSES = 48
SWEEPS = 6
SHARED_WORDS = 300_000
#: Words that a task counts before it passes their counts on.
COUNTED_WORDS = 600_000
PAIRS_AT_ONCE = 1 << 21
#: Tokens whose neighbours a task counts before it passes them on.
TOKENS_AT_ONCE = 1 << 22
#: The most occurrences that one number tells of, so that it fits in two bytes together with a neighbour's class.
NEIGHBOURS_AT_ONCE = (1 << 16) // (2 * CLASSES) - 1
#: Weight of a class's overall share in its share after another class.
SMOOTHING = 5.0


def words_of(text: str) -> list[bytes]:
    return text.encode().lower().split()


def _turned(values: np.ndarray, by: int) -> np.ndarray:
    """``values`` from place ``by`` on, and then those before it; much faster than numpy's roll for short texts."""
    return np.concatenate((values[by:], values[:by]))


@dataclass
class ClassModel:
    """``words`` has all words with their count and class; arrays by row are of the shared ones, the last row of none."""

    n_tokens: int
    n_distinct: int
    other: int = 0  # class of words that the model has not seen, without a common ending
    endings: dict[bytes, int] = field(default_factory=dict)  # classes of those with one
    words: DataFrame | None = None
    rows: dict[bytes, int] = field(default_factory=dict)
    row_class: np.ndarray | None = None
    row_count: np.ndarray | None = None
    transition: np.ndarray | None = None  # by class and next class, log10
    emission: np.ndarray | None = None  # by class: log10 share of a word in it that was never seen

    def share(self, words: dict[str, list]) -> None:
        """Give every task the count and class of these words."""
        self.rows = {bytes(word): i for i, word in enumerate(words["word"])}
        self.row_class, self.row_count = np.array(words["class"] + [0], "i8"), np.array(words["n"] + [0], "i8")

    def classes_of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The row of each word, or -1, and its class, for words that aren't shared by their ending."""
        rows = np.fromiter(map(self.rows.get, words, repeat(-1)), "i8", len(words))
        classes = self.row_class[rows]
        rare = np.flatnonzero(rows < 0)
        classes[rare] = [self.endings.get(words[i][-ENDING_BYTES:], self.other) for i in rare.tolist()]
        return rows, classes


def _count_words(batches) -> Iterator[dict]:
    counts: Counter = Counter()
    for batch in batches:
        for text in texts_of(batch):
            counts.update(words_of(text))
            counts[END] += 1
            if len(counts) >= COUNTED_WORDS:
                yield {"word": list(counts), "n": list(counts.values())}
                counts.clear()
    if counts:
        yield {"word": list(counts), "n": list(counts.values())}


def exchange_classes(pairs: np.ndarray, n_classes: int) -> np.ndarray:
    """Assign types to classes by moving one at a time to where the class bigram likelihood is highest.

    ``pairs[a, b]`` counts type b after type a.  Types start in classes in turn, by their frequency.
    """
    sizes = pairs.sum(axis=0)
    order = np.argsort(-sizes, kind="stable")
    classes = np.empty(len(pairs), "i8")
    classes[order] = np.arange(len(pairs)) % n_classes
    member = np.eye(n_classes)[classes]
    table = member.T @ pairs @ member
    before, after = pairs @ member, pairs.T @ member  # by type: counts of the class after it, and before it

    def h(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-300))

    for _ in range(SWEEPS):
        moved = 0
        for t in order.tolist():
            old, own = classes[t], pairs[t, t]
            to, of = before[t].copy(), after[t].copy()
            to[old] -= own
            of[old] -= own
            table[old] -= to
            table[:, old] -= of
            table[old, old] -= own
            first, second = table.sum(axis=1) + of, table.sum(axis=0) + to
            gain = (h(table + to) - h(table)).sum(axis=1) + (h(table.T + of) - h(table.T)).sum(axis=1)
            inner = np.diag(table)
            gain += h(inner + to + of + own) - h(inner + to) - h(inner + of) + h(inner)
            gain -= h(first + to.sum() + own) - h(first) + h(second + of.sum() + own) - h(second)
            new = int(np.argmax(gain))
            table[new] += to
            table[:, new] += of
            table[new, new] += own
            if new != old:
                moved += 1
                classes[t] = new
                before[:, old] -= pairs[:, t]
                before[:, new] += pairs[:, t]
                after[:, old] -= pairs[t]
                after[:, new] += pairs[t]
        if not moved:
            break
    return classes


def fit_class_model(texts: DataFrame) -> ClassModel:
    """Learn from the column ``text``; a null text counts as empty, and is an end alone."""
    texts = texts.select("text")
    counts = map_columns(texts, "word binary, n bigint", _count_words).groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    n_distinct, n_tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    model, table = _first_classes(texts, counts, ClassModel(n_tokens, n_distinct))
    model.words = _assign_words(texts, model, table).checkpoint()
    model.share(_most_frequent(model.words, n_distinct))
    sizes = np.zeros((2, CLASSES))
    for kind, tokens, distinct in model.words.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        sizes[:, kind] = tokens, distinct
    model.transition = _transition(_count_class_pairs(texts, model))
    model.emission = -np.log10(sizes.sum(axis=0) + 1)
    return model


def _most_frequent(words: DataFrame, n_distinct: int) -> dict[str, list]:
    """The end and then the most frequent words, as columns."""
    is_end = (F.col("word") == F.lit(END)).cast("int")
    if n_distinct > SHARED_WORDS:
        rank = F.col("n") + F.pmod(F.xxhash64("word"), F.lit(1 << 20)) / (1 << 20)  # tells equally frequent words apart
        least = words.agg(F.percentile_approx(rank, 1 - SHARED_WORDS / n_distinct)).first()[0]
        words = words.where((is_end == 1) | (rank >= least))
    order = [("is_end", "descending"), ("n", "descending"), ("word", "ascending")]
    return words.withColumn("is_end", is_end).toArrow().sort_by(order).drop_columns("is_end").to_pydict()


def _transition(table: np.ndarray) -> np.ndarray:
    """Smoothed log10 probability of a class (column) after another (row)."""
    share = (table.sum(axis=0) + 1) / (table.sum() + len(table))
    return np.log10((table + SMOOTHING * share) / (table.sum(axis=1, keepdims=True) + SMOOTHING))


def _first_classes(texts: DataFrame, counts: DataFrame, model: ClassModel) -> tuple[ClassModel, np.ndarray]:
    """Classes to start from, and how often one follows another: those of frequent words and of common endings."""
    by_ending = F.substring("word", -ENDING_BYTES, ENDING_BYTES)
    by_ending = F.when(F.length("word") > ENDING_BYTES, by_ending).otherwise(F.col("word"))
    endings = counts.groupBy(by_ending.alias("ending")).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending")
    model.endings = {bytes(r.ending): i + 1 for i, r in enumerate(endings.limit(ENDING_TYPES).collect())}
    shared = _most_frequent(counts, model.n_distinct)
    n_types = ENDING_TYPES + 1 + FREQUENT_TYPES
    types = [
        ENDING_TYPES + 1 + i if i < FREQUENT_TYPES else model.endings.get(word[-ENDING_BYTES:], 0)
        for i, word in enumerate(shared["word"])
    ]
    model.share(shared | {"class": types})
    learnt = texts.sparkSession.sparkContext.broadcast(model)

    def count_pairs(batches) -> Iterator[dict]:
        total, held, size = np.zeros(n_types**2, "i8"), [], 0
        for batch in batches:
            for text in texts_of(batch):
                types = learnt.value.classes_of(words_of(text) + [END])[1]
                held.append(_turned(types, -1) * n_types + types)
                size += len(types)
                if size >= PAIRS_AT_ONCE:
                    total += np.bincount(np.concatenate(held), minlength=len(total))
                    held, size = [], 0
        if held:
            total += np.bincount(np.concatenate(held), minlength=len(total))
        used = np.flatnonzero(total)
        yield {"pair": used, "n": total[used]}

    pairs = np.zeros(n_types**2)
    found = map_columns(texts, "pair int, n bigint", count_pairs).groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs[found.column("pair").to_numpy()] = found.column("n").to_numpy()  # types squared at most
    pairs = pairs.reshape(n_types, n_types)
    classes = exchange_classes(pairs, CLASSES)
    member = np.eye(CLASSES)[classes]
    first = ClassModel(model.n_tokens, model.n_distinct, other=int(classes[0]))
    first.endings = {ending: int(classes[kind]) for ending, kind in model.endings.items()}
    first.share(shared | {"class": classes[types].tolist() if types else []})
    return first, member.T @ pairs @ member


def _assign_words(texts: DataFrame, model: ClassModel, table: np.ndarray) -> DataFrame:
    """Move every word to the class that makes it and its neighbours likeliest, by all places where it occurs.

    Returns ``word``, ``n`` and ``class``.
    """
    learnt = texts.sparkSession.sparkContext.broadcast(model)
    after = _transition(table)
    # by neighbouring class, first those after the word and then those before it, and by the word's own class
    gain = np.concatenate([after.T - np.log10(table.sum(axis=0) + 1), after])

    def count_neighbours(batches) -> Iterator[dict]:
        model = learnt.value
        shared = list(model.rows)
        ids: dict[bytes, int] = {}  # of the words that aren't shared
        held, size = [], 0

        def counted() -> dict:
            smallest = np.min_scalar_type(2 * CLASSES * (len(shared) + len(ids)))  # sorts faster, in less memory
            near = np.concatenate(held, dtype=smallest, casting="unsafe")
            held.clear()
            found, n = np.unique(near, return_counts=True)
            parts = -(-n // NEIGHBOURS_AT_ONCE)
            last = np.cumsum(parts) - 1
            word, near = np.divmod(np.repeat(found, parts), 2 * CLASSES)
            times = np.full(len(near), NEIGHBOURS_AT_ONCE, "i4")
            times[last] = n - (parts - 1) * NEIGHBOURS_AT_ONCE
            near = (times * 2 * CLASSES + near).astype("<u2").tobytes()
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            words = shared + list(ids)
            ends = [*(2 * starts[1:]).tolist(), len(near)]
            return {"word": [words[i] for i in word[starts].tolist()], "near": list(map(near.__getitem__, map(slice, (2 * starts).tolist(), ends)))}

        for batch in batches:
            for text in texts_of(batch):
                words = words_of(text) + [END]
                own, classes = model.classes_of(words)
                rare = np.flatnonzero(own < 0)
                own[rare] = [ids.setdefault(words[i], len(shared) + len(ids)) for i in rare.tolist()]
                own *= 2 * CLASSES
                held += [own + _turned(classes, 1), own + CLASSES + _turned(classes, -1)]
                size += len(words)
                if len(ids) >= COUNTED_WORDS or size >= TOKENS_AT_ONCE:
                    yield counted()
                    ids.clear()
                    size = 0
        if held:
            yield counted()

    def choose(batches) -> Iterator[dict]:
        for batch in batches:
            near = batch.column("near")
            parts = near.flatten()
            row = np.repeat(np.arange(len(near)), near.value_lengths().to_numpy())
            row = np.repeat(row, pc.binary_length(parts).to_numpy() // 2)
            n, kind = np.divmod(np.frombuffer(b"".join(parts.to_pylist()), "<u2").astype("i8"), 2 * CLASSES)
            total = np.bincount(row * 2 * CLASSES + kind, n, len(near) * 2 * CLASSES).reshape(len(near), -1)
            yield {"word": batch.column("word"), "n": total[:, :CLASSES].sum(axis=1).astype("i8"), "class": (total @ gain).argmax(axis=1)}

    near = map_columns(texts, "word binary, near binary", count_neighbours)
    near = near.groupBy("word").agg(F.collect_list("near").alias("near"))  # a few for each task at most
    return map_columns(near, "word binary, n bigint, class int", choose)


def _share_without_words(texts: DataFrame, model: ClassModel) -> Broadcast:
    """The model for the tasks, which can't have its DataFrame."""
    return texts.sparkSession.sparkContext.broadcast(replace(model, words=None))


def _read_text(text: str, model: ClassModel, out: dict[str, list]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add the places next to rare words to ``out``, and return the rest.

    Returns the row of each word, and for all places where both words are shared the class before and the word's own.  A text
    starts as if after an end.  ``out`` gets all other places as ``unsettled``, a byte for each of both classes, with the rare
    words and where they are among these places.
    """
    words = words_of(text) + [END]
    rows, classes = model.classes_of(words)
    before = _turned(classes, -1)
    rare = rows < 0
    unsettled = rare | _turned(rare, -1)
    at, settled = np.flatnonzero(unsettled), ~unsettled
    near = np.empty((len(at), 2), "u1")
    near[:, 0], near[:, 1] = before[at], classes[at]
    out["unsettled"].append(near.tobytes())
    out["places"].append(np.flatnonzero(rare[at]))
    out["rare"].append([words[i] for i in at[rare[at]].tolist()])
    return rows, before[settled], classes[settled]


def _find_rare_words(read: DataFrame, words: DataFrame) -> DataFrame:
    """Look up the words ``rare`` at ``places`` of each text ``key``.

    Adds, for those that the model has seen, ``found`` (places and classes) and ``found_log`` (sum of log10(count + 1)).
    """
    rare = read.select("key", F.explode(F.arrays_zip(F.col("places").alias("place"), F.col("rare").alias("word"))).alias("at"))
    rare = rare.select("key", "at.place", "at.word").join(words, "word")
    place = F.col("place").cast("bigint") * CLASSES + F.col("class")
    found = rare.groupBy("key").agg(F.collect_list(place).alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("found_log"))
    return read.drop("places", "rare").join(found, "key", "left")


def _settle(unsettled: pa.Array, found: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text of each unsettled place, the class before it and its own, with the classes that were found."""
    sizes = pc.binary_length(unsettled).to_numpy() // 2
    starts = np.cumsum(sizes) - sizes
    classes = np.frombuffer(b"".join(unsettled.to_pylist()), "u1").astype("i8").reshape(-1, 2)
    text = np.repeat(np.arange(len(found)), found.value_lengths().fill_null(0).to_numpy())
    place, kind = np.divmod(found.flatten().to_numpy(), CLASSES)
    classes[starts[text] + place, 1] = kind
    classes[starts[text] + (place + 1) % sizes[text], 0] = kind  # the place after a rare word is unsettled too
    return np.repeat(np.arange(len(sizes)), sizes), classes[:, 0], classes[:, 1]


def _count_class_pairs(texts: DataFrame, model: ClassModel) -> np.ndarray:
    """How often each class (column) follows another (row)."""
    shared = _share_without_words(texts, model)

    def read_texts(batches) -> Iterator[dict]:
        total = np.zeros(CLASSES**2, "i8")
        for batch in batches:
            out = {name: [] for name in ("unsettled", "places", "rare")}
            for text in texts_of(batch):
                _, before, classes = _read_text(text, shared.value, out)
                total += np.bincount(before * CLASSES + classes, minlength=len(total))
            yield {"key": batch.column("key"), "settled": [None] * len(batch)} | out
        yield {"key": [None], "unsettled": [None], "places": [None], "rare": [None], "settled": [total]}

    def count_pairs(batches) -> Iterator[dict]:
        total = np.zeros(CLASSES**2, "i8")
        for batch in batches:
            _, before, classes = _settle(batch.column("unsettled"), batch.column("found"))
            total += np.bincount(before * CLASSES + classes, minlength=len(total))
        yield {"pair": np.arange(len(total)), "n": total}

    keyed = texts.select(F.monotonically_increasing_id().alias("key"), "text")
    ddl = "key bigint, unsettled binary, places array<int>, rare array<binary>, settled array<bigint>"
    read = map_columns(keyed, ddl, read_texts).checkpoint()
    settled = read.where("key is null").select(F.posexplode("settled").alias("pair", "n"))
    others = _find_rare_words(read.where("key is not null").drop("settled"), model.words)
    pairs = settled.union(map_columns(others, "pair int, n bigint", count_pairs))
    table = np.zeros(CLASSES**2)
    for pair, n in pairs.groupBy("pair").agg(F.sum("n")).collect():  # classes squared
        table[pair] = n
    return table.reshape(CLASSES, CLASSES)


def score_texts(docs: DataFrame, model: ClassModel, keep: Sequence[str] = ("*",)) -> DataFrame:
    """Score every text.

    Takes documents with ``text``.  Returns a struct ``row`` with the columns ``keep`` of the document, ``n_tokens`` (with the
    end), ``n_known`` (tokens the model has seen), ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (by the class model).  A null text counts as empty and is scored as an end.  Repeated rows are scored one by
    one.  What is kept is stored once more on the way, so leave out long columns that aren't needed.
    """
    shared = _share_without_words(docs, model)
    rows = docs.select(F.struct(*keep).alias("row"), F.monotonically_increasing_id().alias("key"), "text")
    ddl = (
        f"row {rows.schema['row'].dataType.simpleString()}, key bigint, n_tokens bigint, n_known bigint, "
        "count_log double, class_log double, unsettled binary, places array<int>, rare array<binary>"
    )

    def read_texts(batches) -> Iterator[dict]:
        model = shared.value
        log_count = np.log10(model.row_count + 1)
        for batch in batches:
            out = {name: [] for name in ("n_tokens", "n_known", "count_log", "class_log", "unsettled", "places", "rare")}
            for text in texts_of(batch):
                rows, before, classes = _read_text(text, model, out)
                out["n_tokens"].append(len(rows))
                out["n_known"].append(len(rows) - len(out["rare"][-1]))
                out["count_log"].append(log_count[rows].sum())
                out["class_log"].append(class_log(model, before, classes).sum())
            yield {"row": batch.column("row"), "key": batch.column("key")} | out

    def class_log(model: ClassModel, before: np.ndarray, classes: np.ndarray) -> np.ndarray:
        return model.transition[before, classes] + model.emission[classes]

    @F.arrow_udf("double")
    def unsettled_log(unsettled: pa.Array, found: pa.Array) -> pa.Array:
        text, before, classes = _settle(unsettled, found)
        return pa.array(np.bincount(text, class_log(shared.value, before, classes), len(unsettled)))

    count_log = F.col("count_log") + F.coalesce("found_log", F.lit(0.0))
    per_token = F.log10(F.lit(float(model.n_tokens + model.n_distinct + 1)))
    return _find_rare_words(map_columns(rows, ddl, read_texts).checkpoint(), model.words).select(
        "row",
        "n_tokens",
        (F.col("n_known") + F.coalesce(F.size("found"), F.lit(0))).alias("n_known"),
        (count_log - F.col("n_tokens") * per_token).alias("base_score"),
        (count_log + F.col("class_log") + unsettled_log("unsettled", "found")).alias("score"),
    )
