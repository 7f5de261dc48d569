"""Quality of texts by weak supervision: simple rules vote, and how far to trust each is learnt without labels.

Every rule looks at one property of a text and votes that it is good or poor, or abstains.  A text is taken to be good
or poor, and each rule to vote as it does with a chance that depends on nothing else.  Expectation-maximisation finds
these chances and the share of poor texts, from how often each combination of votes occurs in the corpus.  There are
never more than 3^rules combinations, so the driver fits the model to all texts at any corpus size.  A text is kept when
it is more probably good than poor; if all rules but one find it good, it may stay.

Defined results: a null text counts as empty; a text of few words, or mostly of repeated ones, fails whatever the rules
say; repeated rows are judged one by one; other columns of the input are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navstream.llm.arrow import map_columns, texts_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
LETTER = re.compile(r"[^\W\d_]")
MARK = re.compile(r"[^\w\s]")
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: By rule: up to the first value of its measure it votes "good", above the second "poor", and between them it abstains.
RULES = {
    "symbols_per_word": (0.02, 0.1),
    "words_without_letter": (0.1, 0.25),
    "capital_words": (0.1, 0.4),
    "repeated_words": (0.1, 0.2),
    "stuttered_words": (0.02, 0.1),
    "repeated_lines": (0.2, 0.5),
    "commonest_word": (0.15, 0.3),
    "marks_per_word": (0.35, 0.7),
    "long_words": (0.02, 0.1),
    "short_words": (0.55, 0.8),
}
LONG_WORD, SHORT_WORD = 30, 2
GOOD, ABSTAIN, POOR = 1, 0, -1
MEASURES = "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
#: The fit starts from these chances: that a text is good, and that a rule says "good" of a good and of a poor text.  Poor
#: texts come in many kinds, and most rules find nothing wrong with a kind that is not theirs.
GOOD_TEXTS, GOOD_OF_GOOD, GOOD_OF_POOR = 0.9, 0.98, 0.7
#: One text more than this share of all counts as further votes for them.
PRIOR_SHARE = 0.001
ROUNDS = 200


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words which the text holds more than once."""
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    same = ids[:starts]  # equal numbers stand for equal words from here on, as many as were joined so far
    for k in range(1, window):
        _, same = np.unique(same * len(numbers) + ids[k : k + starts], return_inverse=True)
    again = np.bincount(same)[same] > 1
    inside = np.zeros(len(words), bool)
    for k in range(window):
        inside[k : k + starts] |= again
    return int(inside.sum())


def measure(text: str) -> tuple[list[int], list[float]]:
    """The counts of a text (words, their characters, symbols, repeated lines, repeated words) and its value by rule."""
    words = WORD.findall(text)
    n = max(1, len(words))
    lines = list(filter(WORD.search, text.split("\n")))
    again, repeated, symbols = len(lines) - len(set(lines)), repeated_words(words), len(SYMBOL.findall(text))
    kinds = Counter(words)
    values = [
        symbols / n,
        sum(times for word, times in kinds.items() if not LETTER.search(word)) / n,
        sum(times for word, times in kinds.items() if len(word) > 1 and word.isupper()) / n,
        repeated / n,
        sum(map(eq, words, islice(words, 1, None))) / n,
        again / max(1, len(lines)),
        max(kinds.values(), default=0) / n,
        len(MARK.findall(text)) / n,
        sum(times for word, times in kinds.items() if len(word) > LONG_WORD) / n,
        sum(times for word, times in kinds.items() if len(word) <= SHORT_WORD) / n,
    ]
    return [len(words), sum(map(len, words)), symbols, again, repeated], values


def votes_of_texts(docs: DataFrame) -> DataFrame:
    """The counts of every text and its ``votes``, one for each rule."""
    good, poor = np.array(list(RULES.values())).T

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        names = [column.split()[0] for column in MEASURES.split(", ")]
        for batch in batches:
            counts, values = zip(*map(measure, texts_of(batch)))
            values = np.array(values)
            votes = np.where(values <= good, GOOD, np.where(values > poor, POOR, ABSTAIN))
            columns = [batch.column("doc_id"), *map(list, zip(*counts))]
            yield dict(zip(names, columns)) | {"votes": votes.tolist()}

    return map_columns(docs.select(F.col("doc_id").cast("bigint"), "text"), f"{MEASURES}, votes array<int>", task)


class VoteModel:
    """What a rule's vote says of a text, as the logarithm of the odds that it is good."""

    def __init__(self, votes: np.ndarray, texts: np.ndarray):
        """Fit to the different combinations of ``votes`` (rows) and the number of ``texts`` with each."""
        said_good, said_poor = (votes == GOOD).astype(float), (votes == POOR).astype(float)
        prior = 1 + PRIOR_SHARE * texts.sum()
        #: The chances that a rule says "good" of a good and of a poor text, when it votes.
        self.of_good, self.of_poor = np.full(votes.shape[1], GOOD_OF_GOOD), np.full(votes.shape[1], GOOD_OF_POOR)
        self.share = GOOD_TEXTS
        for _ in range(ROUNDS):
            before = self.share
            good = 1 / (1 + np.exp(-self._odds(said_good, said_poor)))
            self.of_good, self.of_poor = (
                (weight @ said_good + prior * guess) / (weight @ (said_good + said_poor) + prior)
                for weight, guess in ((texts * good, GOOD_OF_GOOD), (texts * (1 - good), GOOD_OF_POOR))
            )
            # a vote never speaks for its opposite: such a rule says nothing
            useless = self.of_good < self.of_poor
            self.of_good[useless] = self.of_poor[useless] = 0.5
            self.share = (texts @ good + prior * GOOD_TEXTS) / (texts.sum() + prior)
            if abs(self.share - before) < 1e-9:
                break

    @property
    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        return np.log(self.of_good / self.of_poor), np.log((1 - self.of_good) / (1 - self.of_poor))

    def _odds(self, said_good: np.ndarray, said_poor: np.ndarray) -> np.ndarray:
        good, poor = self.weights
        return np.log(self.share / (1 - self.share)) + said_good @ good + said_poor @ poor

    def quality(self, votes: str) -> Column:
        """The probability that a text with these ``votes`` is good."""
        odds = F.lit(float(np.log(self.share / (1 - self.share))))
        for rule, (good, poor) in enumerate(zip(*self.weights)):
            vote = F.col(votes)[rule]
            odds += F.when(vote == GOOD, float(good)).when(vote == POOR, float(poor)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(voted: DataFrame) -> VoteModel:
    """Learn from the ``votes`` of all texts."""
    found = voted.groupBy("votes").count().collect()  # 3^rules combinations at most
    votes = np.array([row.votes for row in found]).reshape(-1, len(RULES))
    return VoteModel(votes, np.array([row["count"] for row in found], float)) if found else VoteModel(votes, np.zeros(0))


def judge_texts(docs: DataFrame) -> DataFrame:
    """Measure and judge all texts; takes ``doc_id`` and ``text``.

    Returns the counts of each text, its ``votes``, their ``quality`` (the probability that it is good), ``base_failed``
    and ``kept``.
    """
    voted = votes_of_texts(docs).checkpoint()
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    judged = voted.withColumn("quality", fit_votes(voted).quality("votes"))
    judged = judged.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeated)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
