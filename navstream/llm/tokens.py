"""Token ids of whole texts, with each repeated piece of text encoded once.

A byte-level BPE tokenizer splits a text into words, numbers, punctuation and white space before it merges
anything, so a text can be cut at such a place and the pieces encoded on their own.  Most pieces were seen
before; looking them up is several times faster than encoding the whole text, and gives the same ids.  A text
is first cut at its spaces only, which is quick; what was not seen before is cut further.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

#: Every piece ends where the tokenizer always splits: after a word or a visible character and before white space,
#: between a word and the punctuation after it, or after a lone line break.  U+001C to U+001F are white space to
#: ``\s`` but not to the tokenizer.
PIECE = re.compile(r" ?[^\W_]++(?![^ \n.,;:!?\"#$%&)*])|[.,;:!?]++(?![^ \n])|\n(?=\S)|[^\S\x1c-\x1f]*+[\S\x1c-\x1f]++|\s++")
#: The tokenizer splits before every space, except for spaces after white space.
WIDE_SPACE = re.compile(r" (?<=\s )")
#: Words of Latin letters after a space: the tokenizer never splits them before it merges their bytes.
LATIN_WORD = re.compile(" [A-Za-zÀ-ÖØ-öø-ɏ]+")
#: The characters by which a byte-level vocabulary stands for bytes that are no visible Latin-1 characters.
BYTE_SIGNS = np.arange(256, dtype="<u4")
BYTE_SIGNS[[*range(0x21), *range(0x7F, 0xA1), 0xAD]] = 0x100 + np.arange(68)
#: Pieces kept per worker process, twice at most, and the longest that is kept: about 150 MB in all.
KEPT_PIECES = 400_000
KEPT_LENGTH = 64
#: Characters of text cut into pieces at a time, and new words encoded at a time.
CUT_AT_ONCE = 1 << 22
WORDS_AT_ONCE = 1000


class PieceTable:
    """What ``measure`` gives for each piece of text, kept for the next time.

    When the table is full, what was not asked for since it was last full is forgotten.
    """

    def __init__(self, measure: Callable[[list[str]], Iterable[bytes]]):
        self.measure = measure
        self.kept: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def whole(self, texts: Iterable[str]) -> Iterator[bytes]:
        """For each text, the values of its pieces one after the other."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= CUT_AT_ONCE:
                yield from self._joined(held)
                held, size = [], 0
        yield from self._joined(held)

    def _joined(self, texts: list[str]) -> list[bytes]:
        """Looks up each different word once, however often it occurs in ``texts``."""
        heads = [text if WIDE_SPACE.search(text) else text.partition(" ")[0] for text in texts]
        tails = pa.array([text[len(head) :] for text, head in zip(texts, heads)], pa.large_string())
        words = pc.split_pattern(tails, " ")
        coded = words.flatten().dictionary_encode()
        numbers, starts = coded.indices.to_numpy().copy(), words.offsets.to_numpy()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers[starts[:-1]] = len(different) + np.arange(len(texts))  # a tail starts with a space, so its first word is empty
        values = self._values([*map(" ".__add__, different), *heads])
        return [b"".join(map(values.__getitem__, some.tolist())) for some in np.split(numbers, starts[1:-1])]

    def _values(self, texts: list[str]) -> list[bytes]:
        if len(self.kept) >= KEPT_PIECES:
            self.older, self.kept = self.kept, {}
        kept = self.kept
        new = self._unknown(set(texts))
        cut = list(map(PIECE.findall, new))
        pieces = self._unknown(set().union(*cut))
        kept.update(zip(pieces, self.measure(pieces)))
        for text, parts in zip(new, cut):
            if len(parts) != 1:
                kept[text] = b"".join(map(kept.__getitem__, parts))
        found = list(map(kept.__getitem__, texts))
        for text in [*new, *pieces]:
            if len(text) > KEPT_LENGTH:
                kept.pop(text, None)
        return found

    def _unknown(self, pieces: set[str]) -> list[str]:
        """Those of ``pieces`` that have to be measured; what is about to be forgotten is kept for another while."""
        kept, older = self.kept, self.older
        missing = pieces.difference(kept)
        kept.update([(piece, older[piece]) for piece in missing if piece in older])
        return [piece for piece in missing if piece not in older]


class PieceEncoder:
    """Encodes pieces to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        if type(self.tokenizer.pre_tokenizer).__name__ != "ByteLevel" or self.tokenizer.normalizer is not None:
            raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # Ġ stands for a space
        self.merges = Tokenizer(self.tokenizer.model)  # takes text whose bytes are already written as signs
        if any("Ġ" in token.lstrip("Ġ") and "Â" not in token for token in vocabulary):  # Latin words have no byte Â
            self.merges.pre_tokenizer = Split("Ġ", "merged_with_next")  # else no token reaches into the next word

    def ids(self, text: str) -> np.ndarray:
        return self._encoded(self.tokenizer, text)

    def _encoded(self, tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _latin_ids(self, text: str) -> np.ndarray:
        """The ids of Latin words, without the tokenizer's search for places to split at, which takes as long as the merges."""
        return self._encoded(self.merges, BYTE_SIGNS[np.frombuffer(text.encode(), "u1")].tobytes().decode("utf-32-le"))

    def __call__(self, pieces: list[str]) -> list[bytes]:
        """Words with a space before them are encoded many at a time; a token with a space then starts the next word."""
        found: dict[str, bytes] = {}
        latin = list(filter(LATIN_WORD.fullmatch, pieces))
        others = [piece for piece in set(pieces).difference(latin) if piece[0] == " " and piece[1:].isalnum()]
        for encode, words in ((self._latin_ids, latin), (self.ids, others)):
            for at in range(0, len(words), WORDS_AT_ONCE):
                some = words[at : at + WORDS_AT_ONCE]
                ids = encode("".join(some))
                starts = (4 * np.flatnonzero(self.starts_word[ids])).tolist()
                ids = ids.tobytes()
                found.update(zip(some, map(ids.__getitem__, map(slice, starts, [*starts[1:], len(ids)]))))
        return [found[piece] if piece in found else self.ids(piece).tobytes() for piece in pieces]


@lru_cache(1)  # tasks of one worker process share it
def token_ids(tokenizer_file: str) -> PieceTable:
    """A table whose ``whole(texts)`` gives each text's ids as little-endian unsigned 32-bit integers."""
    return PieceTable(PieceEncoder(tokenizer_file))
