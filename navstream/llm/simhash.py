"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in over half the XXH64 hashes of the text's word
shingles.  Two texts are near-duplicates if their fingerprints differ in few bits, and groups are closed
over such links.

Close pairs are found by meeting in the middle: two fingerprints within distance 2r have a common variant
within r flipped bits of each.  Every distinct fingerprint stands for all its variants within r flips;
variants are brought together by their leading bits, equal variants are found by sorting, and each
colliding pair is verified by its distance.  Only a fingerprint and its flips among the leading bits are
shuffled, as the task that gets them derives the other flips; it works through them in slices of bounded
size.  Copies share one fingerprint, so their number does not matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from navstream.llm.arrow import map_columns, texts_of
from navstream.llm.components import connected_components

HASH_SEED = 42
#: Shingles hashed at a time, and variants sorted at a time.
SHINGLES_AT_ONCE = 1 << 16
VARIANTS_AT_ONCE = 1 << 22


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of ``text``; zero if it has no words."""
    words = text.encode().lower().split()
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    if not words:
        return 0
    counts = np.zeros(64, "i8")
    for at in range(0, n, SHINGLES_AT_ONCE):
        some = slice(at, at + SHINGLES_AT_ONCE)
        hashes = [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[some], ends[some])]
        bits = np.unpackbits(np.array(hashes, ">u8").view("u1")).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype="i8")
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of each text, as a signed 64-bit integer."""

    def task(batches) -> Iterator[dict]:
        for batch in batches:
            found = [fingerprint(text, shingle_words) for text in texts_of(batch)]
            yield {"doc_id": batch.column("doc_id"), "fingerprint": found}

    return map_columns(docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id bigint, fingerprint bigint", task)


def _flips(bits: int, most: int) -> np.ndarray:
    """All masks with at most ``most`` of the lowest ``bits`` bits set."""
    masks = [0]
    level = [(0, 0)]
    for _ in range(most):
        level = [(mask | 1 << bit, bit + 1) for mask, low in level for bit in range(low, bits)]
        masks += [mask for mask, _ in level]
    return np.array(masks, "u8")


def _count_flips(bits: int, most: int) -> int:
    return sum(math.comb(bits, k) for k in range(most + 1))


def _collisions(base: np.ndarray, origin: np.ndarray, left: np.ndarray, free: int) -> Iterator[np.ndarray]:
    """Pairs of origins with a common variant, where ``left[i]`` of the lowest ``free`` bits may still flip."""
    if free and sum(int((left == k).sum()) * _count_flips(free, k) for k in set(left.tolist())) > VARIANTS_AT_ONCE:
        bit = np.uint64(1 << (free - 1))
        for wanted in (np.uint64(0), bit):  # one slice for each value of the next bit
            flip = (base & bit) != wanted
            kept = ~flip | (left > 0)
            flipped = np.where(flip, base ^ bit, base)
            yield from _collisions(flipped[kept], origin[kept], (left - flip)[kept], free - 1)
        return
    variants, origins = [], []
    for k in set(left.tolist()):
        masks, chosen = _flips(free, k), left == k
        variants.append((base[chosen][:, None] ^ masks).ravel())
        origins.append(np.repeat(origin[chosen], len(masks)))
    if not variants:
        return
    values, owners = np.concatenate(variants), np.concatenate(origins)
    order = np.argsort(values)
    values, owners = values[order], owners[order]
    same = np.flatnonzero(values[1:] == values[:-1])
    if len(same):
        yield np.unique(np.stack([owners[same], owners[same + 1]], axis=1), axis=0)


def _spanning_links(pairs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``n`` nodes that the pairs link to a smaller one: the node and the smallest it reaches."""
    root = np.arange(n)
    while True:
        a, b = root[pairs[:, 0]], root[pairs[:, 1]]
        if (a == b).all():
            nodes = np.flatnonzero(root != np.arange(n))
            return nodes, root[nodes]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def close_fingerprints(distinct: DataFrame, most_bits: int) -> DataFrame:
    """Links between distinct fingerprints whose closure joins all that differ in ``most_bits`` bits or fewer.

    ``distinct`` has one BIGINT column ``fingerprint``.  Returns ``a`` and ``b``.
    """
    radius = (most_bits + 1) // 2
    variants = distinct.count() * _count_flips(64, radius)
    leading = min(24, max(4, math.ceil(math.log2(variants / VARIANTS_AT_ONCE + 1))))
    masks = [int(x) for x in _flips(leading, radius)]
    flips = F.explode(F.array(*map(F.lit, masks))).alias("flip")
    sent = distinct.select("fingerprint", flips)
    sent = sent.withColumn("leading", F.shiftrightunsigned("fingerprint", 64 - leading).bitwiseXOR(F.col("flip")))

    def collide(group: pa.Table) -> pa.Table:
        prints = group.column("fingerprint").to_numpy().view("u8")
        flip = group.column("flip").to_numpy().astype("u8")
        known, origin = np.unique(prints, return_inverse=True)
        base = prints ^ (flip << np.uint64(64 - leading))
        left = radius - np.bitwise_count(flip).astype("i8")
        found = [np.empty((0, 2), "i8")]
        for pairs in _collisions(base, origin, left, 64 - leading):
            near = np.bitwise_count(known[pairs[:, 0]] ^ known[pairs[:, 1]]) <= most_bits
            found.append(np.stack(_spanning_links(pairs[near], len(known)), axis=1))
        a, b = _spanning_links(np.concatenate(found), len(known))
        return pa.table({"a": known[a].view("i8"), "b": known[b].view("i8")})

    return sent.groupBy("leading").applyInArrow(collide, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int, most_bits: int) -> DataFrame:
    """Group documents whose fingerprints are linked by differences of at most ``most_bits`` bits.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns for every row ``doc_id``, ``fingerprint``
    (16 hex digits) and ``component_id``, the smallest ``doc_id`` of its group.  Texts that are null, empty or
    without words have fingerprint zero and are linked like any other.  A group in which no row has an id has a
    null ``component_id``.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    links = close_fingerprints(smallest.select("fingerprint"), most_bits)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = smallest.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    of_print = rooted.join(components, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return prints.join(of_print, "fingerprint").select("doc_id", digits, "component_id")
