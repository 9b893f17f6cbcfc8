"""Short fingerprints of texts whose agreement estimates how alike the texts are.

One-permutation MinHash: every five-word shingle is hashed once. The high part
of the hash picks a bin, and each bin keeps its smallest hash. An empty bin takes
over the value of the first filled bin in an order of its own, which is the same
for all texts (optimal densification). Of each value only the low four bits are
stored, so a fingerprint has one hexadecimal digit per bin. Digits of different
values agree by chance once in 16 times; :func:`likeness` corrects for that.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.llm.tokens import small_batches

BINS = 256
SHINGLE_WORDS = 5
DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
# For each bin, all bins in the order in which it looks for a value.
DETOURS = np.random.default_rng(13).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


class Fingerprinter:
    """Fingerprints of whole texts; keeps the hashes of words and the latest fingerprints."""

    KEPT_WORDS = 500_000
    KEPT_TEXTS = 1000

    def __init__(self) -> None:
        self.words: dict[str, int] = {}
        self.texts: dict[bytes, str] = {}

    def shingles(self, text: str) -> np.ndarray:
        """Hashes of the runs of five words; a text of fewer words is one run."""
        words = text.lower().split()
        if len(self.words) > self.KEPT_WORDS:
            self.words.clear()
        known = self.words
        for word in words:
            if word not in known:
                known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.array([known[w] for w in words], np.uint64)
        if len(words) < SHINGLE_WORDS:
            return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes())], np.uint64)
        joined = np.zeros(len(hashes) - SHINGLE_WORDS + 1, np.uint64)
        for i in range(SHINGLE_WORDS):
            joined = (joined ^ hashes[i:i + len(joined)]) * np.uint64(0x9E3779B97F4A7C15)
            joined ^= joined >> np.uint64(32)
        return joined * np.uint64(0xD6E8FEB86659FD93)

    def fingerprint(self, text: str | None) -> str:
        text = text or ""
        name = xxhash.xxh3_128_digest(text)  # texts that follow one another are often equal
        found = self.texts.get(name)
        if found is None:
            if len(self.texts) >= self.KEPT_TEXTS:
                self.texts.clear()
            found = self.texts[name] = self._fingerprint(text)
        return found

    def _fingerprint(self, text: str) -> str:
        hashes = self.shingles(text)
        # Sorted downwards, so that the smallest hash of a bin is written last and stays.
        hashes = np.sort(hashes)[::-1]
        least = np.zeros(BINS, np.uint64)
        filled = np.zeros(BINS, bool)
        place = (hashes % np.uint64(BINS)).astype(np.intp)
        least[place] = hashes
        filled[place] = True
        empty = np.flatnonzero(~filled)
        if len(empty):
            detours = DETOURS[empty]
            least[empty] = least[detours[np.arange(len(empty)), filled[detours].argmax(axis=1)]]
        # Neither the bits that chose the bin nor those that were compared first.
        return DIGITS[(least >> np.uint64(8) & np.uint64(15)).astype(np.intp)].tobytes().decode()


def with_fingerprints(texts: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``texts`` with the fingerprint of each text column of ``columns`` (text column -> new column).

    The text columns go; all others stay. A new column replaces one of its name.
    Equal texts have equal fingerprints. A null text counts as empty, and a text
    without words resembles only others without words. Words are split at white space,
    in lower case.
    """
    new = list(columns.values())
    kept = [c for c in texts.columns if c not in columns and c not in new]
    sources = [F.col(c).cast("string").alias(f"text {i}") for i, c in enumerate(columns)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        printer = Fingerprinter()
        for batch in small_batches(batches):
            rows = zip(*(c.to_pylist() for c in batch.columns[len(kept):]))
            found = [[printer.fingerprint(text) for text in row] for row in rows]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], *(pa.array(c, pa.string()) for c in zip(*found))],
                names=[*kept, *new])

    slim = texts.select(*[F.col(f"`{c}`") for c in kept], *sources)
    schema = texts.select(*[F.col(f"`{c}`") for c in kept], *[F.lit("").alias(c) for c in new]).schema
    for field in schema.fields:
        field.nullable = True
    return slim.mapInArrow(work, schema)


@F.pandas_udf(T.DoubleType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series([], dtype=float)
    one, other = (np.frombuffer("".join(c).encode(), np.uint8).reshape(-1, BINS) for c in (a, b))
    by_chance = 1 / len(DIGITS)
    return pd.Series(np.maximum(0.0, ((one == other).mean(axis=1) - by_chance) / (1 - by_chance)))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated Jaccard similarity, from 0 to 1, of the shingles behind two fingerprints.

    Equal fingerprints give 1. Null if either fingerprint is null.
    """
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    none = F.lit("0" * BINS)
    return F.when(a.isNotNull() & b.isNotNull(), _agreement(F.coalesce(a, none), F.coalesce(b, none)))
