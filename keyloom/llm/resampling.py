"""Drawing the documents that resemble a target distribution, by hashed n-gram features.

The features of a text are its runs of one or more words, each hashed by the
CRC-32 of its bytes. A text is scanned once, keeping the running CRC after each
word. The CRC of any run then follows from two of them: a prefix shifted by
the run's length cancels, over GF(2), what came before the run.

A bucket of features gains what it is more frequent in the target than in the
corpus. A document's weight is its features' mean gain. Documents are drawn
without replacement, in proportion to the exponential of their weights: each gets
a random bonus (a Gumbel variable derived from its id), and the best scores win.
"""

import hashlib
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.tables import read_table
from keyloom.llm.tokens import small_batches
from keyloom.operators.staging import Staging

# Words are made of digits, letters a to z and all bytes of other scripts; A to Z are
# lowered, and every other byte separates words.
WORD_BYTES = bytes(
    b if chr(b).isdigit() or chr(b).islower() or b >= 0x80 else b + 32 if chr(b).isupper() else 0x20
    for b in range(0x80)) + bytes(range(0x80, 0x100))
SPACE = zlib.crc32(b" ")


@dataclass(frozen=True)
class Settings:
    """What counts as a feature, and how many documents are drawn."""

    longest: int = 2        # words of the longest run
    buckets: int = 10_000   # features share so many gains
    percent: int = 25       # of the documents that can be drawn
    least_words: int = 20   # shorter documents are never drawn
    seed: int = 7
    unit: int = 1000        # gains and scores are counted in whole parts of 1 / unit


def byte_tables(bits: np.ndarray) -> np.ndarray:
    """A linear map of 32 bits, given by the images of the bits, as a table per byte."""
    tables = np.zeros((4, 256), np.uint32)
    for bit, image in enumerate(bits):
        tables[bit // 8, np.arange(256) >> bit % 8 & 1 == 1] ^= image
    return tables


def mapped(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255]
            ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24])


BITS = np.uint32(1) << np.arange(32, dtype=np.uint32)


@cache
def shift_tables(power: int) -> np.ndarray:
    """What 2 ** ``power`` more bytes make of a CRC that was there before them."""
    if power:
        half = shift_tables(power - 1)
        return byte_tables(mapped(half, mapped(half, BITS)))
    return byte_tables(np.array([zlib.crc32(b"\0", int(b)) ^ zlib.crc32(b"\0") for b in BITS], np.uint32))


@cache
def short_shifts() -> np.ndarray:
    """The tables of 0 to 63 more bytes, one after another: most runs are no longer."""
    images = [BITS]
    for _ in range(63):
        images.append(mapped(shift_tables(0), images[-1]))
    return np.stack([byte_tables(bits) for bits in images]).ravel()


def shifted(crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each CRC's share in the CRC of a text that goes on for so many bytes."""
    tables, at = short_shifts(), (sizes & 63) << 10
    crcs = (tables[at | crcs & 255] ^ tables[at + 256 | crcs >> 8 & 255]
            ^ tables[at + 512 | crcs >> 16 & 255] ^ tables[at + 768 | crcs >> 24])
    for power in range(6, int(sizes.max(initial=0)).bit_length()):
        now = np.flatnonzero(sizes >> power & 1)
        crcs[now] = mapped(shift_tables(power), crcs[now])
    return crcs


def run_crcs(texts: list[str | None], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and per run of 1 to ``longest`` words its text's place and its CRC-32.

    A run is its words' lower-cased bytes, joined by one space.
    """
    words = [(text or "").encode().translate(WORD_BYTES).split() for text in texts]
    n_words = np.array([len(w) for w in words], np.int64)
    total = int(n_words.sum())
    # The texts are scanned as one stream, in which a space stands before every word.
    crc, crc32 = 0, zlib.crc32
    after = np.array([0, *[crc := crc32(b" " + word, crc) for word in chain.from_iterable(words)]], np.uint32)
    sizes = np.fromiter(map(len, chain.from_iterable(words)), np.int64, total)
    before = shifted(after[:-1], np.ones(total, np.int64)) ^ np.uint32(SPACE)
    ends = (sizes + 1).cumsum()
    text = np.repeat(np.arange(len(texts)), n_words)
    places, crcs = [], []
    for n in range(1, longest + 1):
        first = np.arange(max(0, total - n + 1))
        first = first[text[first] == text[first + n - 1]]
        last = first + n - 1
        places.append(text[first])
        crcs.append(after[last + 1] ^ shifted(before[first], ends[last] - ends[first] + sizes[first]))
    return n_words, np.concatenate(places), np.concatenate(crcs)


def bucket_counts(docs: DataFrame, settings: Settings) -> np.ndarray:
    """Features per bucket over all texts. Every task sums its own before they meet."""
    buckets = settings.buckets

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in small_batches(batches):
            crcs = run_crcs(batch.column(0).to_pylist(), settings.longest)[2]
            found += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
        filled = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(found[filled])], names=["bucket", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray, unit: int) -> np.ndarray:
    """Per bucket, the logarithm of its share in the target over that in the corpus."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(unit * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
        for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def random_bonus(doc_id: int | None, settings: Settings) -> int:
    """A Gumbel variable that depends on the id and the seed alone."""
    name = f"{settings.seed}:{'' if doc_id is None else doc_id}"
    drawn = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
    return math.floor(-settings.unit * math.log(-math.log((drawn + 0.5) / 2**32)))


def score(docs: DataFrame, gains: np.ndarray, settings: Settings) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n_words, places, crcs = run_crcs(batch.column(1).to_pylist(), settings.longest)
            n_features = np.bincount(places, minlength=batch.num_rows)
            # Sums of whole numbers far below 2 ** 53 are exact in doubles.
            sums = np.bincount(places, gains[crcs % np.uint32(len(gains))], batch.num_rows).astype(np.int64)
            weights = sums // np.maximum(n_features, 1)
            bonus = np.array([random_bonus(i, settings) for i in batch.column(0).to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (n_words, n_features, weights, weights + bonus))],
                names=["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id long, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and ``rank`` among the drawn ones.

    ``docs`` has doc_id and text, ``target`` text; other columns are ignored. Of
    the documents with enough words, the given percentage (rounded down) with the
    greatest scores is drawn; rank is null for the others. Ties go to the
    smaller doc_id. A null or empty text has no features and the weight 0. An
    empty target gives gains by rarity alone. Rows that repeat a doc_id share their
    random bonus; a null doc_id has one of its own.
    """
    staging = Staging(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, settings), bucket_counts(target, settings), settings.unit)
    scored = staging.write(
        score(docs, gains, settings).withColumn("short", F.col("n_words") < settings.least_words), "scored")
    order = [F.col("short"), F.desc("score"), F.col("doc_id")]
    staging.write(scored.repartitionByRange(*order).sortWithinPartitions(*order), "sorted")
    rows = docs.sparkSession.read.schema(scored.schema).parquet(staging.path("sorted")).select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    # A rank is a row's place in its file after the rows of the files before it.
    files = rows.groupBy("file").agg(
        F.count("*").alias("n"), F.min(F.struct("short", -F.col("score"), "doc_id")).alias("first"))
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    can_draw = scored.where("not short").count()
    rank = F.col("before") + F.col("row") + 1
    return rows.join(F.broadcast(files), "file").select(  # one row per shuffle partition
        "doc_id", "n_features", "weight", "score",
        F.when(rank <= settings.percent * can_draw // 100, rank).alias("rank"))


def run_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents so that they resemble the benchmark's texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
