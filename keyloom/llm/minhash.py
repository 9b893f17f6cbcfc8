"""Near-duplicate documents by probability MinHash over weighted five-word shingles.

Each shingle of a text sends arrivals at a rate equal to its weight to random
registers; a register keeps the shingle that arrived first. Once every register
is taken, shingles whose next arrival would come too late stop. Two texts agree
in a register with the probability Jaccard similarity of their shingles.

Bands of registers give candidate pairs, and the exact Jaccard similarity of
the shingle sets decides. In a bucket of many similar texts, each is compared
with the most central one; only texts that are not connected that way are
compared with the others: in pairs in a small bucket, block by block in a large one.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.components import connected_components
from keyloom.llm.tables import read_table
from keyloom.llm.tokens import small_batches
from keyloom.operators.staging import Staging

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 32
BAND_REGISTERS = 7  # 0.9995 of the pairs at similarity 0.8 share a band

# Buckets with more texts are compared in blocks of BLOCK_TEXTS.
SMALL_BUCKET = 40
BLOCK_TEXTS = 1000


def mix(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler(dict):
    """Sorted shingle hashes of texts; holds the hashes of the words seen so far."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found

    def shingles(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles and their counts. A text of one to four words is one shingle."""
        words = (text or "").lower().split()
        if not words:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        hashes = np.zeros(max(len(words), SHINGLE_WORDS), np.uint64)
        hashes[: len(words)] = [self[w] for w in words]
        joined = np.zeros(len(hashes) - SHINGLE_WORDS + 1, np.uint64)
        for i in range(SHINGLE_WORDS):
            joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(hashes) - SHINGLE_WORDS + 1 + i]
        return np.unique(mix(joined), return_counts=True)


def signatures(sets: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """Which shingle (32 bits of it) arrived first in each register, per text.

    A shingle that occurs n times has weight 1 + ln n.
    """
    text = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets])
    shingle = np.concatenate([s for s, _ in sets])
    weight = 1 + np.log(np.concatenate([n for _, n in sets]))
    name = shingle & np.uint64(0xFFFFFFFF)
    time = np.zeros(len(text))
    first = np.full(len(sets) * registers, np.iinfo(np.uint64).max, np.uint64)
    arrival = 0
    while len(text):
        arrival += 1
        random = mix(shingle + np.uint64(arrival * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((random >> np.uint64(11)).astype(float) + 0.5) / 2**53) / weight
        register = (mix(random) % np.uint64(registers)).astype(np.int64)
        # Positive floats sort like their bits: the time stands above the shingle's name.
        stamp = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | name
        np.minimum.at(first, text * registers + register, stamp)
        latest = first.reshape(-1, registers).max(axis=1)
        going = stamp < latest[text]
        text, shingle, weight, name, time = (a[going] for a in (text, shingle, weight, name, time))
    return (first & np.uint64(0xFFFFFFFF)).reshape(-1, registers)


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the text's shingle set, and one key per band (none without words)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in small_batches(batches, 1000):
            sets = [shingler.shingles(t) for t in batch.column(1).to_pylist()]
            filled = [i for i, (s, _) in enumerate(sets) if len(s)]
            bands: list = [[]] * len(sets)
            if filled:
                found = signatures([sets[i] for i in filled], BANDS * BAND_REGISTERS)
                keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(filled), 1))
                for part in np.moveaxis(found.reshape(-1, BANDS, BAND_REGISTERS), 2, 0):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + part)
                for i, row in zip(filled, keys.view(np.int64)):
                    bands[i] = row
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s, _ in sets], pa.binary()),
                pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "shingle_set", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id long, shingle_set binary, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id and its distinct shingles, 64 bits each, sorted, in one binary."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in small_batches(batches):
            sets = [shingler.shingles(t)[0].tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.binary())], names=["doc", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc long, shingles binary")


def similar(pairs: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose shingle sets have at least the given Jaccard similarity."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                n, m = len(x) // 8, len(y) // 8
                if min(n, m) < min_similarity * max(n, m):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(shared >= min_similarity * (n + m - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(work, "a long, b long"))


def similar_in_blocks(strays: DataFrame, members: DataFrame, sets: DataFrame,
                      min_similarity: float, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Similar pairs (a, b) that connect the ``strays`` with the ``members`` of their buckets.

    Members and strays of a bucket are each dealt over blocks of at most about
    ``block_texts``, and a task compares one block of either. Of the similar pairs, only those
    leave the task that connect texts of different components (``part``, ``stray_part``)
    and are not connected by the pairs before: no more than a task has texts.
    """
    def dealt(doc: str, size: str) -> tuple[Column, Column]:
        """The block of a text, and the numbers of all blocks."""
        blocks = F.ceil(F.col(size) / block_texts).cast("int")
        return F.pmod(F.xxhash64(doc), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))

    counts = strays.groupBy("bucket").agg(F.count("*").alias("n_strays"))
    held = members.join(counts, "bucket").select(
        "bucket", "doc", "part", dealt("doc", "size")[0].alias("block"),
        dealt("doc", "n_strays")[1].alias("stray_block")).join(sets, "doc")
    asking = strays.join(counts, "bucket").select(
        F.col("bucket").alias("asked_bucket"), F.col("stray").alias("doc"), "stray_part",
        dealt("stray", "size")[1].alias("asked_block"),
        dealt("stray", "n_strays")[0].alias("asking_block")).join(sets, "doc").select(
        "asked_bucket", "asked_block", "asking_block", "stray_part",
        F.col("doc").alias("asking"), F.col("shingles").alias("own"))

    def compare(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        leader: dict[int, int] = {}

        def part_of(part: int) -> int:
            while (above := leader.get(part, part)) != part:
                leader[part] = part = leader.get(above, above)
            return part

        if len(held) and len(asking):
            parts = held["part"].to_numpy()
            docs = held["doc"].to_numpy()
            sizes = held["shingles"].map(len).to_numpy() // 8
            names, place = np.unique(
                np.frombuffer(b"".join(held["shingles"]), np.uint64), return_inverse=True)
            starts = np.concatenate([[0], sizes.cumsum()[:-1]])
            for doc, part, shingles in zip(asking["asking"], asking["stray_part"], asking["own"]):
                own = np.frombuffer(shingles, np.uint64)
                present = np.isin(names, own, assume_unique=True)
                shared = np.add.reduceat(present[place], starts, dtype=np.int64)
                close = (shared >= min_similarity * (sizes + len(own) - shared)) & (parts != part)
                for other, other_part in zip(docs[close].tolist(), parts[close].tolist()):
                    one, two = part_of(part), part_of(other_part)
                    if one != two:
                        leader[two] = one
                        found.append((min(doc, other), max(doc, other)))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return held.groupBy("bucket", "block", "stray_block").cogroup(
        asking.groupBy("asked_bucket", "asked_block", "asking_block")).applyInPandas(
        compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id``, ``group_id`` and ``kept`` for every row of ``docs``.

    Texts whose sets of five-word shingles (lower-cased, split at white space)
    have a Jaccard similarity of at least ``min_similarity`` are linked; a group
    is what links connect, named by its smallest doc_id, which alone is kept.
    Texts with equal shingles are one class and are compared once. Texts
    without words, null ones too, form a group. A row without a doc_id joins the
    group of rows with the same shingles, and is kept if none of them has a doc_id.
    """
    staging = Staging(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = staging.write(sketch(texts), "sketches")
    classes = staging.write(sketches.groupBy("shingle_set").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "bands"))).alias("first")).select(
        "shingle_set", F.col("first.doc_id").alias("doc"), F.col("first.bands").alias("bands")), "classes")
    entries = classes.select("doc", F.explode("bands").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = staging.write(entries.join(sizes, "bucket"), "shared")
    # Written first: by its measured size, Spark can send this short list to the texts instead of shuffling those.
    candidates = staging.write(shared.groupBy("doc").agg(F.sum("size").alias("mass")), "candidates")
    sets = staging.write(
        shingle_sets(texts.join(candidates.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi")), "sets")

    # The member with the largest buckets has the most in common with the others.
    centres = shared.join(candidates, "doc").groupBy("bucket").agg(
        F.max(F.struct("mass", (-F.col("doc")).alias("least"))).alias("top")).select(
        "bucket", (-F.col("top.least")).alias("centre"))
    pairs = shared.join(centres, "bucket").where("doc <> centre").select(
        F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")).distinct()
    links = staging.write(similar(pairs, sets, min_similarity), "links")
    groups = connected_components(links, staging, "first")

    members = staging.write(shared.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select(
        "bucket", "size", "doc", F.coalesce("component", "doc").alias("part")).join(centres, "bucket"), "members")
    heads = members.where("doc = centre").select("bucket", F.col("part").alias("main"))
    strays = members.join(heads, "bucket").where("part <> main").select(
        "bucket", "size", F.col("doc").alias("stray"), F.col("part").alias("stray_part"))
    small = F.col("size") <= SMALL_BUCKET
    more = strays.where(small).drop("size").join(members.where(small), "bucket").where("part <> stray_part and doc <> centre").select(
        F.least("doc", "stray").alias("a"), F.greatest("doc", "stray").alias("b")).distinct()
    contested = strays.where(~small).select("bucket").distinct()
    blocks = similar_in_blocks(
        strays.where(~small), members.join(contested, "bucket", "left_semi"), sets, min_similarity)
    links = staging.write(links.union(similar(more, sets, min_similarity)).union(blocks), "all-links")
    groups = connected_components(links, staging, "all")
    for name in ("sets", "shared", "candidates", "members", "links"):
        staging.drop(name)
    named = classes.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select(
        "shingle_set", F.coalesce("component", "doc").alias("group_id"))
    return sketches.join(named, "shingle_set").select(
        "doc_id", "group_id", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
