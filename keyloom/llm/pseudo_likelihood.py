"""Scoring documents by masked pseudo-likelihood.

Every word is predicted from the words on both sides of it, as if it were
masked. A document's score is the sum of the logarithms of these conditional
probabilities.

Two things predict a word. A window network, trained on the (left, middle, right)
classes of the whole corpus, gives the word's class, and the word's count its share
of the class. The counts of all pairs of neighbouring words then say how
often this very word follows the left one and precedes the right one. The rarer
a neighbour is, the more the network decides. A masked word's own occurrence
is taken out of the counts, so what occurs once teaches nothing about itself.

No count of a word or pair is left out, however large the corpus. Texts are numbered in
blocks of bounded size; a block's distinct words and pairs are dealt over buckets
of bounded size, where the counts of all blocks meet.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.minhash import mix
from keyloom.llm.tables import read_table
from keyloom.llm.tokens import small_batches
from keyloom.operators.staging import Staging

CLASSES = 128  # 0 stands for the text's edge
ENDINGS = 31  # classes of words without one of their own
HIDDEN = 24
# Occurrences of a neighbour at which its pair counts weigh as much as the network.
NETWORK_WEIGHT = 50.0

BLOCK_WORDS = 2_000_000
BUCKET_WORDS = 4_000_000  # running words whose distinct words and pairs share a bucket, on average

EDGE = np.uint64(xxhash.xxh64_intdigest("") | 1)  # key of a text's edge
BLOCKS = "block long, doc_ids array<long>, sizes array<int>, sequence binary, hashes binary, endings binary"


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def ending_class(word: str) -> int:
    """1 to ENDINGS, by the last two characters."""
    return 1 + zlib.crc32(word[-2:].encode("utf-8")) % ENDINGS


class Block(dict):
    """Texts as numbers of their distinct words; 0 is the edge before, between and after texts."""

    def __init__(self):
        super().__init__({"": 0})
        self.sizes: list[int] = []
        self.parts = [np.zeros(1, np.int32)]
        self.length = 0

    def __missing__(self, word: str) -> int:
        found = self[word] = len(self)
        return found

    def add(self, text: str | None) -> None:
        words = words_of(text)
        self.sizes.append(len(words))
        self.length += len(words)
        if words:
            self.parts.append(np.array([*map(self.__getitem__, words), 0], np.int32))

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sequence of numbers, and the hash and ending class of each numbered word."""
        return (np.concatenate(self.parts), np.array([*map(xxhash.xxh64_intdigest, self)], np.uint64),
                np.array([0, *map(ending_class, list(self)[1:])], np.uint8))


def number_words(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` in blocks of about BLOCK_WORDS words, with the columns BLOCKS."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        block, ids = Block(), []

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([block.sizes], pa.list_(pa.int32())),
                 *(pa.array([a.tobytes()], pa.binary()) for a in block.arrays())],
                names=["block", "doc_ids", "sizes", "sequence", "hashes", "endings"])

        for batch in small_batches(batches):
            ids += batch.column(0).to_pylist()
            for text in batch.column(1).to_pylist():
                block.add(text)
            if block.length >= BLOCK_WORDS:
                yield row()
                number, block, ids = number + 1, Block(), []
        if ids:
            yield row()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(work, BLOCKS)


def keys_of(sequence: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a block's words (odd), then of its distinct pairs (even); their counts; each place's pair."""
    pairs, pair_at, n_pairs = np.unique(
        sequence[:-1].astype(np.int64) * len(hashes) + sequence[1:], return_inverse=True, return_counts=True)
    n_words = np.bincount(sequence, minlength=len(hashes))
    n_words[0] -= 1  # one edge more than texts
    left, right = np.divmod(pairs, len(hashes))
    keys = mix(hashes[left] * np.uint64(0x9E3779B97F4A7C15) + hashes[right])
    one = np.uint64(1)
    return np.concatenate([hashes | one, keys & ~one]), np.concatenate([n_words, n_pairs]), pair_at


def bucket_order(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of ``keys`` by bucket, and where each bucket starts and ends in it."""
    bucket = ((keys >> np.uint64(1)) % np.uint64(buckets)).astype(np.int64)
    return np.argsort(bucket, kind="stable"), np.concatenate([[0], np.bincount(bucket, minlength=buckets).cumsum()])


def deal_keys(blocks: DataFrame, buckets: int, counted: bool) -> DataFrame:
    """``block``, ``bucket``, and the block's keys in that bucket, with their counts if ``counted``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            sequence, hashes = (np.frombuffer(batch.column(i)[0].as_buffer(), t)
                                for i, t in ((1, np.int32), (2, np.uint64)))
            keys, counts, _ = keys_of(sequence, hashes)
            order, starts = bucket_order(keys, buckets)
            keys, counts = keys[order], counts[order].astype(np.int32)
            for i in np.flatnonzero(np.diff(starts)).tolist():
                part = slice(starts[i], starts[i + 1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([i], pa.int64()), pa.array([keys[part].tobytes()], pa.binary()),
                     pa.array([counts[part].tobytes() if counted else b""], pa.binary())],
                    names=["block", "bucket", "keys", "counts"])

    return blocks.select("block", "sequence", "hashes").mapInArrow(
        work, "block long, bucket long, keys binary, counts binary")


def look_up(keys: np.ndarray, known: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The total of each key, 1 for those not in the sorted ``known``."""
    if not len(known):
        return np.ones(len(keys), np.int64)
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[place] == keys, totals[place], 1)


def windows(classes: np.ndarray) -> np.ndarray:
    """One number per inner place for its own class and those left and right of it."""
    return (classes[:-2] * CLASSES + classes[2:]) * CLASSES + classes[1:-1]


def classes_of(hashes: np.ndarray, endings: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Class of each word: its own for the ``frequent`` words (keys), else that of its ending."""
    classes = endings.astype(np.int64)
    keys = hashes | np.uint64(1)
    for i in np.flatnonzero(np.isin(keys, frequent)).tolist():
        if i:
            classes[i] = ENDINGS + 1 + np.flatnonzero(frequent == keys[i])[0]
    return classes


def train_network(counts: np.ndarray, hidden: int = HIDDEN, steps: int = 150, rate: float = 0.03) -> np.ndarray:
    """Log-probability of each middle class for every pair of neighbouring classes.

    ``counts`` has shape (left, right, middle). Both neighbours are embedded and
    added up, passed through a hyperbolic tangent, and a softmax layer predicts
    the middle class.
    """
    n = counts.shape[0]
    random = np.random.default_rng(1)
    shares = counts / max(1.0, counts.sum())
    pairs = shares.sum(axis=2, keepdims=True)
    middle = shares.sum(axis=(0, 1)) + 1e-9
    weights = [random.normal(0, 0.3, (n, hidden)), random.normal(0, 0.3, (n, hidden)),
               random.normal(0, 0.1, (hidden, n)), np.log(middle / middle.sum())]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]

    def predict() -> tuple[np.ndarray, np.ndarray]:
        state = np.tanh(weights[0][:, None, :] + weights[1][None, :, :])
        scores = state @ weights[2] + weights[3]
        scores -= scores.max(axis=2, keepdims=True)
        return state, scores - np.log(np.exp(scores).sum(axis=2, keepdims=True))

    for step in range(1, steps + 1):
        state, logs = predict()
        error = pairs * np.exp(logs) - shares
        back = (error @ weights[2].T) * (1 - state**2)
        gradients = [back.sum(axis=1), back.sum(axis=0),
                     state.reshape(-1, hidden).T @ error.reshape(-1, n), error.sum(axis=(0, 1))]
        for i, (gradient, (mean, square)) in enumerate(zip(gradients, moments)):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            weights[i] = weights[i] - rate * (mean / (1 - 0.9**step)) / (
                np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return predict()[1]


@dataclass(frozen=True)
class Predictor:
    """What every task needs to score a block whose words and pairs have been looked up."""

    frequent: np.ndarray  # keys of the words with a class of their own
    predictions: np.ndarray  # log-probability of the middle class, by window number
    class_counts: np.ndarray

    def score(self, sizes: np.ndarray, sequence: np.ndarray, hashes: np.ndarray, endings: np.ndarray,
              pair_at: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Summed log-probability of each text; ``totals`` are the corpus counts in the order of ``keys_of``."""
        classes = classes_of(hashes, endings, self.frequent)
        n_words, n_pairs = totals[:len(hashes)], totals[len(hashes):]
        share = np.where(classes > ENDINGS, 1.0, n_words / (self.class_counts[classes] + 1))
        network = np.exp(self.predictions[windows(classes[sequence])].astype(float)) * share[sequence[1:-1]]
        # All counts are without the masked word itself.
        pairs, seen = n_pairs[pair_at] - 1, n_words[sequence] - 1
        chance = ((pairs[:-1] + NETWORK_WEIGHT * network) / (seen[:-2] + NETWORK_WEIGHT)
                  + (pairs[1:] + NETWORK_WEIGHT * network) / (seen[2:] + NETWORK_WEIGHT)) / 2
        logs = np.log(chance[sequence[1:-1] > 0])
        return np.diff(np.concatenate([[0.0], logs.cumsum()])[np.concatenate([[0], sizes.cumsum()])])


@dataclass(frozen=True)
class LanguageModel:
    """The network's predictions, and a staged table of all words and pairs that occur more than once."""

    predictor: Predictor
    counts: DataFrame  # bucket, its sorted keys and their totals
    buckets: int


def count_keys(blocks: DataFrame, buckets: int) -> DataFrame:
    """Per bucket its keys that occur more than once, their totals, and its most frequent words.

    Further rows answer each block: the totals ``found`` for the keys that it has in the bucket.
    """

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(group["keys"]), np.uint64)
        counts = np.frombuffer(b"".join(group["counts"]), np.int32)
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
        keys = keys[starts]
        words = np.flatnonzero((keys & np.uint64(1) == 1) & (keys != EDGE))
        top = words[np.lexsort((keys[words], -totals[words]))[:CLASSES - ENDINGS - 1]]
        often = totals > 1
        known, totals_often = keys[often], totals[often]
        none = [None] * len(group)
        return pd.DataFrame({
            "bucket": group["bucket"].iloc[0], "block": pd.array([None, *group["block"]], "Int64"),
            "found": [None, *(look_up(np.frombuffer(k, np.uint64), known, totals_often).tobytes()
                              for k in group["keys"])],
            "keys": [known.tobytes(), *none], "totals": [totals_often.tobytes(), *none],
            "top": [[{"n": n, "key": k} for n, k in zip(
                totals[top].tolist(), keys[top].view(np.int64).tolist())], *none]})

    return deal_keys(blocks, buckets, True).groupBy("bucket").applyInPandas(
        merge, "bucket long, block long, found binary, keys binary, totals binary, "
               "top array<struct<n: long, key: long>>")


def train_on_blocks(blocks: DataFrame, staging: Staging) -> tuple[LanguageModel, DataFrame]:
    """Count all words, pairs and windows of ``blocks`` and fit the network to the windows.

    Also returns what ``look_up_blocks`` would find for these blocks.
    """
    length = blocks.agg(F.sum(F.length("sequence").cast("long"))).first()[0] or 0
    buckets = 1 + length // 4 // BUCKET_WORDS
    written = staging.write(count_keys(blocks, buckets), "counts")
    counts = written.where("block is null").select("bucket", "keys", "totals", "top")
    top = counts.select(F.inline("top")).orderBy(F.desc("n"), "key").limit(CLASSES - ENDINGS - 1).collect()
    frequent = np.array([r["key"] for r in top], np.int64).view(np.uint64)

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES**3, dtype=np.int64)
        for batch in small_batches(batches, 1):
            sequence, hashes, endings = (np.frombuffer(batch.column(i)[0].as_buffer(), t)
                                         for i, t in enumerate((np.int32, np.uint64, np.uint8)))
            found = windows(classes_of(hashes, endings, frequent)[sequence])
            counts += np.bincount(found[sequence[1:-1] > 0], minlength=CLASSES**3)
        seen = np.flatnonzero(counts)
        for start in range(0, len(seen), 100_000):
            part = seen[start:start + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.astype(np.int32)), pa.array(counts[part])], names=["window", "n"])

    # At most CLASSES ** 3 rows of two numbers.
    found = blocks.select("sequence", "hashes", "endings").mapInArrow(
        count_windows, "window int, n long").groupBy("window").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(CLASSES**3)
    table[found["window"].to_numpy(dtype=np.int64)] = found["n"].to_numpy()
    table = table.reshape(CLASSES, CLASSES, CLASSES)
    predictions = train_network(table).astype(np.float32).reshape(-1)
    model = LanguageModel(Predictor(frequent, predictions, table.sum(axis=(0, 1))), counts, buckets)
    return model, written.where("block is not null").select("block", "bucket", "found")


def look_up_blocks(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    """Per block and bucket, the totals ``found`` for the block's keys there."""

    def find(asked: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        known = np.frombuffer(b"".join(counts["keys"]), np.uint64)
        totals = np.frombuffer(b"".join(counts["totals"]), np.int64)
        return pd.DataFrame({"block": asked["block"], "bucket": asked["bucket"], "found": [
            look_up(np.frombuffer(k, np.uint64), known, totals).tobytes() for k in asked["keys"]]})

    return deal_keys(blocks, model.buckets, False).groupBy("bucket").cogroup(
        model.counts.select("bucket", "keys", "totals").groupBy("bucket")).applyInPandas(
        find, "block long, bucket long, found binary")


def score_blocks(blocks: DataFrame, found: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, word count and log-likelihoods of every text in ``blocks``, from the totals ``found``."""
    predictor, buckets = model.predictor, model.buckets

    def measure(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        sizes = np.asarray(row["sizes"], np.int64)
        logs = np.zeros(len(sizes))
        if sizes.any():
            sequence, hashes, endings = (np.frombuffer(row[c], t) for c, t in (
                ("sequence", np.int32), ("hashes", np.uint64), ("endings", np.uint8)))
            keys, _, pair_at = keys_of(sequence, hashes)
            totals = np.empty(len(keys), np.int64)
            totals[bucket_order(keys, buckets)[0]] = np.frombuffer(
                b"".join(found.sort_values("bucket")["found"]), np.int64)
            logs = predictor.score(sizes, sequence, hashes, endings, pair_at, totals)
        ids = pd.array([None if i is None or i != i else int(i) for i in row["doc_ids"]], "Int64")
        return pd.DataFrame({"doc_id": ids, "n_words": sizes, "log_likelihood": logs})

    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(
        measure, "doc_id long, n_words long, log_likelihood double").withColumn(
        "mean_log_likelihood", F.expr("log_likelihood / nullif(n_words, 0)"))


def train(docs: DataFrame) -> LanguageModel:
    """A model of all texts of ``docs``."""
    staging = Staging(docs.sparkSession)
    model, _ = train_on_blocks(staging.write(number_words(docs), "blocks"), staging)
    staging.drop("blocks")
    return model


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, ``n_words``, ``log_likelihood`` and its mean per word for every row of ``docs``.

    An empty or null text has no words, a log-likelihood of 0 and no mean.
    """
    blocks = Staging(docs.sparkSession).write(number_words(docs), "blocks")
    return score_blocks(blocks, look_up_blocks(blocks, model), model)


def run_pseudo_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of all of them."""
    staging = Staging(spark)
    blocks = staging.write(number_words(read_table(spark, folder, "documents")), "blocks")
    model, found = train_on_blocks(blocks, staging)
    return score_blocks(blocks, found, model)
