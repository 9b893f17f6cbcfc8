"""Removing long passages that occur more than once, by merged Burrows-Wheeler transforms.

A byte is removed when a string of ``LENGTH`` bytes that covers it also starts
somewhere else in the corpus. Three steps find these strings:

1. *Anchors.* Every window of ``LENGTH`` bytes names the smallest hash among its
   50-byte strings. Equal windows name equal strings at equal places, so only
   windows whose anchor occurs twice can repeat. Neighbouring windows with one
   anchor form a stretch.
2. *Transforms.* Stretches with the same anchor go to the same task, each
   distinct one once with its number of copies. There, shards of them are sorted
   into Burrows-Wheeler transforms whose letters are blocks of 50 bytes. The
   transforms are merged by refining their interleaving: each pass moves every
   suffix to where the letter before it belongs, so suffixes are never sorted
   anew. After four passes, neighbours with a common prefix of 200 bytes form
   intervals, and an interval of more than one suffix is a repeated string.
   An anchor with more distinct stretches than a task can hold, such as one in a
   passage with many different surroundings, is not merged: its windows are
   counted by their hashes, spread over all tasks.
3. *Cutting.* The repeated windows of each stretch go back to all documents that
   hold it.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.minhash import mix
from keyloom.llm.tables import read_table
from keyloom.llm.tokens import small_batches
from keyloom.operators.staging import Staging

LENGTH = 200
LETTER = 50  # bytes per letter, and per anchor
TASK_BYTES = 250_000  # of distinct stretches that one task merges, on average
ANCHOR_BYTES = 1_000_000  # of one anchor's distinct stretches; with more, its windows are counted
SHARDS = 4

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Hashes:
    """Hashes of any substrings of ``data`` (bytes), equal for equal strings."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, len(data).bit_length())
        if size not in _powers:
            _powers.clear()
            _powers[size] = tuple(
                np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, b)]))
                for b in (BASE, INVERSE))
        powers, self.inverse = _powers[size]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def all(self, length: int) -> np.ndarray:
        """Of the strings of ``length`` bytes at every start."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n]) if n > 0 else self.sums[:0]


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(values)
    blocks = -(-n // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    table = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(table, axis=1).reshape(-1)
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, first and last window start, anchor hash and content hash of each stretch."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = sizes.cumsum()
    starts = ends - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    empty = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return empty, empty, empty, empty, empty
    hashes = Hashes(data)
    anchors = hashes.all(LETTER)
    places = np.arange(len(anchors), dtype=np.uint64)
    # A hash above its place: the leftmost of equal hashes is the smallest.
    named = smallest_in_windows(
        (anchors >> np.uint64(32)) << np.uint64(32) | places, LENGTH - LETTER + 1) & np.uint64(0xFFFFFFFF)
    text = np.repeat(np.arange(len(texts)), sizes)[:len(named)]
    inside = np.arange(len(named)) + LENGTH <= ends[text]
    new = np.ones(len(named), bool)
    new[1:] = (named[1:] != named[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & inside)
    breaks = np.flatnonzero(np.concatenate([new | ~inside, [True]]))
    last = breaks[np.searchsorted(breaks, first, side="right")] - 1
    of = text[first]
    content = hashes.of(first, last + LENGTH) ^ mix((last - first).astype(np.uint64) + np.uint64(1))
    return (of, first - starts[of], last - starts[of],
            anchors[named[first].astype(np.int64)].view(np.int64), content.view(np.int64))


def transform(letters: np.ndarray, after: np.ndarray, limit: int) -> np.ndarray:
    """One shard's positions in the order of their next LENGTH bytes, by prefix doubling over letters.

    ``letters`` holds the number of the letter at each position (0: the string
    ends before a whole letter), below ``limit``, and ``after`` the position one letter on.
    """
    n = len(letters)
    rank, letters_sorted = letters, 1
    while True:
        key = rank * limit + np.where(letters > 0, rank[after], 0)
        order = np.argsort(key)
        changes = np.ones(n, bool)
        changes[1:] = key[order[1:]] != key[order[:-1]]
        new = np.empty(n, np.int64)
        new[order] = changes.cumsum() - 1
        letters_sorted *= 2
        if letters_sorted * LETTER >= LENGTH or changes.all():
            return order
        rank, after = new, after[after]


def repeated_windows(strings: list[bytes], copies: np.ndarray, shards: int = SHARDS) -> tuple[np.ndarray, np.ndarray]:
    """Where 200-byte strings start that occur more than once: string numbers and places in them.

    ``copies`` says how often each string occurs. Every shard's transform is built
    on its own; then the transforms are merged.
    """
    # Each string has one more position, its end.
    sizes = np.array([len(s) + 1 for s in strings], dtype=np.int64)
    stops = sizes.cumsum()
    data = np.frombuffer(b"".join([s + b"\0" for s in strings]), np.uint8)
    n = len(data)
    string = np.repeat(np.arange(len(strings)), sizes)
    at = np.arange(n)
    whole = at + LETTER < stops[string]
    hashes = np.zeros(n, np.uint64)
    found = Hashes(data).all(LETTER)
    hashes[:len(found)] = found | np.uint64(1)
    hashes[~whole] = 0
    names, letters = np.unique(hashes, return_inverse=True)
    letters += names[0] > 0
    # A string repeats only if each of its letters does: sort no other positions.
    common = whole & (np.bincount(letters, copies[string])[letters] > 1)
    opens = common.copy()
    for letter in range(LETTER, LENGTH, LETTER):
        opens[:-letter] &= common[letter:]
        opens[-letter:] = False
    used = np.zeros(n, bool)
    for letter in range(0, LENGTH + 1, LETTER):
        used[np.flatnonzero(opens) + letter] = True
    at = np.flatnonzero(used)
    if not len(at):
        return at, at
    place = used.cumsum() - 1
    follows = common[at]
    follows[follows] = used[at[follows] + LETTER]
    letters = np.where(follows, letters[at], 0)
    after = np.arange(len(at))
    after[follows] = place[at[follows] + LETTER]
    before = np.full(len(at), -1)
    before[after[follows]] = np.flatnonzero(follows)
    string, opens = string[at], opens[at]

    cuts = np.linspace(0, len(at), shards, endpoint=False).astype(np.int64)
    cuts = np.unique([*np.searchsorted(string, string[cuts]), len(at)])
    # The interleaving starts with one shard after the other, all in one interval.
    merged = np.concatenate([
        transform(letters[a:b], after[a:b] - a, n + 1) + a
        for a, b in zip(cuts[:-1], cuts[1:])])
    interval = np.zeros(len(at), np.int64)
    ended = merged[letters[merged] == 0]
    bits = len(at).bit_length()
    for _ in range(LENGTH // LETTER):
        moved = before[merged]
        carried, moved = interval[moved >= 0], moved[moved >= 0]
        # A stable sort by letter: the place so far decides between equal letters.
        keys = np.sort(letters[moved] << bits | np.arange(len(moved)))
        order, named = keys & ((1 << bits) - 1), keys >> bits
        moved, carried = moved[order], carried[order]
        changes = np.ones(len(moved), bool)
        changes[1:] = (named[1:] != named[:-1]) | (carried[1:] != carried[:-1])
        # Positions without a whole letter come first, each in an interval of its own.
        merged = np.concatenate([ended, moved])
        interval = np.concatenate([np.arange(len(ended)), len(ended) - 1 + changes.cumsum()])
    counts = np.bincount(interval, copies[string[merged]])
    starts = np.sort(merged[opens[merged] & (counts[interval] > 1)])
    return string[starts], at[starts] - (stops - sizes)[string[starts]]


def counted_repeats(strings: DataFrame) -> DataFrame:
    """``anchor``, ``content``, ``start`` and ``end`` of what repeats in ``strings``, by counting windows.

    Windows that occur once are listed with their string; all others repeat.
    """

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column("bytes").to_pylist()
            sizes = np.array([len(t) for t in texts], dtype=np.int64)
            starts = sizes.cumsum() - sizes
            counts = sizes - LENGTH + 1
            of = np.repeat(np.arange(len(texts)), counts)
            at = np.arange(len(of)) - (counts.cumsum() - counts)[of]
            hashes = Hashes(np.frombuffer(b"".join(texts), np.uint8)).all(LENGTH)[starts[of] + at]
            rows = pa.array(of)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), *(batch.column(c).take(rows) for c in ("anchor", "content", "copies")),
                 pa.array(at.astype(np.int32))], names=["window", "anchor", "content", "copies", "at"])

    lone = strings.mapInArrow(
        list_windows, "window long, anchor long, content long, copies long, at int").groupBy("window").agg(
        F.sum("copies").alias("n"), F.min("anchor").alias("anchor"), F.min("content").alias("content"),
        F.min("at").alias("at")).where("n = 1").groupBy("anchor", "content").agg(F.sort_array(F.collect_list("at")).alias("lone"))
    # Between two lone windows, and before the first and after the last, all windows repeat.
    last = F.length("bytes") - LENGTH
    lone_at = F.coalesce("lone", F.array().cast("array<int>"))
    runs = F.arrays_zip(F.concat(F.array(F.lit(-1)), lone_at).alias("before"),
                        F.concat(lone_at, F.array(last + 1)).alias("after"))
    return strings.join(lone, ["anchor", "content"], "left").select(
        "anchor", "content", F.inline(F.filter(runs, lambda r: r["after"] - r["before"] > 1))).select(
        "anchor", "content", (F.col("before") + 1).alias("start"), (F.col("after") - 1 + LENGTH).alias("end"))


def row_key() -> Column:
    """The row's doc_id or, without one, a hash of its text: equal texts have equal repeats."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.lit("no id"), F.col("text").cast("string")))


def repeated_spans(docs: DataFrame, staging: Staging, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """Each ``row_key`` as ``doc_id`` and its ``spans``: (first byte, end) of repeated strings, unordered, overlapping."""
    texts = docs.select(row_key().alias("doc_id"), F.col("text").cast("string").cast("binary"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Some hundred bytes of numbers are held for each byte of text.
        for batch in small_batches(batches, 100, 1 << 20):
            of, first, last, anchor, content = stretches([t or b"" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)), pa.array(first.astype(np.int32)),
                 pa.array(last.astype(np.int32)), pa.array(anchor), pa.array(content)],
                names=["doc_id", "first", "last", "anchor", "content"])

    found = texts.mapInArrow(find, "doc_id long, first int, last int, anchor long, content long")
    # Written first: Spark splits a hot anchor's rows only in a join of two plain shuffles.
    shared = staging.write(
        found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    places = staging.write(found.join(shared, "anchor"), "places")
    staging.drop("anchors")
    classes = places.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "last")).alias("at"))
    wanted = classes.groupBy("at.doc_id").agg(F.collect_list(
        F.struct("anchor", "content", "copies", "at.first", "at.last")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 200):
            out = [(w["anchor"], w["content"], w["copies"], text[w["first"]:w["last"] + LENGTH])
                   for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                   for w in wanted]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["anchor", "content", "copies", "bytes"])

    strings = staging.write(
        texts.join(wanted, "doc_id").select("text", "wanted").mapInArrow(
            cut, "anchor long, content long, copies long, bytes binary"), "strings")
    sizes = staging.write(strings.groupBy("anchor").agg(F.sum(F.length("bytes")).alias("size")), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    tasks = 1 + total // TASK_BYTES
    large = sizes.where(F.col("size") > anchor_bytes).select("anchor")
    counted = None
    if not large.isEmpty():
        counted = staging.write(counted_repeats(strings.join(large, "anchor", "left_semi")), "counted")
        merged = strings.join(large, "anchor", "left_anti")
    else:
        merged = strings

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        of, starts = repeated_windows(group["bytes"].to_list(), group["copies"].to_numpy())
        new = np.ones(len(of) + 1, bool)
        new[1:-1] = (starts[1:] != starts[:-1] + 1) | (of[1:] != of[:-1])
        first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        return pd.DataFrame({
            "anchor": group["anchor"].to_numpy()[of[first]], "content": group["content"].to_numpy()[of[first]],
            "start": starts[first], "end": starts[last] + LENGTH})

    repeats = staging.write(
        merged.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task")).applyInPandas(
            merge, "anchor long, content long, start int, end int"), "repeats")
    staging.drop("strings")
    staging.drop("sizes")
    if counted is not None:
        repeats = repeats.union(counted)
    return places.join(repeats, ["anchor", "content"]).groupBy("doc_id").agg(
        F.collect_list(F.struct((F.col("first") + F.col("start")).alias("start"),
                                (F.col("first") + F.col("end")).alias("end"))).alias("spans"))


def remove_repeats(docs: DataFrame, anchor_bytes: int = ANCHOR_BYTES, as_text: bool = False) -> DataFrame:
    """``docs`` with every repeated 200-byte string cut out of its texts.

    Texts are taken as UTF-8 bytes, null ones as empty. Adds ``n_bytes``, ``removed`` (the
    maximal removed runs as start and end, in order) and ``kept``, the remaining bytes;
    columns of ``docs`` with these names are replaced. Strings are judged on
    the input, so all copies go, the first one too. With ``as_text``, kept is a text
    without the characters of which a cut leaves only some bytes. ``doc_id`` must be unique where it is not null.
    Stretches of an anchor with more than ``anchor_bytes`` are counted, not merged.
    """
    staging = Staging(docs.sparkSession)
    spans = repeated_spans(docs, staging, anchor_bytes)
    docs = docs.drop("n_bytes", "removed", "kept", "spans")
    rest = [c for c in docs.columns if c != "text"]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column("bytes").to_pylist(), batch.column("spans").to_pylist()):
                text = text or b""
                runs: list[list[int]] = []
                for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(end, runs[-1][1])
                    else:
                        runs.append([start, end])
                edges = [0, *(e for run in runs for e in run), len(text)]
                sizes.append(len(text))
                removed.append([{"start": a, "end": b} for a, b in runs])
                pieces = [text[a:b] for a, b in zip(edges[::2], edges[1::2])]
                kept.append("".join(p.decode(errors="ignore") for p in pieces) if as_text else b"".join(pieces))
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in rest), pa.array(sizes, pa.int64()),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(kept, pa.string() if as_text else pa.binary())], names=[*rest, "n_bytes", "removed", "kept"])

    joined = docs.withColumn("bytes", F.col("text").cast("string").cast("binary")).join(
        spans.withColumnRenamed("doc_id", "spans_of"), row_key() == F.col("spans_of"), "left").drop("text", "spans_of")
    schema = docs.drop("text").withColumns({
        "n_bytes": F.lit(0).cast("long"),
        "removed": F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end"))),
        "kept": F.lit("" if as_text else b"")}).schema
    return joined.mapInArrow(remove, schema)


def run_remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    cut = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select("doc_id", "n_bytes", gone.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
