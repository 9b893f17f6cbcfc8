"""Byte-pair encoding and decoding of whole texts by the vocabulary's own merge ranks.

A word is a doubly linked list of symbols. A priority queue holds the ranks of
the merges that neighbouring symbols allow; the lowest rank merges first, and
entries whose symbols have changed since are skipped. Decoding concatenates the
vocabulary's strings.
"""

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.tables import read_table
from keyloom.llm.tokens import TextEncoder, byte_letters, small_batches, tokenizer_path


class MergeRanks:
    """The merges of one ``tokenizers`` byte-pair vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[self.ids[left], self.ids[right]] = (rank, self.ids[left + right])
        self.joined_bytes = spec["decoder"] is not None
        strings = self.ids | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in strings.items()}

    def encode_word(self, word: str) -> list[int]:
        """Ids of one pre-token, given in byte letters."""
        if not word:
            return []
        symbols = [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.word_end]]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        merges = self.merges
        queue = []

        def offer(left: int, right: int) -> None:
            found = merges.get((symbols[left], symbols[right]))
            if found:
                heapq.heappush(queue, (found[0], left, right, found[1]))

        for left in range(n - 1):
            offer(left, left + 1)
        while queue:
            rank, left, right, merged = heapq.heappop(queue)
            pair = (symbols[left], symbols[right])
            if after[left] != right or merges.get(pair, (None,))[0] != rank:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = merged, -1
            follower = after[left] = after[right]
            if follower < n:
                before[follower] = left
                offer(left, follower)
            if before[left] >= 0:
                offer(before[left], left)
        return [s for s in symbols if s >= 0]

    def decode(self, ids: bytes) -> str:
        """Text of little-endian unsigned 32-bit ``ids``, special tokens included.

        A vocabulary with a byte-level decoder gives back the bytes of its
        strings; one without a decoder gives its strings with spaces between.
        """
        strings = map(self.strings.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())
        if not self.joined_bytes:
            return " ".join(strings)
        letters = {ord(c): b for b, c in byte_letters().items()}
        return "".join(strings).translate(letters).encode("latin-1").decode("utf-8", "replace")


_loaded: dict[str, tuple[MergeRanks, TextEncoder]] = {}


def _load(path: str) -> tuple[MergeRanks, TextEncoder]:
    if path not in _loaded:
        ranks = MergeRanks(path)
        _loaded[path] = ranks, TextEncoder(path, merge=ranks.encode_word)
    return _loaded[path]


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """Per row of ``docs``: doc_id, the text's token ids and the text they decode to.

    ``ids`` holds little-endian unsigned 32-bit integers. An empty or null text
    has no ids and decodes to an empty text; every row of ``docs`` gives one
    row, repeated ones too. Columns other than doc_id and text are ignored.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, encoder = _load(path)
        for batch in small_batches(batches):
            ids = [encoder.encode(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()),
                 pa.array([ranks.decode(i) for i in ids], pa.string())],
                names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        code, "doc_id long, ids binary, decoded string")


def run_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: its number of tokens and digests of both results."""
    coded = encode_and_decode(read_table(spark, folder, "documents"),
                              tokenizer_path("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
