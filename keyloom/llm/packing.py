"""Packing tokenised documents into training sequences of equal cost.

Attention within a document costs time linear plus quadratic in its length.
Documents go, longest first, to the cheapest sequence that still has room for
them, so that sequences cost about the same to train on.

Each task packs its documents in groups of about ``GROUP_TOKENS`` tokens as it
reads them: nothing is shuffled, and memory does not depend on the input. The
sequences of a group have exactly the room that its tokens need: full ones, and
a rest split into powers of two. None is padded.
"""

import math
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.tables import read_table
from keyloom.llm.tokens import encoder, small_batches, tokenizer_path

END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096
GROUP_TOKENS = 2_000_000

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


def rooms(tokens: int, capacity: int) -> list[int]:
    """Sizes of the sequences that hold ``tokens`` exactly: full ones, then powers of two."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [
        1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS, linear: float = 1.0,
         quadratic: float = 1 / 2048) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that place every token once.

    Documents are taken longest first (ties: in order). Each goes to the
    sequence of lowest cost with room for it. One that fits nowhere is cut: the
    cheapest sequence with any room is filled, and the rest waits its turn.
    """
    room = np.array(rooms(sum(lengths), capacity), dtype=np.int64)
    used, cost = np.zeros(len(room), dtype=np.int64), np.zeros(len(room))
    waiting = [(-min(n - at, capacity), doc, at)
               for doc, n in enumerate(lengths) for at in range(0, n, capacity)]
    heapify(waiting)
    pieces = []
    while waiting:
        size, doc, start = heappop(waiting)
        size = -size
        fits = np.where(room >= size, cost, math.inf)
        best = int(fits.argmin())
        if fits[best] == math.inf:
            best = int(np.where(room > 0, cost, math.inf).argmin())
            heappush(waiting, (int(room[best]) - size, doc, start + int(room[best])))
            size = int(room[best])
        pieces.append((doc, start, size, best, int(used[best])))
        room[best] -= size
        used[best] += size
        cost[best] += linear * size + quadratic * size * size
    return pieces


def pack_documents(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    Returns a row per piece: which tokens of the document it holds (``start``,
    ``length`` of ``doc_tokens``), where they lie (``sequence_id``, ``offset``)
    and the ``ids`` themselves as little-endian unsigned 32-bit integers. Every
    document ends with one end-of-document id, so an empty or null text is one
    token. Rows that repeat a doc_id are packed as documents of their own.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        names: list = []
        coded: list[bytes] = []
        tokens = 0

        def packed() -> pa.RecordBatch:
            rows = pack([len(ids) // 4 for ids in coded], capacity)
            doc, start, size, at, offset = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            return pa.RecordBatch.from_arrays([
                pa.array([names[d] for d in doc.tolist()], pa.int64()), pa.array(start), pa.array(size),
                pa.array([len(coded[d]) // 4 for d in doc.tolist()], pa.int64()),
                pa.array(at + sequence), pa.array(offset),
                pa.array([coded[d][4 * s:4 * (s + n)] for d, s, n, _, _ in rows], pa.binary()),
            ], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in small_batches(batches):
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                names.append(name)
                coded.append(encode(text) + end)
                tokens += len(coded[-1]) // 4
                if tokens >= group_tokens:
                    yield packed()
                    sequence += len(rooms(tokens, capacity))
                    names, coded, tokens = [], [], 0
        if names:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        place, PIECES)


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of 4096 tokens, with a checksum of each piece."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
