"""Token files: documents as lists of token ids in Parquet, in ascending doc_id order.

Ids are dictionary-encoded, doc_id and n_tokens delta-encoded, and row groups
and pages are small, with page indexes. A reader of the lengths opens only two
narrow columns; a reader of some documents only their row groups and pages.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.tables import read_table
from keyloom.llm.tokens import encoder, small_batches, tokenizer_path
from keyloom.operators.staging import Staging

END_OF_DOCUMENT = 2
SCHEMA = "doc_id long, n_tokens long, tokens array<int>"
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
}


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_tokens and tokens of ``docs`` in ascending doc_id order.

    Every document ends with one end-of-document id, so an empty or null text
    has one token. Columns other than doc_id and text are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in small_batches(batches):
            ids = [coder.encode(text) + end for text in batch.column(1).to_pylist()]
            sizes = np.array([len(i) // 4 for i in ids], dtype=np.int64)
            tokens = pa.ListArray.from_arrays(
                np.concatenate([[0], sizes.cumsum()]).astype(np.int32),
                pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), tokens], names=["doc_id", "n_tokens", "tokens"])

    placed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return placed.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, SCHEMA)


def write_token_files(coded: DataFrame, folder: str) -> None:
    """Write the result of :func:`encode_documents` to ``folder``, one file per range of ids."""
    coded.write.options(**LAYOUT).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token folder; select and filter it to read only what is needed."""
    return spark.read.schema(SCHEMA).parquet(folder)


def placed(tokens: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of a token folder, and the ``file`` and ``row`` where each document lies."""
    return tokens.select(*columns, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def read_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, n_tokens, ``start`` (the number of tokens before it in the folder), file and row.

    Only lengths are read. They are summed within each file; the files' own
    starts come from one total per file.
    """
    rows = placed(read_tokens(spark, folder), "doc_id", "n_tokens")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return rows.join(files, "file").select("doc_id", "n_tokens", start.alias("start"), "file", "row")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``ids_crc32`` of each document's tokens as little-endian 32-bit integers, and its other columns."""
    others = [c for c in tokens.columns if c != "tokens"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lists = batch.column(0)
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            ends = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(sums, pa.int64())], names=[*others, "ids_crc32"])

    schema = tokens.select(*others, F.lit(0).cast("long").alias("ids_crc32")).schema
    return tokens.select("tokens", *others).mapInArrow(check, schema)


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's tokens to token files and report, from the files, where each lies.

    Rows that repeat a doc_id, or have none, are documents of their own.
    """
    staging = Staging(spark)
    files = staging.path("tokens")
    write_token_files(
        encode_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json")),
        files)
    sums = token_checksums(placed(read_tokens(spark, files), "tokens"))
    return read_starts(spark, files).join(sums, ["file", "row"]).select("doc_id", "start", "n_tokens", "ids_crc32")
