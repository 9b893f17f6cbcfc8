"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before it
kept and ``folder`` holds the corpus tables. All but the last return documents
with their columns unchanged; ``n_chars`` follows the text. ``run`` writes every
stage's result to the cluster's shared folder and reads it back for the next.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import lines, minhash, packing, repeats, toxicity
from keyloom.llm.tables import read_table
from keyloom.llm.tokens import tokenizer_path
from keyloom.operators.staging import Staging


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns as one, so that none is taken for a stage's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("document"))


def unpacked(result: DataFrame, docs: DataFrame, text: Column | None = None,
             changed: Column | None = None) -> DataFrame:
    """The columns of ``docs`` from a stage's ``result``; ``text`` and ``n_chars`` anew where ``changed``."""
    columns = {c: F.col("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns}
    if text is not None:
        columns["text"] = F.when(changed, text).otherwise(F.col("text"))
        if "n_chars" in columns:
            kind = docs.schema["n_chars"].dataType
            columns["n_chars"] = F.when(changed, F.length(text).cast(kind)).otherwise(columns["n_chars"])
    return result.select(*[column.alias(c) for c, column in columns.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose expected severity marks them as toxic."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    graded = toxicity.score(packed(docs), model)
    return unpacked(graded.where(F.col("severity") < toxicity.TOXIC_SEVERITY), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated line runs; every document stays."""
    left = lines.drop_repeated_lines(packed(docs))
    return unpacked(left, docs, F.col("text"), F.col("n_deleted") > 0)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = minhash.near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("copy"))
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that repeat across documents; every document stays.

    A character of which a cut leaves only some bytes is dropped.
    """
    cut = repeats.remove_repeats(packed(docs).withColumn("whole", F.col("text")), as_text=True)
    return unpacked(cut.withColumnRenamed("whole", "text"), docs, F.col("kept"), F.size("removed") > 0)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    staging = Staging(spark)
    docs = read_table(spark, folder, "documents")
    for place, (name, stage) in enumerate(STAGES):
        docs = staging.write(stage(spark, docs, folder), f"stage-{place}")
        if place:
            staging.drop(f"stage-{place - 1}")
    return docs
