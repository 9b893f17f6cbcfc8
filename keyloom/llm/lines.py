"""Deleting later copies of repeated runs of lines.

Every text is a sequence of line ids. Prefix doubling sorts the suffixes of all
sequences by their first 1, 2, 3, ... lines: a suffix's rank by n lines comes from two
ranks by fewer lines, its own and that of the suffix where those lines end.
Suffixes of the same rank are one interval of the suffix array with a common prefix of
n lines, and all but the first copy one another.

A run is deleted if it has enough words, and every line that counts has one. So each line of a
longer run also lies in a repeated run of as many lines as words are needed, and the
suffixes need no further sorting: the neighbouring lines found make up the maximal runs,
whatever their length. Lines that occur once in the corpus end every run, and
only the stretches between them are sorted. Only built-in functions run on the rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.tables import read_table
from keyloom.operators.staging import Staging

# A repeated run is deleted when it has at least so many words: a short line that
# recurs by chance stays, unless the lines around it recur with it.
MIN_WORDS = 3


def lines_of(text: str | Column) -> Column:
    """The lines of a text. Blank lines belong to the line before them; those at the start stand alone."""
    return F.split(text, r"\n(?=[^\S\n]*\S)")


def sorted_further(blocks: DataFrame, more: DataFrame, length: int, staging: Staging, name: str) -> DataFrame:
    """Suffixes sorted by their first ``length`` lines and as many as ``more`` is sorted by.

    Both have doc_id, line, rank and n_words. Suffixes whose run of so many lines
    occurs once, or ends before, are left out. ``first`` is the run's first copy.
    """
    later = more.select(
        "doc_id", (F.col("line") - length).alias("line"), F.col("rank").alias("next"),
        F.col("n_words").alias("more_words"))
    # Written first: Spark splits a hot run's rows only in a join of two plain shuffles.
    pairs = staging.write(blocks.select("doc_id", "line", "rank", "n_words").join(later, ["doc_id", "line"]).select(
        "doc_id", "line", "rank", "next", (F.col("n_words") + F.col("more_words")).alias("n_words")), f"pairs-{name}")
    repeated = staging.write(pairs.groupBy("rank", "next").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "line")).alias("first")).where("n > 1").drop("n"),
        f"repeated-{name}")
    # These numbers rise from range to range and within each: they are ranks with gaps.
    ranks = staging.write(repeated.repartitionByRange("rank", "next").sortWithinPartitions("rank", "next").withColumn(
        "new_rank", F.monotonically_increasing_id()), f"ranks-{name}")
    return pairs.join(ranks, ["rank", "next"]).select(
        "doc_id", "line", F.col("new_rank").alias("rank"), "n_words", "first")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of every maximal run of lines that copy an earlier run.

    Lines count from 0 as in :func:`lines_of`, and the end is included. An earlier
    run is one in a document of smaller doc_id, or further up. Every line found lies
    in a run with an earlier copy and at least ``min_words`` words.
    """
    staging = Staging(docs.sparkSession)
    lines = docs.select("doc_id", F.posexplode(lines_of("text")).alias("line", "words")).select(
        "doc_id", "line", F.btrim("words", F.lit(" \t\n\x0b\f\r")).alias("words")).where("words <> ''").select(
        "doc_id", "line", F.xxhash64("words").alias("rank"), F.size(F.split("words", r"\s+")).alias("n_words"))
    lines = staging.write(lines, "lines")
    common = staging.write(lines.groupBy("rank").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "line")).alias("first")).where("n > 1").drop("n"), "common")
    blocks = {1: staging.write(lines.join(common, "rank"), "sorted-1")}
    found = None
    for length in range(1, min_words + 1):
        if length > 1:
            half = 1 << (length - 1).bit_length() - 1  # the greatest power of two below it
            blocks[length] = staging.write(
                sorted_further(blocks[half], blocks[length - half], half, staging, str(length)), f"sorted-{length}")
        copies = blocks[length].where(
            (F.col("n_words") >= min_words) & (F.struct("doc_id", "line") > F.col("first"))).select(
            "doc_id", F.explode(F.sequence("line", F.col("line") + length - 1)).alias("line"))
        found = copies if found is None else found.union(copies)
    in_order = Window.partitionBy("doc_id").orderBy("line")
    runs = staging.write(found.distinct().withColumn("run", F.col("line") - F.row_number().over(in_order)).groupBy(
        "doc_id", "run").agg(F.min("line").alias("start"), F.max("line").alias("end")).drop("run"), "runs")
    staging.keep_only("runs")
    return runs


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``.

    All columns and rows stay; ``n_deleted`` is added (or replaced): the lines
    deleted from the text, each with the blank lines after it. A text that is left without
    words becomes empty. A null text stays null. Rows that repeat a doc_id
    must be equal; they are changed alike. Rows without a doc_id stay as they are.
    """
    # They grow with the corpus, so they are merged with it, never broadcast, at every size.
    runs = repeated_runs(docs.select("doc_id", F.col("text").cast("string")), min_words).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("repeated runs")).hint("merge")
    kept = F.filter(lines_of("text"), lambda line, i: ~F.exists(
        "repeated runs", lambda run: i.between(run["start"], run["end"])))
    left = F.array_join(kept, "\n")
    n_deleted = F.aggregate("repeated runs", F.lit(0), lambda n, run: n + run["end"] - run["start"] + 1)
    changed = F.col("repeated runs").isNotNull()
    return docs.drop("n_deleted").join(runs, "doc_id", "left").withColumns({
        "text": F.when(changed, F.when(left.rlike(r"\S"), left).otherwise("")).otherwise(F.col("text")),
        "n_deleted": F.when(changed, n_deleted).otherwise(0)}).drop("repeated runs")


def run_drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the later copies of repeated line runs."""
    return drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
