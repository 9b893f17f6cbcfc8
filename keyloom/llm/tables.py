"""Reading the corpus tables of a folder."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, with the columns and types it was written with."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
