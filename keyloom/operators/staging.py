"""Intermediate tables written once to the cluster's shared folder and read back.

A staged table is compressed Parquet in the session's checkpoint folder. It cuts
the lineage of a result that is read several times, survives lost executors,
and takes far less room than a checkpoint, which holds uncompressed rows.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators.checkpoint import checkpoint_dir


class Staging:
    """A new folder for the intermediate tables of one job.

    ``write`` materialises a DataFrame and returns it read back. ``drop``
    removes a table that this object wrote and that nothing will read again;
    tables that the job's result still reads are left to the checkpoint
    folder's own clean-up.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/staged-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        if name in self._written:
            raise ValueError(f"staged table {name!r} exists already")
        df.write.option("compression", "zstd").parquet(self.path(name))
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        if name not in self._written:
            raise ValueError(f"{name!r} was not written here")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._written.remove(name)

    def keep_only(self, *names: str) -> None:
        """Drop all other tables written here."""
        for name in self._written - set(names):
            self.drop(name)
