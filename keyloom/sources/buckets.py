"""Stored tables that are joined again and again without a new shuffle.

The rows of a :class:`BucketedTable` are dealt over a fixed number of files by a hash of one
column. Spark knows this, so tables with the same number of buckets are joined and
grouped on that column where their rows lie.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyloom.sources.store import TableStore

DEFAULT_BUCKETS = 32


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table of ``store`` in ``buckets`` buckets of ``column``.

    All rows of a value share a bucket, so a column in which one value holds a large share of
    the rows should be summed up first.
    """

    store: TableStore
    name: str
    schema: T.StructType
    column: str
    buckets: int = DEFAULT_BUCKETS

    @property
    def catalog_name(self) -> str:
        """The table's name in the session's catalog, which holds how it is bucketed."""
        return f"{self.name}_{hashlib.sha1(self.store.path(self.name).encode()).hexdigest()[:12]}"

    def fill(self, rows: DataFrame) -> None:
        """Empty the table and write ``rows``, one file per bucket."""
        (rows.select(*self.schema.names).repartition(self.buckets, self.column)
         .write.format("parquet").bucketBy(self.buckets, self.column).sortBy(self.column)
         .option("path", self.store.path(self.name)).mode("overwrite").saveAsTable(self.catalog_name))

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows, with the buckets known to Spark in a new session, too."""
        if not spark.catalog.tableExists(self.catalog_name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            spark.sql(
                f"CREATE TABLE `{self.catalog_name}` ({columns}) USING parquet CLUSTERED BY (`{self.column}`) "
                f"SORTED BY (`{self.column}`) INTO {self.buckets} BUCKETS LOCATION '{self.store.path(self.name)}'")
        return spark.table(self.catalog_name)
