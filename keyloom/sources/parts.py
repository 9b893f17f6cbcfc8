"""Stored tables that are changed in place, one part at a time.

A :class:`PartedTable` deals its rows over a fixed number of directories by a hash of
their key. A change reads and rewrites only the directories that hold a
key concerned; all other files stay as they are. A lookup by key reads one directory.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.operators.staging import Staging
from keyloom.operators.upsert import partial_upsert
from keyloom.sources.store import TableStore

PART = "key_part"
# Enough that a part of the largest table fits a few tasks; a table keeps its number.
DEFAULT_PARTS = 32


@dataclass(frozen=True)
class PartedTable:
    """A keyed table of ``store`` that is cut into ``parts`` directories.

    ``key`` names one row; its columns are never null. ``placed_by``, the whole key by
    default, chooses the directory, so that all rows with the same values there lie
    together. Rows are sorted by the key within files, and a directory that is too large
    for one task is cut by the key as well.
    """

    store: TableStore
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    placed_by: tuple[str, ...] = ()
    parts: int = DEFAULT_PARTS

    def part(self, *values: Column) -> Column:
        """The directory of the rows with these values in ``placed_by``."""
        return F.pmod(F.xxhash64(*values), F.lit(self.parts)).cast("int")

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PART, self.part(*[F.col(c) for c in self.placed_by or self.key]))

    def _stored(self, spark: SparkSession) -> DataFrame:
        if not self.store.exists(spark, self.name):
            return spark.createDataFrame([], self._stored_schema())
        return self.store.read(spark, self.name, self._stored_schema()).where(F.col(self.key[0]).isNotNull())

    def _stored_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(PART, T.IntegerType())])

    def _write(self, rows: DataFrame, mode: str) -> None:
        order = [PART, *self.key]
        (rows.select(*self._stored_schema().names).repartitionByRange(*order).sortWithinPartitions(*order)
         .write.format(self.store.fmt).options(**self.store.options).option("partitionOverwriteMode", mode)
         .partitionBy(PART).mode("overwrite").save(self.store.path(self.name)))

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows, in the declared columns. An absent table is empty."""
        return self._stored(spark).select(*self.schema.names)

    def lookup(self, spark: SparkSession, *values) -> DataFrame:
        """The rows with these values in ``placed_by``: one directory is read."""
        columns = self.placed_by or self.key
        found = self._stored(spark).where(F.col(PART) == self.part(*map(F.lit, values)))
        for column, value in zip(columns, values, strict=True):
            found = found.where(F.col(column) == F.lit(value))
        return found.select(*self.schema.names)

    def fetch(self, spark: SparkSession, keys: DataFrame) -> DataFrame:
        """The rows whose key is in ``keys``; only directories that can hold one are read."""
        keys = self._placed(keys.select(*self.key))
        touched = [row[0] for row in keys.select(PART).distinct().collect()]  # one number per directory at most
        return self._stored(spark).where(F.col(PART).isin(touched)).join(
            keys.drop(PART), list(self.key), "left_semi").select(*self.schema.names)

    def fill(self, rows: DataFrame) -> None:
        """Empty the table and write ``rows``, one per key."""
        self._write(self._placed(rows), "static")

    def replace(self, spark: SparkSession, gone: DataFrame, new: DataFrame) -> None:
        """Delete the rows whose key is in ``gone`` and upsert ``new``, one row per key.

        Only directories that hold such a key are read and rewritten. Running it again
        changes no row, also if the first run was cut off.
        """
        staging = Staging(spark)
        new = staging.write(self._placed(new.select(*self.schema.names)), "new")
        keys = staging.write(
            self._placed(gone.select(*self.key)).union(new.select(*self.key, PART)).distinct(), "keys")
        touched = [row[0] for row in keys.select(PART).distinct().collect()]
        if touched:
            kept = self._stored(spark).where(F.col(PART).isin(touched)).join(
                keys.drop(PART), list(self.key), "left_anti")
            # Spark replaces only directories that get rows, so each gets one that holds nothing.
            blank = spark.createDataFrame([(part,) for part in touched], f"{PART} int")
            rows = staging.write(kept.unionByName(new).unionByName(blank, allowMissingColumns=True), "rows")
            self._write(rows, "dynamic")
            staging.drop("rows")
        staging.drop("keys")
        staging.drop("new")

    def patch(self, spark: SparkSession, changes: DataFrame, columns: Sequence[str]) -> None:
        """Set only ``columns`` of the keys in ``changes``; a new key gets nulls elsewhere.

        Directories in which this changes no value keep their files.
        """
        staging = Staging(spark)
        changes = staging.write(changes.select(*self.key, *columns), "changes")
        old = self.fetch(spark, changes)
        changed = staging.write(partial_upsert(old, changes, self.key, columns).exceptAll(old), "changed")
        self.replace(spark, changed, changed)
        staging.drop("changed")
        staging.drop("changes")

    def changed_keys(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        """Keys that ``rows`` and the stored table don't hold with the same values.

        Only keys and digests of the rows are compared.
        """
        def digests(table: DataFrame, name: str) -> DataFrame:
            values = F.to_json(F.struct(*self.schema.names), {"ignoreNullFields": "false"})
            return table.select(*self.key, F.xxhash64(values).alias(name))

        both = digests(self.read(spark), "stored").join(digests(rows, "given"), list(self.key), "full_outer")
        return both.where(~F.col("stored").eqNullSafe(F.col("given"))).select(*self.key)


def when_changed(spark: SparkSession, store: TableStore, name: str, state: str, work) -> None:
    """Run ``work`` unless it has already run to its end for ``state``, which is kept as table ``name``."""
    schema = "state string"
    if store.exists(spark, name):
        done = store.read(spark, name, T.StructType.fromDDL(schema)).first()
        if done and done["state"] == state:
            return
    work()
    store.overwrite(spark.createDataFrame([(state,)], schema), name)
