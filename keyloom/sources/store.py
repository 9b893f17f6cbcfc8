"""A folder of keyed tables on shared storage, read and written with declared schemas.

Each table lives at ``<root>/<table>`` in one Spark source format (Parquet
by default; a connector's format and options can be passed instead). The
store gives the write semantics the jobs need:

* ``overwrite`` empties a table and fills it again, so reruns agree;
* ``create_if_absent`` makes an empty table with its schema;
* ``upsert`` merges rows into a table by key: new rows replace stored rows
  of the same key and other stored rows stay. The merged result is
  staged first, because a table cannot be rewritten from a plan that is
  still reading it. For a partitioned layout only the partitions that receive
  rows are read and rewritten (dynamic partition overwrite).

A :class:`Layout` lays rows out on write: directories for pruning, ranges of the
cluster columns over the files of a directory, and an order within files, so that
min/max statistics let a reader skip files and row groups.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.operators.checkpoint import shared_warehouse
from keyloom.operators.staging import Staging
from keyloom.operators.upsert import keyed_upsert

STORE_ROOT_CONF = "keyloom.store.root"


@dataclass(frozen=True)
class Layout:
    """How rows are placed on write.

    ``partition_by``: directory partitions (low-cardinality, never null).
    ``cluster_by``: columns by whose ranges the rows of a directory are dealt
    over its files, so that a value's rows lie in one file, or in two where a range
    ends; more only if they are too many for one task. ``sort_by``: order inside each
    file, after the partition and cluster columns; a name prefixed with ``-``
    sorts descending.
    """

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def sort_columns(self) -> list[Column]:
        return [F.desc(s[1:]) if s.startswith("-") else F.asc(s) for s in self.sort_by]


@dataclass(frozen=True)
class TableStore:
    """Tables under ``root`` in format ``fmt`` with source ``options``."""

    root: str
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def for_folder(cls, spark: SparkSession, folder: str, base: str | None = None) -> "TableStore":
        """The store that holds the tables loaded from one delivery folder.

        Its root is ``<base>/<folder name>-<hash>``, where ``base`` defaults
        to the ``keyloom.store.root`` setting, else ``<warehouse>/keyloom``.
        Each delivery folder gets its own namespace, so loads of different
        folders never mix.
        """
        if base is None:
            base = spark.conf.get(STORE_ROOT_CONF, None) or shared_warehouse(spark, STORE_ROOT_CONF) + "/keyloom"
        clean = folder.rstrip("/")
        name = clean.rsplit("/", 1)[-1] or "root"
        digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
        return cls(root=f"{base.rstrip('/')}/{name}-{digest}")

    def child(self, name: str) -> "TableStore":
        """A separate store nested under this one (another keyspace)."""
        return TableStore(root=f"{self.root.rstrip('/')}/{name}", fmt=self.fmt, options=self.options)

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def exists(self, spark: SparkSession, table: str) -> bool:
        try:
            spark.read.format(self.fmt).options(**self.options).schema("__probe INT").load(
                self.path(table)
            )
        except AnalysisException:
            return False
        return True

    def read(self, spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
        """Read ``table`` with its declared schema; columns come in schema order."""
        df = spark.read.format(self.fmt).options(**self.options).schema(schema).load(self.path(table))
        return df.select(*[f.name for f in schema.fields])

    def register_views(self, spark: SparkSession, tables: Mapping[str, T.StructType],
                       prefix: str = "") -> None:
        """Expose stored tables to Spark SQL as temporary views named ``prefix + table``."""
        for table, schema in tables.items():
            self.read(spark, table, schema).createOrReplaceTempView(prefix + table)

    def _write(self, df: DataFrame, table: str, layout: Layout | None, dynamic: bool) -> None:
        if layout is not None:
            order = [*map(F.col, (*layout.partition_by, *layout.cluster_by)), *layout.sort_columns()]
            if layout.partition_by or layout.cluster_by:
                # Each task writes one range: small directories share a task, a large one is cut
                # where its cluster columns change, or within one that is large itself.
                df = df.repartitionByRange(*order)
            df = df.sortWithinPartitions(*order)
        writer = df.write.format(self.fmt).options(**self.options).mode("overwrite")
        if layout is not None and layout.partition_by:
            writer = writer.partitionBy(*layout.partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.save(self.path(table))

    def overwrite(self, df: DataFrame, table: str, layout: Layout | None = None) -> None:
        """Empty ``table`` and write ``df`` into it."""
        self._write(df, table, layout, dynamic=False)

    def truncate(self, spark: SparkSession, table: str, schema: T.StructType) -> None:
        """Empty ``table``, keeping it readable with ``schema``."""
        self._write(spark.createDataFrame([], schema), table, None, dynamic=False)

    def create_if_absent(self, spark: SparkSession, table: str, schema: T.StructType) -> bool:
        """Create an empty ``table`` unless it exists; True when it was created."""
        if self.exists(spark, table):
            return False
        self.truncate(spark, table, schema)
        return True

    def upsert(
        self,
        spark: SparkSession,
        df: DataFrame,
        table: str,
        key: Sequence[str],
        schema: T.StructType,
        layout: Layout | None = None,
    ) -> None:
        """Merge ``df`` into ``table`` by ``key``; the new row of a key wins.

        ``df`` must hold one row per key. With a partitioned layout the
        partition columns must be determined by the key (a key never moves
        between partitions); only partitions present in ``df`` are read and
        rewritten. If writing fails, the merged rows stay in the shared folder that
        the error names.
        """
        columns = [f.name for f in schema.fields]
        df = df.select(*columns)
        if not self.exists(spark, table):
            self._write(df, table, layout, dynamic=False)
            return
        staging = Staging(spark)
        stored = self.read(spark, table, schema)
        partitioned = layout is not None and bool(layout.partition_by)
        if partitioned:
            # The new rows are used twice (which partitions they touch, and the
            # merge), so they are materialised once.
            df = staging.write(df, "new")
            parts = list(layout.partition_by)
            # One row per folder written: literals let the reader skip the other folders.
            touched = [tuple(row) for row in df.select(*parts).distinct().collect()]
            in_touched = F.lit(False)
            if len(parts) == 1:
                in_touched = F.col(parts[0]).isin([row[0] for row in touched])
            elif touched:
                in_touched = F.struct(*parts).isin([F.struct(*map(F.lit, row)) for row in touched])
                for i, part in enumerate(parts):
                    in_touched &= F.col(part).isin(sorted({row[i] for row in touched}))
            stored = stored.where(in_touched)
        merged = staging.write(keyed_upsert(stored, df, key), "merged")
        try:
            self._write(merged, table, layout, dynamic=partitioned)
        except Exception as error:
            # Spark empties an unpartitioned table before it writes it again.
            error.add_note(f"All merged rows of {table} are kept in {staging.path('merged')}")
            raise
        for name in ("new", "merged") if partitioned else ("merged",):
            staging.drop(name)
