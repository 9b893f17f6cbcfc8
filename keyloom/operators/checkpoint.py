"""Reliable checkpoints in the cluster's shared checkpoint folder."""

import warnings

from pyspark.sql import DataFrame, SparkSession


def shared_warehouse(spark: SparkSession, setting: str) -> str:
    """The warehouse folder, as the default of ``setting``.

    On a cluster all machines must share it. A ``file:`` folder may be a mounted one that they
    do share, so it is used, with a warning that names the setting.
    """
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if folder.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        warnings.warn(f"all machines must share the warehouse {folder}; if they do not, set {setting} to a folder "
                      "that they share", stacklevel=2)
    return folder


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed.

    When neither is set, a ``_checkpoints`` folder under the shared warehouse is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = shared_warehouse(spark, "spark.checkpoint.dir") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read more than once and must not change between
    reads, or where a table is rewritten from data read out of it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
