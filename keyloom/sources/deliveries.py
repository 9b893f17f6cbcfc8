"""Reading raw deliveries with their declared types.

A delivery folder holds one dataset per delivery name (``performers``,
``albums``, ``readings`` ...), by default as ``<folder>/<name>.parquet``.
Columns are selected by name and typed by the declared schema; nothing is
inferred. Any Spark source format can be used through ``fmt`` and ``options``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom import schemas


def delivery_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of one delivery inside a delivery folder."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_delivery(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read delivery ``name`` from ``folder`` with its declared schema."""
    if schema is None:
        schema = schemas.DELIVERIES[name][0]
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(delivery_path(folder, name, fmt))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def fingerprint(spark: SparkSession, folder: str, *names: str) -> str:
    """A short text that changes when the files of the deliveries ``names`` do.

    Only the files' names, sizes and times are read, one row per file.
    """
    total = 0
    for name in names:
        files = spark.read.format("binaryFile").load(delivery_path(folder, name))
        key = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        total = total * 31 + int(files.agg(F.sum(key)).first()[0] or 0)
    return f"{total % 2**64:016x}"


def performers(spark: SparkSession, folder: str) -> DataFrame:
    return read_delivery(spark, folder, "performers")


def albums(spark: SparkSession, folder: str) -> DataFrame:
    return read_delivery(spark, folder, "albums")


def countries(spark: SparkSession, folder: str) -> DataFrame:
    return read_delivery(spark, folder, "countries")


def weather_stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_delivery(spark, folder, "weather_stations")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_delivery(spark, folder, "readings")


def sky_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_delivery(spark, folder, "sky_codes")


def labor_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_delivery(spark, folder, "labor_lines")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_delivery(spark, folder, "messages")
