"""CSV inputs: typed headerless files, files with a header line, and CSV lines held as text.

Fields are split on commas with no quoting and read by position. A short
line or a non-numeric value in a numeric field fails the job instead of
loading a partial row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.functions.text import parse_list_literal

_NUMERIC_PATTERNS = {
    "int": r"\A[+-]?[0-9]+\z",
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
    "float": r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = False,
    null_value: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files into ``schema`` by position; a malformed line fails the job.

    ``header`` skips the first line of each file. ``null_value`` is the text
    that stands for null (by default an empty unquoted field; give a marker
    such as ``\\N`` to keep empty strings apart from nulls). ``multi_line``
    allows quoted values that span lines; such files are read whole by one
    task each instead of in splits.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .option("multiLine", multi_line)
        .option("columnPruning", False)  # else unread columns are not checked
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value).option("emptyValue", "")
    return reader.csv(path)


def with_file_order(df: DataFrame, name: str = "line_no") -> DataFrame:
    """Add ``name``, which orders rows as they stand in their files.

    It is (file path, start of the file split, position within the split), so
    a later line of a file sorts after an earlier one; it plays the part of a
    line number when a later line must win.
    """
    order = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    return df.withColumn(name, order)


def read_csv_with_list_column(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    list_column: str,
    null_value: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a headerless CSV whose ``list_column`` holds ``['a', 'b']`` text.

    The file is read with that column as text and the list is then parsed
    (see :func:`keyloom.functions.text.parse_list_literal`).
    """
    as_text = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name == list_column else f.dataType, True)
         for f in schema.fields]
    )
    df = read_csv(spark, path, as_text, null_value=null_value, multi_line=multi_line)
    return df.withColumn(list_column, parse_list_literal(F.col(list_column)))


def checked_field(fields: Column, index: int, type_name: str, line: Column) -> Column:
    """Field ``index`` of a split line cast to ``type_name``, failing on bad text."""
    value = fields.getItem(index)
    pattern = _NUMERIC_PATTERNS.get(type_name)
    if pattern is None:
        return value.cast(type_name)
    bad = value.isNull() | ~value.rlike(pattern)
    return F.when(
        bad,
        F.raise_error(F.concat(F.lit(f"malformed field {index} ({type_name}) in line: "),
                               F.coalesce(line, F.lit("<null>")))),
    ).otherwise(value).cast(type_name)


def parse_lines(
    lines: DataFrame,
    fields: Sequence[tuple[int, str, str]],
    line_col: str = "line",
    min_fields: int | None = None,
) -> DataFrame:
    """Split CSV text lines on commas and type fields by position.

    ``fields`` holds ``(index, name, type)``. A line with fewer than
    ``min_fields`` fields (default: one more than the largest index) fails the
    job. Other columns of ``lines`` are kept in front.
    """
    need = min_fields if min_fields is not None else max(i for i, _, _ in fields) + 1
    line = F.col(line_col)
    parts = F.split(line, ",", -1)
    short = F.size(parts) < need
    checked = F.when(
        short,
        F.raise_error(F.concat(F.lit(f"line has fewer than {need} fields: "),
                               F.coalesce(line, F.lit("<null>")))),
    ).otherwise(parts)
    keep = [c for c in lines.columns if c != line_col]
    staged = lines.select(*keep, line, checked.alias("__fields"))
    return staged.select(
        *keep, *[checked_field(F.col("__fields"), i, t, line).alias(n) for i, n, t in fields]
    )
