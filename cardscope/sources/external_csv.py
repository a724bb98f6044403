"""Headed CSV files that other programs wrote, read into typed columns by header name.

Nothing is inferred, and nothing is dropped or shifted: columns may come in any
order, further ones are ignored, and a column that is missing or a value that its
type cannot hold fails the read with a message that names the file and the column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1",
    "mode": "FAILFAST",
    # An unquoted empty field is NULL and "" an empty text: the mark for NULL must be no text that a file can hold.
    "nullValue": "\u0000",
    "emptyValue": "",
}

#: Form of whole days; some writers add midnight.
_DAY = r"^\d{4}-\d{2}-\d{2}([ T]00:00:00(\.0+)?)?$"

#: A line of whole fields: each is in quotes that close on the same line, or has none.
_FIELD = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
_WHOLE_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\r?\z"
_BLANK_LINE = r"^[\x00-\x20]+\z"


class MissingColumnError(ValueError):
    """A file lacks a column of its table."""


def _parsed(text: Column, kind: T.DataType) -> Column:
    """The text as a value of the type, or NULL when it is none.

    Whole numbers may end in ``.0``, as programs write them that hold counts as
    floating-point numbers; other fractions, and decimals with more digits than
    the type has, are not cut.
    """
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.BooleanType):
        return F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true")
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(_DAY), F.substring(text, 1, 10).try_cast(kind))
    value = text.try_cast(kind)
    if isinstance(kind, (T.IntegralType, T.DecimalType)):
        exact = text.try_cast("decimal(38,10)")
        value = exact.try_cast(kind)
        return F.when(value.cast("decimal(38,10)") == exact, value)
    return value


def _has_single_lines(spark: SparkSession, path: str) -> bool:
    """Whether every record is one line, so that many tasks can share a file.

    A text with line breaks, a stray quote, a line of blanks or mixed line ends
    leaves a file to one task, which alone can tell where its records start.
    """
    line = F.col("value")
    returns = line.endswith("\r")
    found = spark.read.option("lineSep", "\n").text(path).agg(
        F.bool_and(line.rlike(_WHOLE_LINE) & ~line.rlike(_BLANK_LINE)).alias("whole"), F.bool_and(returns).alias("all"), F.bool_or(returns).alias("any")).first()
    return bool(found["whole"]) and found["all"] == found["any"]


def read_external_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the file, or folder of files with the same header, with the columns and types of ``schema``.

    A missing column is reported at once, an unreadable value when the rows are
    read. Infinity may be spelled ``inf`` or ``Infinity``.
    """
    raw = spark.read.options(**OPTIONS | {"multiLine": str(not _has_single_lines(spark, path)).lower()}).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise MissingColumnError(f"{path}: column {', '.join(missing)} is missing")

    def column(field: T.StructField) -> Column:
        text = F.col(f"`{field.name}`")
        value = _parsed(text, field.dataType)
        says = F.concat(F.input_file_name(), F.lit(f": column {field.name} cannot hold "), F.to_json(F.struct(text.alias("value"))))
        return F.when(text.isNotNull() & value.isNull(), F.raise_error(says).cast(field.dataType)).otherwise(value).alias(field.name)

    return raw.select([column(f) for f in schema.fields])
