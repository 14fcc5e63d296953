"""Tab-separated text with a header that gives every value back as it was written.

Inside text, a backslash, tab, line feed, carriage return and NUL are written as ``\\\\``, ``\\t``,
``\\n``, ``\\r`` and ``\\0``, and a null is ``\\N``, as databases export text tables. No quotes are
needed, each row is one line, and files can be split among tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL = "\\N"
# The backslash itself is escaped first and restored last.
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", "\0": "\\0"}
# Escaping leaves nothing to quote.
PLAIN = {"header": True, "sep": "\t", "quote": "", "escape": "", "ignoreLeadingWhiteSpace": False,
         "ignoreTrailingWhiteSpace": False}


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, code in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    def restore(part: Column) -> Column:
        for char, code in ESCAPES.items():
            part = F.replace(part, F.lit(code), F.lit(char))
        return part
    # Between two escaped backslashes every backslash begins another escape.
    return F.array_join(F.transform(F.split(text, r"\\\\", -1), restore), "\\")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, null_value: str = NULL) -> DataFrame:
    """Read text with a header under a declared schema. Lines without any visible character are skipped."""
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    rows = spark.read.schema(texts).options(**PLAIN).csv(path)
    columns = []
    for f in schema.fields:
        text = F.coalesce(F.col(f"`{f.name}`"), F.lit(""))
        value = unescaped(text) if isinstance(f.dataType, T.StringType) else text.cast(f.dataType)
        columns.append(F.when(text != null_value, value).alias(f.name))
    return rows.select(*columns)


def write_delimited(df: DataFrame, path: str, null_value: str = NULL) -> None:
    """Write text with a header; numbers in full precision, times to the microsecond."""
    texts = [escaped(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`").cast("string")
             for f in df.schema.fields]
    (df.select(*[F.coalesce(t, F.lit(null_value)).alias(c) for t, c in zip(texts, df.columns)])
       .write.mode("overwrite").options(**PLAIN, escapeQuotes=False, emptyValue="").csv(path))
