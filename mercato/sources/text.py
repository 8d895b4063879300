"""Plain-text sources and sinks.

Key/value text is the hand-over format between job stages:
``k1,k2,...<TAB>v1,...`` with each side written as one CSV record, so a key
that holds a comma or a quote is quoted; tabs, line breaks and backslashes are
written as marks.  All text reads back unchanged; nulls are written as ``\\N``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for a null field (the usual convention of text tables).
NULL_MARK = "\\N"
# Marks in written text.  Backslashes are marked first and read back last.
MARKS = {"\\": "\\s", "\t": "\\t", "\n": "\\n", "\r": "\\r"}
# Reading options matching :func:`_field`: doubled quotes inside quoted
# fields, NULL_MARK is null, a quoted empty field is "".
_CSV_OPTS = {"quote": '"', "escape": '"', "nullValue": NULL_MARK, "emptyValue": "",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of the text files under ``path``."""
    return spark.read.text(path)


def _field(col: str) -> Column:
    """One CSV field: null as NULL_MARK, quoted (inner quotes doubled) when
    it is empty or holds a separator, quote or edge blank."""
    v = F.col(col).cast("string")
    for char, mark in MARKS.items():
        v = F.replace(v, F.lit(char), F.lit(mark))
    needs_quotes = (v == "") | v.rlike('[,"]|^\\s|\\s$')
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.isNull(), F.lit(NULL_MARK)).when(needs_quotes, quoted).otherwise(v)


def _record(cols: Sequence[str]) -> Column:
    return F.concat_ws(",", *[_field(c) for c in cols])


def _unmarked(side: str, schema: T.StructType) -> list[Column]:
    """The fields of one side, with marks in text turned back."""
    out = []
    for f in schema.fields:
        v = F.col(side)[f.name]
        for char, mark in reversed(MARKS.items()) if isinstance(f.dataType, T.StringType) else ():
            v = F.replace(v, F.lit(mark), F.lit(char))
        out.append(v.alias(f.name))
    return out


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def key_value_lines(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Render rows as ``keys<TAB>values`` text lines (column ``value``)."""
    return df.select(F.concat(_record(keys), F.lit("\t"), _record(values)).alias("value"))


def write_key_values(df: DataFrame, keys: Sequence[str], values: Sequence[str], path: str,
                     sort: bool = True) -> None:
    """Write key/value text to the new location ``path``, ordered by the
    keys when ``sort`` is set.

    The ordering is a range-partitioned sort, so part files are in key
    order and no single task sorts everything.
    """
    out = df.orderBy(*keys) if sort else df
    key_value_lines(out, keys, values).write.text(path)


def read_key_values(spark: SparkSession, path: str, key_schema: T.StructType,
                    value_schema: T.StructType) -> DataFrame:
    """Read key/value text back into typed columns."""
    lines = spark.read.text(path)
    # The last tab parts key and value, whatever other characters the key holds.
    value_part = F.substring_index("value", "\t", -1)
    key_part = F.left("value", F.length("value") - F.length(value_part) - 1)
    key_ddl = _ddl(key_schema)
    value_ddl = _ddl(value_schema)
    parsed = lines.select(
        F.from_csv(key_part, key_ddl, _CSV_OPTS).alias("k"),
        F.from_csv(value_part, value_ddl, _CSV_OPTS).alias("v"),
    )
    return parsed.select(*_unmarked("k", key_schema), *_unmarked("v", value_schema))


def write_tuples(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write one ``(key,value)`` line per row."""
    df.select(F.format_string("(%s,%s)", F.col(key), F.col(value)).alias("value")) \
        .write.text(path)
