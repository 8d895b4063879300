"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never send a row through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that the tagged-jobs table stores when a list has no labels.
MISSING_TAGS = "No found"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def valid_price(col: str | Column = "price") -> Column:
    """Whole-number price from raw text, or null when the text is not valid.

    Valid text is one or more ASCII digits once leading and trailing spaces
    are removed; empty strings, ``n/a`` and thousands separators are not.
    """
    t = F.trim(_c(col))
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("bigint"))


def split_list(col: str | Column, sep: str = ",", trim: bool = True) -> Column:
    """Split delimited text into a list, dropping empty elements.

    Elements are trimmed of spaces unless ``trim`` is false; order is kept;
    null text gives null.
    """
    parts = F.split(_c(col), sep)
    if trim:
        parts = F.transform(parts, lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != "")


def tag_list(col: str | Column, sep: str = "-", missing: str | None = MISSING_TAGS) -> Column:
    """Labels of a ``-``-joined tag column as a list.

    Null and the whole-value placeholder give an empty list; elements are
    kept as stored (so ``Objective-C`` becomes two elements).
    """
    c = _c(col)
    empty = F.array().cast("array<string>")
    absent = c.isNull() if missing is None else (c.isNull() | (c == missing))
    return F.when(absent, empty).otherwise(F.filter(F.split(c, sep), lambda x: x != ""))


def tag_count(col: str | Column, sep: str = "-", missing: str | None = MISSING_TAGS) -> Column:
    """Number of labels in a tag column; 0 for null or the placeholder."""
    return F.size(tag_list(col, sep, missing)).cast("int")


def has_value(col: str | Column, missing: str = MISSING_TAGS) -> Column:
    """True when a single-label column holds a real label."""
    c = _c(col)
    return c.isNotNull() & (c != missing)


def year_of(date_text: str | Column) -> Column:
    """Year from ``YYYY-MM-DD`` text: the part before the first ``-`` when
    it is exactly four ASCII digits, else null."""
    head = F.substring_index(_c(date_text), "-", 1)
    return F.when(head.rlike(r"\A[0-9]{4}\z"), head.cast("int"))


def year_text(date_text: str | Column) -> Column:
    """Text before the first ``-`` of a date; empty when the date is null."""
    return F.coalesce(F.substring_index(_c(date_text), "-", 1), F.lit(""))


LETTERS = "a-zA-Z"
SKILL_CHARS = "a-zA-Z0-9#+"


def clean_text(col: str | Column, keep: str = LETTERS) -> Column:
    """Turn every run of characters outside ``keep`` into one space, trim
    the ends and lower-case.  Null stays null."""
    return F.lower(F.trim(F.regexp_replace(_c(col), f"[^{keep}]+", " ")))


def code(col: str | Column, mapping: dict[str, int], default: int = 0) -> Column:
    """Fixed category to integer code by exact text; anything else ``default``."""
    c = _c(col)
    out = None
    for value, number in mapping.items():
        out = F.when(c == value, F.lit(number)) if out is None else out.when(c == value, F.lit(number))
    return out.otherwise(F.lit(default)).cast("int")


# Integer codes of the model targets and categorical features.
JOB_LEVEL_CODES = {"Mid senior": 1}
JOB_TYPE_CODES = {"Onsite": 2, "Remote": 1}
SEARCH_COUNTRY_CODES = {"United States": 3, "United Kingdom": 2, "Canada": 1}
