"""SQL functions callable from ``spark.sql``.

They are SQL-bodied temporary functions (``CREATE TEMPORARY FUNCTION ...
RETURN <expression>``): Catalyst inlines the body into the plan, so they
are as fast as writing the expression by hand and no row goes through
Python.  All of them are null-safe.

A SQL function cannot sit directly inside a generator such as
``explode``; project it in a subquery first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Placeholder the tagged-jobs table stores when a list has no labels.
_MISSING = "No found"

FUNCTIONS = {
    # Case-insensitive substring test; false when either side is null.
    "contains_ci": (
        "s STRING, needle STRING", "BOOLEAN",
        "coalesce(contains(lower(s), lower(needle)), false)"),
    # Labels of a '-'-joined tag column; empty for null or the placeholder.
    "split_tags": (
        "s STRING", "ARRAY<STRING>",
        f"CASE WHEN s IS NULL OR s = '{_MISSING}' THEN array() "
        "ELSE filter(split(s, '-'), x -> x <> '') END"),
    # Number of labels in a tag column.
    "count_tags": (
        "s STRING", "INT",
        f"CASE WHEN s IS NULL OR s = '{_MISSING}' THEN 0 "
        "ELSE size(filter(split(s, '-'), x -> x <> '')) END"),
    # Teamwork among the soft skills, and both Python and Java (substrings,
    # so JavaScript counts as Java) among the programming languages.
    "wants_teamwork_python_java": (
        "soft_skills STRING, languages STRING", "BOOLEAN",
        "coalesce(contains(soft_skills, 'Teamwork') AND contains(languages, 'Python') "
        "AND contains(languages, 'Java'), false)"),
    # A job in the given city that asks for some academic degree.
    "in_city_with_degree": (
        "city STRING, degree STRING, wanted STRING", "BOOLEAN",
        f"coalesce(city = wanted AND degree IS NOT NULL AND degree <> '{_MISSING}', false)"),
}


def register_functions(spark: SparkSession) -> None:
    """Create (or replace) every function of :data:`FUNCTIONS` in the session."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_python_function(spark: SparkSession, name: str, fn: Callable, return_type: DataType | str) -> None:
    """Make a user's own Python function callable from SQL as ``name``.

    Rows reach Python in Arrow batches.  This is the slow path, meant for
    logic that has no SQL form; none of the library's own jobs use it.
    """
    spark.udf.register(name, F.udf(fn, return_type, useArrow=True))
