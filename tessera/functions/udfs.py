"""Named SQL functions, registered once per session.

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN expr``), which
the analyzer inlines as ordinary expressions: no Python worker is involved and
the call stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str,
                          null_on_null: bool = True) -> bool:
    """Registers ``name(params) RETURNS returns RETURN body`` if no such function exists.

    With ``null_on_null`` a NULL in any argument gives NULL without running the
    body; otherwise the body sees NULLs.  Returns True when it was registered.
    """
    if spark.catalog.functionExists(name):
        return False
    if null_on_null:
        args = [p.strip().split(" ")[0] for p in params.split(",") if p.strip()]
        guard = " OR ".join(f"{a} IS NULL" for a in args)
        body = f"CASE WHEN {guard} THEN NULL ELSE {body} END"
    spark.sql(f"CREATE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return True


def register_name_functions(spark: SparkSession) -> None:
    """``display_name(s)``: first character upper-cased, rest unchanged (NULL in, NULL out).
    ``name_length(s)``: length in characters; the body itself maps NULL to NULL.
    """
    register_sql_function(spark, "display_name", "s STRING", "STRING",
                          "concat(upper(left(s, 1)), substr(s, 2))")
    register_sql_function(spark, "name_length", "s STRING", "INT", "char_length(s)", null_on_null=False)


def register_vectorized_function(spark: SparkSession, name: str, fn, returns: str) -> bool:
    """Registers a Python body as a named SQL function if absent, evaluated on Arrow batches.

    ``fn`` maps a pandas Series to a Series of the same length and sees NULLs
    as missing values.  Prefer :func:`register_sql_function` when the body can
    be written in SQL: it stays inside generated code, while this one moves
    data to a Python worker batch by batch.  Returns True when it was registered.
    """
    from pyspark.sql.functions import pandas_udf

    if spark.catalog.functionExists(name):
        return False
    spark.udf.register(name, pandas_udf(fn, returns))
    return True
