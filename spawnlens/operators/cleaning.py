"""Row-wise cleaning operators: names, identifiers, conditional assignment, null filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spawnlens.functions import text


def strip_whitespace(df: DataFrame, cols: list[str]) -> DataFrame:
    """Trim leading and trailing Unicode white space from the named text columns."""
    return df.withColumns({c: text.strip_whitespace(F.col(c)) for c in cols})


def full_name(df: DataFrame, first: str = "strFirstName", last: str = "strLastName", out: str = "strFullName") -> DataFrame:
    """Add ``out``: first and last name joined by a space, null if either is null. Trim the names first."""
    return df.withColumn(out, text.full_name(F.col(first), F.col(last)))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def strip_guid_braces(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Remove ``{`` and ``}`` from the named columns, by default every text column."""
    cols = string_columns(df) if cols is None else cols
    return df.withColumns({c: text.strip_braces(F.col(c)) for c in cols})


def assign_where(df: DataFrame, target: str, rules: list[tuple[Column, Column]]) -> DataFrame:
    """Set ``target`` to a rule's value where its condition holds; later rules win.

    Rows matching no rule keep their value, or get null in a new column.
    """
    result = F.col(target) if target in df.columns else F.lit(None)
    for cond, value in rules:
        result = F.when(cond, value).otherwise(result)
    return df.withColumn(target, result)


def fill_null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace null by zero in the named measure columns only."""
    return df.fillna(0, subset=cols)


def mark_reported_absence(df: DataFrame, flag: str, out: str) -> DataFrame:
    """``out`` is 0 where the survey's yes/no ``flag`` is exactly ``no``, else null."""
    return df.withColumn(out, F.when(F.col(flag) == "no", F.lit(0)))
