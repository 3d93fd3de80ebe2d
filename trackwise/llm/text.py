"""Column expressions on raw text that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from trackwise.plans.common import fresh_output

#: Blank characters between words: space, tab, line feed, vertical tab, form
#: feed and carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; null or blank text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS, -1), "")


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often the
    expression names it, also inside lambdas."""
    return F.element_at(F.transform(F.array(value), use), 1)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` stored as a table in the shared folder and read back: a lost
    executor's part is read again instead of computed again."""
    path = fresh_output(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
