"""Helpers for looking up descriptions in the lender's master code lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import format_as_integer
from martwright.operators.joins import Sized, lookup_join


def get_code_list(masters: DataFrame, name: str) -> DataFrame:
    """Return one code list. For employees, ``code`` is their number formatted as a user code."""
    entries = masters.filter(F.col("master") == name)
    if name == "employee":
        return entries.withColumn("code", format_as_integer(F.col("emp_no")))
    return entries


def description_of_type(type_code: str) -> Column:
    """Return the description if the entry matches ``type_code``, otherwise null."""
    return F.when(F.col("type_code") == type_code, F.col("description"))


def every_match(entries: DataFrame, code_as: str, **values: Column) -> DataFrame:
    """Build a lookup of all distinct ``values`` per code. Duplicate codes can fan out a join."""
    value_columns = [value.alias(name) for name, value in values.items()]
    return entries.select(F.col("code").alias(code_as), *value_columns).distinct()


def best_match(entries: DataFrame, code_as: str, **values: Column) -> DataFrame:
    """Build a lookup of the maximum non-null ``values`` per code, so joins never fan out."""
    max_columns = [F.max(value).alias(name) for name, value in values.items()]
    return entries.groupBy(F.col("code").alias(code_as)).agg(*max_columns)


def join_master_lookup(
    df: DataFrame, masters: Sized, lookup: DataFrame, *join_keys: str
) -> DataFrame:
    """Left join ``df`` to a lookup derived from ``masters``, reusing its measured size."""
    return lookup_join(df, masters.reduced_to(lookup), join_keys, "left")
