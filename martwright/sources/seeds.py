"""Load CSV seed files into typed tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.published import PublishedTable
from martwright.sources.schemas import Columns, to_ddl

# Use RFC 4180 quoting (backslash is not an escape character) and fail fast on malformed records.
_STRICT_CSV = {
    "header": True,
    "enforceSchema": False,
    "encoding": "UTF-8",
    "escape": '"',
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": False,
}


@dataclass(frozen=True)
class Seed:
    """A table loaded from CSV files with a header row.

    Multiline CSV files are not splittable and are each read by one task, so a large seed should be
    supplied as many files. With ``multiline=False``, Spark can also split a single large file.
    """

    name: str
    columns: Columns
    # Line ending used on export. Both LF and CRLF are accepted on read.
    line_end: str = "\n"
    multiline: bool = True


def read_seed(spark: SparkSession, seed: Seed, path: str) -> DataFrame:
    """Read a CSV file or directory. Empty fields become null; other values are preserved.

    The read fails if a header or record does not match the schema. Each file may use LF or CRLF
    line endings. A trailing carriage return in the last field is treated as part of the line
    ending. In a ``multiline`` file whose header ends with CRLF, a bare LF is not a record
    delimiter, so two records separated by one fail the load.
    """
    reader = spark.read.schema(to_ddl(seed.columns)).options(**_STRICT_CSV)
    df = reader.csv(path, multiLine=seed.multiline)
    last_col, data_type = df.dtypes[-1]
    if data_type != "string":
        return df
    return df.withColumn(
        last_col, F.nullif(F.regexp_replace(last_col, r"\r\z", ""), F.lit(""))
    )


def load_seed(
    spark: SparkSession, seed: Seed, path: str, target: str | None = None
) -> DataFrame:
    """Overwrite the seed table with the CSV data. A failed load leaves the table unchanged."""
    return PublishedTable(spark, target, seed.name).publish(
        read_seed(spark, seed, path)
    )
