"""Relational tables over JDBC and delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "overwrite") -> None:
    """Write a DataFrame to a database table; ``overwrite`` replaces the table."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties)


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table; a numeric ``column`` with bounds reads it in parallel ranges."""
    if column is not None:
        return spark.read.jdbc(
            url=url,
            table=table,
            column=column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=properties,
        )
    return spark.read.jdbc(url=url, table=table, properties=properties)


def write_scores_jdbc(scores: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "overwrite") -> None:
    """Replace the score table in a database; credentials belong in ``properties``."""
    write_table_jdbc(scores, url, table, properties, mode=mode)


def read_scores_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read the whole score table back; a database keeps no row order, so sort after."""
    return read_table_jdbc(spark, url, table, properties)


def stage_revisions_jdbc(revisions: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a working table with the flat article revisions."""
    write_table_jdbc(revisions, url, table, properties, mode="overwrite")


def write_csv(df: DataFrame, path: str, mode: str = "error", single_file: bool = False) -> None:
    """Write a CSV with a header line; NULL is an empty field, text is kept as is."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header, with ``schema`` or with types inferred from the values.

    Surrounding spaces are kept, so a trailing space stays part of the value.
    """
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
