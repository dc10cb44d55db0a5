"""Read tables from a data directory containing one ``<table>.parquet`` file or directory per table.

A store's root directory uses this layout.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.schemas import Table, to_ddl


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of ``table`` in a data directory."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, followed by any discovered partition columns."""
    return spark.read.schema(to_ddl(table.columns)).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from the same data directory."""
    return [read_table(spark, data_dir, table) for table in tables]
