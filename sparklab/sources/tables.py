"""Parquet tables by name, catalog tables and table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path, work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``{data_dir}/{name}.parquet``; filters and projections applied
    later are pushed into this scan by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the catalog table ``name`` with ``df`` and return a scan of it.

    The rows land in a fresh folder under the shared checkpoint root and the
    table is re-pointed there, so readers of the name see only the new rows
    and no earlier folder has to be deleted.
    """
    spark = df.sparkSession
    path = work_dir(spark, name.replace(".", "_"))
    df.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Parquet sink; ``mode`` is one of error/errorifexists, overwrite, append
    or ignore."""
    df.write.mode(mode).parquet(path)
