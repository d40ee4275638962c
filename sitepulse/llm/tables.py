"""Shared helpers of the text operators: reading tables and staging results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.session import run_folder


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``path``."""
    return spark.read.parquet(f"{path}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage: what follows, and every retry after a lost executor,
    reads the written files instead of computing them again.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
