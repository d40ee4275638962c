"""Reading the source extracts with declared schemas.

A source is read with the schema its files carry (Parquet footers) and then
checked against the declared ``StructType``: every declared column must be
present with the declared type, otherwise the read fails before any job
runs.  Extra columns pass through after the declared ones.  CSV extracts are
read with the declared schema, a header check and ``FAILFAST`` parsing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sitepulse import schemas


SCHEMAS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A source lacks a declared column or carries it with another type."""


def conform(df: DataFrame, declared: T.StructType, name: str = "source") -> DataFrame:
    """Check ``df`` against ``declared`` and put the declared columns first.

    Raises SchemaMismatch on a missing column or a type that differs.
    Extra columns are kept, after the declared ones.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name!r}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    declared_names = [f.name for f in declared.fields]
    extras = [c for c in df.columns if c not in set(declared_names)]
    return df.select(*declared_names, *extras)


def read_parquet(spark: SparkSession, path: str, declared: T.StructType, name: str = "source") -> DataFrame:
    """Read a Parquet table and conform it to its declared schema; every file is checked on every read.

    Spark takes the schema of a table from one of its files and reads columns that others lack as
    nulls, so each file is asked for its own.
    """
    table = spark.read.parquet(path)
    files = [unquote(file) for file in table.inputFiles()]
    if len(files) > 1:
        with ThreadPoolExecutor(SCHEMAS_AT_ONCE) as pool:
            for part in pool.map(spark.read.option("basePath", path).parquet, files):
                conform(part, declared, name)
    return conform(table, declared, name)


def read_csv(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read a header CSV table with a declared schema; malformed values fail the job."""
    return (
        spark.read.schema(declared)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the five declared sources from folder ``root``."""
    return read_parquet(spark, table_path(root, name), schemas.SOURCES[name], name)


class Sources:
    """The extracts of one run, read on first use with their declared schemas.

    A job touches only the sources it needs, so a job over the daily table
    never lists or validates the batch log.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    @cached_property
    def daily(self) -> DataFrame:
        return read_source(self._spark, self._root, "transfer_daily")

    @cached_property
    def events(self) -> DataFrame:
        return read_source(self._spark, self._root, "batch_events")

    @cached_property
    def rules(self) -> DataFrame:
        return read_source(self._spark, self._root, "rule_results")

    @cached_property
    def changes(self) -> DataFrame:
        return read_source(self._spark, self._root, "change_log")

    def register(self) -> None:
        """Expose the sources as temporary views under their table names."""
        self.daily.createOrReplaceTempView("transfer_daily")
        self.events.createOrReplaceTempView("batch_events")
        self.rules.createOrReplaceTempView("rule_results")
        self.changes.createOrReplaceTempView("change_log")


def load_catalog(spark: SparkSession, root: str) -> Sources:
    """The four extracts of a run in folder ``root``, each read when first used."""
    return Sources(spark, root)
