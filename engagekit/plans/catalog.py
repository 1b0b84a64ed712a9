"""Sources and report tables under catalog names, with their data dictionary.

Every name is a view over the files of a source or over the committed version of
a report. Replacing a view is one step of the catalog, so a name always leads to
a whole table. Jobs given ``catalog_dir(schema)`` as their data folder read the
sources by these names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.plans.batch import report_tables
from engagekit.plans.common import use_utc
from engagekit.sources.schemas import SOURCE_SCHEMAS
from engagekit.sources.store import TableStore
from engagekit.sources.tables import catalog_dir, source_path


def _name(spark: SparkSession, schema: str, name: str, path: str, columns) -> None:
    """Let ``schema.name`` stand for the Parquet files at ``path``."""
    typed = ", ".join(f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{name}` AS SELECT {typed} FROM parquet.`{path}`")


def data_dictionary(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: place, name, type, rows and rows without a value, in one pass."""
    counts = table.agg(F.count(F.lit(1)).alias("n"), *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(table.columns)])
    rows = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(i + 1).alias("position"), F.lit(column.lower()).alias("column_name"),
            F.lit(kind).alias("data_type"), F.col("n").alias("n_rows"), (F.col("n") - F.col(f"c{i}")).alias("n_nulls"),
        )
        for i, (column, kind) in enumerate(table.dtypes)
    ]
    return counts.select(F.inline(F.array(*rows)))


def report_catalog(spark: SparkSession, data_dir: str, schema: str = "engagement") -> DataFrame:
    """Name the six sources and the ten report tables in ``schema`` and describe their columns."""
    use_utc(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    for name, columns in SOURCE_SCHEMAS.items():
        _name(spark, schema, name, source_path(data_dir, name), columns)
    by_name = catalog_dir(schema)
    store = TableStore.for_dataset(spark, by_name)
    reports = report_tables(spark, by_name)
    for name, table in reports.items():
        _name(spark, schema, name, store.current_path(name), table.schema)
    names = [*SOURCE_SCHEMAS, *reports]
    return reduce(DataFrame.unionByName, [data_dictionary(spark.table(f"`{schema}`.`{name}`"), name) for name in names])
