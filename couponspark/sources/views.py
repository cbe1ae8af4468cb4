"""Running Spark SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Registers each DataFrame as a temporary view under its keyword name and runs `query`.

    The views live in the session, so later queries can use them too; the
    plan is lazy like any other DataFrame.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
