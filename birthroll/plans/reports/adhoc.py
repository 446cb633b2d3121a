"""Ad hoc SQL queries against the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from birthroll.sources.tables import scan_star


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement on the views ``names``, ``states`` and ``registries``."""
    star = scan_star(spark, data_dir)
    star.names.createOrReplaceTempView("names")
    star.states.createOrReplaceTempView("states")
    star.registries.createOrReplaceTempView("registries")
    return spark.sql(statement)
