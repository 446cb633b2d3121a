"""Register a store's star schema in the Spark catalog.

A stored table spans several folders, which a load replaces. Tables are therefore registered as
permanent views: one statement repoints a view, and no session caches a stale file listing.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from birthroll.functions.measures import narrow_total
from birthroll.schemas import FACTS, INPUT_TABLES
from birthroll.sources import filesystem
from birthroll.sources.store import TableStore

STORED_TABLE_NAMES = {
    "names": "first_names",
    "states": "states",
    "registries": "registries",
}

_TABLE_COMMENTS = {
    "names": "First names, each with one code for both sexes.",
    "states": "The states that report births.",
    "registries": "Births by name, sex, year and state. Repeated rows add up.",
}
_COLUMN_COMMENTS = {
    "nm_code": "Code of a first name. A full load assigns all codes anew.",
    "nm_label": "The first name, exactly as it was delivered.",
    "st_abbr": "Code of a state. In a fact, null marks births that no state accounts for.",
    "st_name": "Full name of the state.",
    "sex_code": "F for girls, M for boys.",
    "yob": "Year of birth.",
    "total": "Number of births.",
}


def quote_identifier(identifier: str) -> str:
    """Quote an identifier or path with backticks for Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def register_star_tables(store: TableStore, database: str) -> None:
    """Create or replace views over the three current tables, creating ``database`` if needed."""
    spark = store.spark
    fs, hadoop_path = filesystem.resolve_path(spark, store.root)
    root = fs.makeQualified(hadoop_path).toString()
    schemas = {
        view: _get_catalog_schema(store, table)
        for view, table in STORED_TABLE_NAMES.items()
    }
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    for view, schema in schemas.items():
        dtypes = {field.name: field.dataType.simpleString() for field in schema}
        projection = ", ".join(
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items()
        )
        empty_subquery = (
            "(SELECT " + ", ".join(f"NULL AS {name}" for name in dtypes) + " LIMIT 0)"
        )
        folders = store.tables[STORED_TABLE_NAMES[view]].folders
        sources = [
            f"parquet.{quote_identifier(f'{root}/{folder}')}" for folder in folders
        ]
        queries = [
            f"SELECT {projection} FROM {source}"
            for source in sources or [empty_subquery]
        ]
        columns_ddl = ", ".join(
            f"{name} COMMENT '{_COLUMN_COMMENTS[name]}'" for name in dtypes
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{view} ({columns_ddl})"
            f" COMMENT '{_TABLE_COMMENTS[view]}' AS {' UNION ALL '.join(queries)}"
        )


def _get_catalog_schema(store: TableStore, table_name: str) -> StructType:
    """Return the declared schema, widening ``total`` to BIGINT if any value does not fit an INT."""
    df = store.read(table_name)
    if (
        table_name == "registries"
        and not df.filter(narrow_total(F.col("total")).isNull()).isEmpty()
    ):
        return FACTS
    return INPUT_TABLES[table_name]
