"""Load the actions fact table and its dimension tables into a warehouse database."""

import uuid
import warnings
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.joins import lookup
from footfall.operators.quality import profile_columns
from footfall.sources.schemas import (
    ACTIONS,
    CITIES,
    PRODUCTS,
    USERS,
    WAREHOUSE_TABLES,
    Table,
)
from footfall.sources.tables import CatalogSource, Source, VersionedDatabase


def get_or_create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> CatalogSource:
    """Return the named catalog database, creating it at `location` if it does not exist."""
    location_clause = " LOCATION :location" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name){location_clause}",
        {"name": name, "location": location},
    )
    return CatalogSource(spark, name)


def replace_table(
    df: DataFrame, identifier: str, partition_by: Sequence[str] = ()
) -> None:
    """Save `df` as the managed table `identifier`, replacing any existing table or view.

    The data is written to a staging table first, so a failed write leaves the old table intact.
    """
    spark = df.sparkSession
    staging_table = f"{identifier}_staged_{uuid.uuid4().hex}"
    catalog = spark.catalog
    sql_params = {"name": identifier, "staged": staging_table}
    df.write.partitionBy(*partition_by).saveAsTable(staging_table, format="parquet")
    if catalog.tableExists(identifier):
        object_type = (
            "VIEW" if catalog.getTable(identifier).tableType == "VIEW" else "TABLE"
        )
        spark.sql(f"DROP {object_type} IDENTIFIER(:name)", sql_params)
    spark.sql("ALTER TABLE IDENTIFIER(:staged) RENAME TO IDENTIFIER(:name)", sql_params)
    if partition_by:
        spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", sql_params)


def write_table_version(
    df: DataFrame,
    database: VersionedDatabase,
    table: Table,
    partition_by: Sequence[str] = (),
) -> None:
    """Atomically publish `df` as the latest version of the table."""
    table_dir = database.folder / table.name
    with table_dir.publish(
        f"{max(map(int, table_dir.names()), default=0) + 1:06d}"
    ) as staging_dir:
        table.bind(df).write.partitionBy(*partition_by).mode("append").parquet(
            staging_dir.path
        )


def load(
    source: Source,
    warehouse: CatalogSource | VersionedDatabase,
    tables: Sequence[Table] = WAREHOUSE_TABLES,
    preview_rows: int = 10,
    by_day: bool = False,
) -> None:
    """Overwrite the warehouse tables with the source tables and print a preview of each.

    All source schemas are validated before any table is written. With `by_day`, actions are
    partitioned by `action_date`, and an empty date string is read back as null.
    """
    validated_dfs = [source.read(table) for table in tables]
    is_catalog = isinstance(warehouse, CatalogSource)
    if (
        is_catalog
        and source.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        warnings.warn(
            f"database {warehouse.database} will not outlive this run; use a metastore, or a stored"
            " database such as warehouse:<location>/<name>",
            stacklevel=2,
        )
    for table, df in zip(tables, validated_dfs, strict=True):
        partition_by = ["action_date"] if by_day and table == ACTIONS else []
        if is_catalog:
            replace_table(df, warehouse.identifier(table), partition_by)
        else:
            write_table_version(df, warehouse, table, partition_by)
        if preview_rows:
            warehouse.read(table).show(preview_rows)


def compute_join_coverage(source: Source) -> DataFrame:
    """Count actions per day and area, and how many match the user and product dimensions."""
    users = source.read(USERS).selectExpr("user_id", "true AS known").distinct()
    products = source.read(PRODUCTS).filter("product_id > 0")
    products = products.selectExpr(
        "product_id AS click_product_id", "true AS listed"
    ).distinct()
    actions = lookup(source.read(ACTIONS), users, "user_id", "left")
    city_counts = (
        lookup(actions, products, "click_product_id", "left")
        .groupBy("action_date", "city_id")
        .agg(
            F.count("*").alias("all"),
            *(F.count(c).alias(c) for c in ("known", "listed")),
        )
    )
    return (
        lookup(city_counts, source.read(CITIES), "city_id", "left")
        .groupBy("action_date", "area")
        .sum("all", "known", "listed")
        .toDF(
            "action_date",
            "area",
            "action_count",
            "known_user_actions",
            "catalogued_clicks",
        )
    )


def profile_tables(
    source: Source, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return row, null and distinct counts for every column, for post-load validation."""
    profiles = (
        profile_columns(source.read(table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in tables
    )
    return reduce(DataFrame.union, profiles)
