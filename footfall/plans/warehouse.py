"""Queries that load tables into a warehouse or a report database, and read them back."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from footfall.folders import is_local_mode, create_scratch_dir
from footfall.jobs import area_report, category_report, warehouse
from footfall.plans.categories import CATEGORY_SESSION_TOP10_SQL
from footfall.plans.inputs import read
from footfall.plans.products import AREA_PRODUCT_TOP3_SQL
from footfall.sinks.results import RESULTS_URL_KEY, ResultDatabase, open_result_database
from footfall.sources.schemas import ACTIONS, PRODUCTS, WAREHOUSE_TABLES
from footfall.sources.tables import CatalogSource, FolderSource


def _create_temp_warehouse(spark: SparkSession) -> CatalogSource:
    temp_dir = create_scratch_dir(spark, "warehouse")
    return warehouse.get_or_create_database(
        spark, f"footfall_{uuid.uuid4().hex}", temp_dir.path
    )


def _get_report_database(spark: SparkSession) -> ResultDatabase:
    """Return the configured result database, defaulting to embedded Derby in local mode."""
    if not spark.conf.get(RESULTS_URL_KEY, None):
        if is_local_mode(spark):
            return open_result_database(
                spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
            )
        logging.getLogger(__name__).warning(
            "%s is unset; writing Parquet", RESULTS_URL_KEY
        )
    return open_result_database(spark)


def warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four warehouse tables, overwrite them with a reload, and profile the result."""
    source = FolderSource(spark, data_dir)
    target = _create_temp_warehouse(spark)
    warehouse.load(source, target, preview_rows=0)
    warehouse.load(source, target)
    return warehouse.profile_tables(target)


WAREHOUSE_LOAD_JOB_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {table.name}""" for table in WAREHOUSE_TABLES for column in table.columns)


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the actions table into a warehouse and read it back through the catalog."""
    target = _create_temp_warehouse(spark)
    warehouse.load(FolderSource(spark, data_dir), target, [ACTIONS], preview_rows=0)
    return target.read(ACTIONS)


CATALOG_SCAN_SQL = "SELECT * FROM user_visit_action"


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the products table into a warehouse, overwrite it with a reload, and read it back."""
    products_df = read(spark, data_dir, PRODUCTS)
    target = _create_temp_warehouse(spark)
    for _ in ("load", "reload"):
        warehouse.replace_table(products_df, target.identifier(PRODUCTS))
    return target.read(PRODUCTS)


REPLACE_TABLE_SQL = "SELECT * FROM product_info"


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic ten-row preview of the actions, sorted by all columns descending."""
    actions_df = read(spark, data_dir, ACTIONS)
    return actions_df.orderBy(actions_df.columns, ascending=False).limit(10)


TABLE_PREVIEW_SQL = (
    "SELECT * FROM user_visit_action ORDER BY ALL DESC NULLS LAST LIMIT 10"
)


def jdbc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the area report to the report database, and return its table."""
    result_db = _get_report_database(spark)
    area_report.run(FolderSource(spark, data_dir), result_db)
    return result_db.read(area_report.TOP_PRODUCTS)


JDBC_APPEND_SQL = AREA_PRODUCT_TOP3_SQL


def jdbc_batch_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the category report into the report database, and return this run's session rows."""
    result_db = _get_report_database(spark)
    task_id = category_report.run(FolderSource(spark, data_dir), result_db)
    sessions_df = result_db.read(category_report.TOP_SESSIONS)
    return sessions_df.filter(sessions_df.task_id == task_id).drop("task_id")


JDBC_BATCH_INSERT_SQL = (
    f"SELECT * EXCLUDE (session_rank) FROM ({CATEGORY_SESSION_TOP10_SQL})"
)
