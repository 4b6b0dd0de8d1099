"""Read input tables from Parquet files, a versioned warehouse or a catalog database."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from footfall.folders import Folder
from footfall.sources.schemas import Table

WAREHOUSE_PREFIX = "warehouse:"


class Source(ABC):
    """Base class for sources of input tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns. Raises `SchemaError` if one is missing or mistyped."""
        return table.bind(self._load(table))

    @abstractmethod
    def _load(self, table: Table) -> DataFrame: ...


class FolderSource(Source):
    """A directory with one Parquet file or subdirectory named `<table>.parquet` per table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def stream(self, table: Table) -> DataFrame:
        """Read the table as a stream that picks up new files as they are added."""
        return stream_parquet(self.spark, self.path(table), table)

    def _load(self, table: Table) -> DataFrame:
        return self.spark.read.parquet(self.path(table))


class CatalogSource(Source):
    """A database in the session's catalog, such as a Hive warehouse."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self.database = database

    def identifier(self, table: Table) -> str:
        return f"{self.database}.{table.name}"

    def _load(self, table: Table) -> DataFrame:
        return self.spark.table(self.identifier(table))


class VersionedDatabase(Source):
    """A metastore-free database with a directory per table and a subdirectory per version.

    Versions are immutable and published by atomic rename, so later runs can find tables by name
    and a reload does not affect concurrent readers.
    """

    def __init__(self, spark: SparkSession, location: str, database: str):
        super().__init__(spark)
        self.folder = Folder(spark, location) / database

    def versions(self, table: Table) -> list[Folder]:
        """List the table's versions, oldest first. A retention job may delete all but the last."""
        table_dir = self.folder / table.name
        return [table_dir / name for name in table_dir.names()]

    def _load(self, table: Table) -> DataFrame:
        versions = self.versions(table)
        if not versions:
            raise FileNotFoundError(f"{self.folder.path} has no table {table.name}")
        return self.spark.read.schema(table.schema).parquet(versions[-1].path)


def open_source(spark: SparkSession, location: str) -> Source:
    """Open `warehouse:<location>/<database>`, a directory (has a slash) or a catalog database."""
    if location.startswith(WAREHOUSE_PREFIX):
        root, _, database = (
            location.removeprefix(WAREHOUSE_PREFIX).rstrip("/").rpartition("/")
        )
        return VersionedDatabase(
            spark, root or spark.conf.get("spark.sql.warehouse.dir"), database
        )
    return (
        FolderSource(spark, location)
        if "/" in location
        else CatalogSource(spark, location)
    )


def stream_parquet(
    spark: SparkSession, path: str, table: Table, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a directory of Parquet files, or a single file, with the table's declared schema."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if Folder(spark, path).is_file():
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
