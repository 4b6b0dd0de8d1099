"""Directory helpers for any Hadoop-compatible file system, and scratch space shared by executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Folder:
    """A directory identified by a Hadoop path or URI. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = self._jvm_class("org.apache.hadoop.fs.Path")(self.path)
        self._hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._file_system = self._hadoop_path.getFileSystem(self._hadoop_conf)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme, so it resolves the same on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, skipping the hidden ones that Spark's readers ignore."""
        statuses = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        if not statuses:
            return []
        paths = self._jvm_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # One Py4J call per entry is slow for long listings, so format as `{path,path}` in the JVM.
        listing = self._jvm_class("org.apache.commons.lang3.ArrayUtils").toString(paths)
        _, *names = f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_note(self, name: str) -> str | None:
        """Read a small text file in this directory, or return None if it does not exist."""
        file_path = self / name
        if not file_path.exists():
            return None
        stream = self._file_system.open(file_path._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file in this directory; raise if it already exists."""
        stream = self._file_system.create((self / name)._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def publish(self, name: str) -> Iterator["OwnFolder"]:
        """Yield a hidden staging directory and atomically rename it to `name` on success.

        Readers see either all of its files or none. The rename raises if `name` already exists.
        """
        staging_dir = OwnFolder(self, "_draft")
        try:
            yield staging_dir
            staging_dir.rename(self / name)
        except Exception:
            staging_dir.remove()
            raise

    def _jvm_class(self, name: str):
        return getattr(self.spark.sparkContext._jvm, name)


class OwnFolder(Folder):
    """A uniquely named directory created by this run. Only these directories can be deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._hadoop_path)

    def save(self, df: DataFrame) -> DataFrame:
        """Append `df` to this directory as Parquet and return a DataFrame that reads it back."""
        df.write.mode("append").parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def rename(self, target: Folder) -> None:
        # FileSystem.rename would nest the directory inside an existing target; FileContext raises.
        file_context = self._jvm_class(
            "org.apache.hadoop.fs.FileContext"
        ).getFileContext(self._file_system.getUri(), self._hadoop_conf)
        empty_options = self.spark.sparkContext._gateway.new_array(
            self._jvm_class("org.apache.hadoop.fs.Options$Rename"), 0
        )
        file_context.rename(self._hadoop_path, target._hadoop_path, empty_options)
        self.path, self._hadoop_path = target.path, target._hadoop_path

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def create_scratch_dir(spark: SparkSession, prefix: str) -> OwnFolder:
    """A new, empty folder under the shared folder that `spark.checkpoint.dir` names."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
        checkpoint_dir = sc.getCheckpointDir()
    return OwnFolder(Folder(spark, checkpoint_dir), prefix)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a shared scratch table, deleted on application exit, and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the optimizer
    accurate size statistics, so later joins broadcast the table exactly when it is small.
    """
    scratch_dir = create_scratch_dir(df.sparkSession, prefix)
    scratch_dir.remove_at_exit()
    return scratch_dir.save(df)


class IterationCheckpointer:
    """Checkpoints a loop in which each iteration reads only the previous iteration's result."""

    def __init__(self, prefix: str):
        self._label = prefix
        self._last: OwnFolder | None = None

    def save(self, df: DataFrame) -> DataFrame:
        """Checkpoint `df` like `materialize`, then delete the previous iteration's checkpoint."""
        scratch_dir = create_scratch_dir(df.sparkSession, self._label)
        scratch_dir.remove_at_exit()
        checkpointed_df = scratch_dir.save(df)
        if self._last:
            self._last.remove()
        self._last = scratch_dir
        return checkpointed_df


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
