"""File utilities built on the Hadoop FileSystem API, so that they work on any storage Spark can read and write."""

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_empty(spark: SparkSession, location: str) -> bool:
    """Return whether the location is missing or an empty folder."""
    fs, path = _resolve_hadoop_path(spark, location)
    return not fs.exists(path) or not fs.listStatusIterator(path).hasNext()


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, independent of the working directory and default file system."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def reads_few_small_files(df: DataFrame, file_limit: int, byte_limit: int) -> bool:
    """Return whether ``df`` reads at least one but fewer than ``file_limit`` files, each under ``byte_limit`` bytes.

    Long file lists are never transferred from the JVM to Python.
    """
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    return 0 < len(input_files) < file_limit and all(
        size(spark, unquote(uri)) < byte_limit for uri in input_files
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each input file of ``df``, including empty files. The list stays in the JVM."""
    spark = df.sparkSession
    file_names = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        file_names, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("file_name")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


class ManagedFolder:
    """A folder with a unique, random name under ``parent``. The library never deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.location = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._system, self._path = _resolve_hadoop_path(spark, self.location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path, True)

    def keep_until_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not exist."""
    fs, path = _resolve_hadoop_path(spark, target)
    if fs.exists(path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_hadoop_path(spark, file_path)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Write a new UTF-8 file atomically. An existing file is never overwritten."""
    folder, separator, _ = file_path.rpartition("/")
    temp_path = f"{folder}{separator}_unfinished-{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, file_path)
