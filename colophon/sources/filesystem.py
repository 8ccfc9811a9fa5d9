"""File system operations that PySpark does not expose, for any storage that Spark can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return (
            self.exists()
            and self._file_system.getFileStatus(self._hadoop_path).isFile()
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def child_names(self, pattern: str) -> list[str]:
        """List the names of direct children matching a glob; empty if the directory is missing."""
        children = self._file_system.globStatus((self / pattern)._hadoop_path)
        return [child.getPath().getName() for child in children or []]

    def touch(self) -> None:
        """Create an empty file, failing if it exists."""
        self._file_system.create(self._hadoop_path, False).close()

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: "Location") -> None:
        """Rename the file within its file system."""
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}.")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the input paths Spark has already listed for ``df``, without copying them to Python."""
    spark = df.sparkSession
    jvm = spark._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    # Normalize URIs with no host: file listings use scheme:///path, while scans use scheme:/path.
    return DataFrame(dataset.toDF(), spark).select(
        regexp_replace("value", r"^(\w+):///", "$1:/")
    )
