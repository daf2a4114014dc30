"""Directory operations on any file system that Spark is configured to use."""

import uuid

from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory accessed via the Hadoop FileSystem API, using Spark's paths and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._path_class(self.resolve(name))

    def resolve(self, name: str) -> str:
        """Return an entry's fully qualified URI, leaving already qualified URIs unchanged."""
        return name if ":" in name else f"{self.uri}/{name}"

    def through_arrow(self) -> tuple[FileSystem, str] | None:
        """Return the Arrow file system and root path for tasks, or None if Arrow has no access."""
        uri = self.uri.removeprefix("file:").replace("s3a://", "s3://", 1)
        try:
            fs, root = FileSystem.from_uri(uri)
            is_directory = fs.get_file_info(root).type == FileType.Directory
        except (ArrowException, OSError):
            return None
        return (fs, root) if is_directory else None

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._child(""))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        path = self._child(subdir)
        if not self._files.exists(path):
            return []
        jvm = self.spark._jvm
        entries = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(path)
        )
        # Fetch all paths as one string: a Py4J call per entry is slower than the listing itself.
        uris = jvm.scala.Predef.genericWrapArray(entries).mkString("\0").split("\0")
        return sorted(uri.rpartition("/")[2] for uri in uris if uri)

    def exists(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._files.exists(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within the same file system."""
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(
                f"cannot move {self.resolve(name)} to {self.resolve(new_name)}"
            )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_input_files(self, name: str, df: DataFrame) -> None:
        """Write the percent-encoded URIs of the input files of ``df``, one per line.

        The URIs stay in the JVM because PySpark's ``inputFiles`` makes Py4J calls for each file.
        """
        jvm = self.spark._jvm
        input_files = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
        uris = jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(input_files)
        stream = self._files.create(self._child(name), False)
        try:
            jvm.org.apache.commons.io.IOUtils.writeLines(uris, "\n", stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small file via a temporary file and rename; return False if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._child(name)
        self._files.mkdirs(target_path.getParent())
        if not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        ):
            return True
        self._files.delete(temp_path, False)
        if not self._files.exists(target_path):
            raise OSError(f"cannot create {self.resolve(name)}")
        return False
