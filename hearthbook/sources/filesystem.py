"""File system operations that Spark's readers and writers don't provide.

They use the session's Hadoop configuration, so they work on any file system that Spark can read.
"""

import os

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def _paths(self, statuses) -> list[str]:
        """Convert a ``FileStatus`` array to paths, fetching them all in a single Py4J call."""
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return joined_paths.split("\0") if joined_paths else []

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, including scheme and host."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def absolute_path(self) -> str:
        """Return the decoded absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def names(self) -> list[str]:
        """Return the names of this directory's entries, or an empty list if it does not exist."""
        paths = self._paths(self._files.listStatus(self._path)) if self.exists() else []
        return [path.rpartition("/")[2] for path in paths]

    def matches(self) -> list[str]:
        """Expand this location as a glob pattern and return the matching paths."""
        statuses = self._files.globStatus(self._path)
        return [] if statuses is None else self._paths(statuses)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staged_file: "Location") -> bool:
        """Atomically publish ``staged_file`` at this path. Return False if the path already exists.

        Only one concurrent writer succeeds. Local file systems use a hard link; others use the same
        no-overwrite rename that Spark's streaming checkpoints rely on.
        """
        self._files.mkdirs(self._path.getParent())
        try:
            if self._files.getUri().getScheme() == "file":
                os.link(staged_file.absolute_path(), self.absolute_path())
            else:
                file_context_class = self._java("org.apache.hadoop.fs.FileContext")
                rename_option_class = self._java("org.apache.hadoop.fs.Options$Rename")
                no_options = self._spark.sparkContext._gateway.new_array(
                    rename_option_class, 0
                )
                file_context = file_context_class.getFileContext(
                    self._files.getUri(), self._files.getConf()
                )
                file_context.rename(staged_file._path, self._path, no_options)
        except Exception:
            if self.exists():
                return False
            raise
        return True

    def remove(self) -> None:
        """Recursively delete this path. Intended for scratch directories created by the current run."""
        self._files.delete(self._path, True)
