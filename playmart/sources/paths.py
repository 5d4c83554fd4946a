"""Path utilities for any file system Spark supports: local disk, HDFS or an object store."""

from pyspark.sql import SparkSession


def join(root: str, *parts: str) -> str:
    """Append path segments to a local path or URI."""
    return "/".join([str(root).rstrip("/"), *parts])


class HadoopPath:
    """Minimal Hadoop FileSystem wrapper that uses the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        jvm_path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(jvm_path)

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    @property
    def depth(self) -> int:
        """The number of path segments below the root of the file system."""
        return self._path.depth()

    def below(self, rel_path: str) -> "HadoopPath":
        """Return a child path, reusing the FileSystem instance to avoid a slow lookup."""
        child = object.__new__(HadoopPath)
        child._jvm, child._fs, child._path = (
            self._jvm,
            self._fs,
            self._path.suffix(f"/{rel_path}"),
        )
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def entries(self) -> list[str]:
        """List the files and subdirectories directly under this directory."""
        return self._names(self._fs.listStatus(self._path))

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the matching paths."""
        return self._names(self._fs.globStatus(self._path))

    def files_in(self, directories: list[str], suffix: str) -> list[str]:
        """Recursively list files ending in ``suffix`` under ``directories`` on this file system.

        Unlike Spark's file listing, this includes names that start with ``_`` or ``.``.
        """
        files = []
        while directories:
            names = self._jvm.java.util.regex.Pattern.compile("\0").split(
                "\0".join(directories)
            )
            jvm_paths = self._jvm.org.apache.hadoop.util.StringUtils.stringToPath(names)
            # Listing a file returns the file itself, so exclude the input paths.
            entries = set(self._names(self._fs.listStatus(jvm_paths))) - set(
                directories
            )
            files += [entry for entry in entries if entry.endswith(suffix)]
            directories = [entry for entry in entries if not entry.endswith(suffix)]
        return sorted(files)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, target: "HadoopPath") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def _names(self, statuses) -> list[str]:
        """Convert file statuses to path strings, fetching them all from the JVM in one call."""
        if not statuses:
            return []
        jvm_paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return (
            self._jvm.scala.Predef.genericWrapArray(jvm_paths)
            .mkString("\0")
            .split("\0")
        )


class ManagedFolder(HadoopPath):
    """A directory created and owned by this object. Only such directories may be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
