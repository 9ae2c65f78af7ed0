"""Directory operations missing from the DataFrame API, for any file system Spark supports."""

from pyspark.sql import SparkSession


class Folder:
    """A directory at a Hadoop path such as ``s3a://bucket/results`` or ``/data/results``."""

    def __init__(self, spark: SparkSession, path: str):
        self._apache = spark._jvm.org.apache
        self._path_type = self._apache.hadoop.fs.Path
        self._file_system = self._path_type(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._file_system.makeQualified(self._path_type(path))

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme, as it appears in Spark's file paths."""
        return self._path.toString().rstrip("/")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._file_system.exists(self._path):
            return []
        # Fetch the listing as a single "{path,path}" string to avoid several JVM calls per entry.
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(
            self._file_system.listStatus(self._path)
        )
        listing = self._apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(entry[:-1] for entry in listing.split(f"{self.qualified}/")[1:])

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._file_system.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file, so readers never see a partial write."""
        temp_path = self._path_type(self._path, f"{name}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._path_type(self._path, name)):
            raise OSError(f"Could not publish {name} in {self.qualified}")

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to another directory on the same file system."""
        self._file_system.mkdirs(target._path)
        src = self._path_type(self._path, name)
        dst = self._path_type(target._path, name)
        if not self._file_system.rename(src, dst):
            raise OSError(
                f"Could not move {name} from {self.qualified} to {target.qualified}"
            )
