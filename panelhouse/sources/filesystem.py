"""File system operations that the DataFrame API lacks, for any storage Spark supports."""

from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

# On local and mounted disks, Hadoop writes hidden checksum files and rejects files that were later edited externally.
# These options disable both writing and verifying checksums.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class FileSystem:
    """Wrapper around the Hadoop FileSystem API, using the session's Hadoop configuration. Never deletes a path."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def publish(self, staging_path: str, path: str) -> None:
        """Move staged output to `path`. Existing data is backed up as `<staging_path>.old` and restored on failure."""
        self.make_folder(path.rpartition("/")[0])
        if target_exists := self.exists(path):
            self.rename(path, f"{staging_path}.old")
        try:
            self.rename(staging_path, path)
        except Exception:
            if target_exists:
                self.rename(f"{staging_path}.old", path)
            raise

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        fs, hadoop_path = self._locate(path)
        if self.exists(new_path) or not fs.rename(hadoop_path, self._path(new_path)):
            raise OSError(f"{path} could not be renamed to {new_path}.")

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def count_files(self, path: str) -> int:
        """Count the files under a directory, recursively."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getFileCount()

    def count_bytes(self, path: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def fingerprint(self, path: str) -> str:
        """Return a fingerprint of the file's modification time and size, for change detection."""
        fs, hadoop_path = self._locate(path)
        status = fs.getFileStatus(hadoop_path)
        return f"{status.getModificationTime()}-{status.getLen()}"

    def children(self, path: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def read_text(self, path: str) -> str:
        """Return the contents of a small file, or an empty string if it doesn't exist."""
        return self.read_start(path, 2**31 - 1).decode() if self.exists(path) else ""

    def read_start(self, path: str, n_bytes: int, gzipped: bool = False) -> bytes:
        """Read the first `n_bytes` of a file, or all of it if shorter. Decompress first if `gzipped` is set."""
        fs, hadoop_path = self._locate(path)
        stream = _open_without_checksum(fs, hadoop_path)
        try:
            if gzipped:
                stream = self._jvm.java.util.zip.GZIPInputStream(stream)
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def read_end(self, path: str, n_bytes: int) -> bytes:
        """Read the last `n_bytes` of a file, or all of it if shorter."""
        fs, hadoop_path = self._locate(path)
        stream = _open_without_checksum(fs, hadoop_path)
        try:
            stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - n_bytes, 0))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def remember(self, path: str, value: int) -> int:
        """Return the integer stored at `path`, writing `value` if there is none, so it is stable across restarts."""
        if stored_value := self.read_text(path):
            return int(stored_value)
        self.write_text(path, str(value))
        return value

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


def resolve_arrow_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark file URI to a PyArrow file system and path, as Python workers can't use Hadoop connectors."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), ":/@")
    )


def _open_without_checksum(fs, hadoop_path):
    """Open a file without checksum verification, since external edits may have left its checksum stale."""
    return (fs.getRawFileSystem() if "getChecksumFile" in dir(fs) else fs).open(
        hadoop_path
    )
