"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

import re
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from spendcast.errors import ConfigConflictError

# Top-level entries in a Spark output directory: data files, partition directories, and commit and checksum files.
_SPARK_OUTPUT = re.compile(
    r"part-.*|\w+=.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"
)


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """List the names of all directory entries in ascending order."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            unquote(status.getPath().getName())
            for status in self._files.listStatus(self._path)
        )

    def markers(self) -> list[str]:
        """Return :meth:`names`, excluding hidden files such as those created by file systems and file browsers."""
        return [name for name in self.names() if not name.startswith(".")]

    def mark(self, marker: str) -> None:
        """Create a file named ``marker``, failing if it exists. The file is empty, so a partial write is impossible."""
        overwrite = False
        self._files.create(
            self._path.suffix("/" + quote(marker, safe="")), overwrite
        ).close()


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than Spark output, to avoid overwriting a mistyped path."""
    folder = Folder(spark, path)
    if folder.is_file() or not all(map(_SPARK_OUTPUT.fullmatch, folder.names())):
        raise ConfigConflictError(
            f"{path} is not an earlier output and will not be replaced"
        )


def require_consistent_settings(
    spark: SparkSession, path: str, **settings: object
) -> None:
    """Persist the settings that the data at ``path`` depends on, and raise if a later run uses different ones."""
    requested = ",".join(f"{name}={value}" for name, value in sorted(settings.items()))
    marker_dir = Folder(spark, f"{path}/_settings")
    stored = marker_dir.markers()
    if not stored:
        marker_dir.mark(requested)
    elif stored != [requested]:
        raise ConfigConflictError(
            f"{path} was built with {stored[0]} and cannot be continued with {requested}"
        )


def get_or_init_setting(spark: SparkSession, path: str, name: str, default: int) -> int:
    """Return the integer setting ``name`` stored under ``path``, initialising it to ``default`` on first use."""
    marker_dir = Folder(spark, f"{path}/_{name}")
    if not marker_dir.markers():
        marker_dir.mark(str(default))
    return int(marker_dir.markers()[0])
