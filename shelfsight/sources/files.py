"""Directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Spark ignores files and directories whose names start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")


@dataclass(frozen=True)
class Location:
    """A path accessible from every node in the cluster."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of the file or directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def holds_rows(self) -> bool:
        """Return whether any Parquet file in the directory has rows. Reads only footers, stopping at the first hit."""
        fs, path = self._resolve()
        parquet = self.spark._jvm.org.apache.parquet
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        for status in fs.listStatus(path):
            if not status.getPath().getName().startswith(HIDDEN_PREFIXES):
                input_file = parquet.hadoop.util.HadoopInputFile.fromStatus(
                    status, hadoop_conf
                )
                options = parquet.HadoopReadOptions.builder(
                    hadoop_conf, status.getPath()
                ).build()
                with closing(
                    parquet.hadoop.ParquetFileReader.open(input_file, options)
                ) as reader:
                    if reader.getRecordCount():
                        return True
        return False

    def rename_to(self, target: "Location") -> None:
        """Move the directory to ``target``, which must not already exist."""
        fs, path = self._resolve()
        if target.exists():
            raise FileExistsError(f"{target.path} was written by another job")
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete a directory created by this run."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Mark a scratch directory created by this run for deletion when the application exits."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)

    @contextmanager
    def draft(self) -> Iterator["Location"]:
        """Yield a staging path hidden from readers. Rename it to commit it; otherwise it is deleted on exit."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir / "data"
        finally:
            staging_dir.remove()
