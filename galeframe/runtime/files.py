"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._package = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._package.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(self._configuration)
        self._scheme = self._system.getUri().getScheme()
        if self._scheme == "file":
            # Use the raw local file system to avoid writing checksum files next to published output.
            self._system = self._system.getRawFileSystem()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return (
            self.exists(path) and self._system.getFileStatus(self._path(path)).isFile()
        )

    def qualified(self, path: str) -> str:
        """Return ``path`` with its scheme and authority, for readers unaware of Hadoop's default file system."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under ``folder``."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def parquet_annotations(self, uri: str) -> dict[str, str]:
        """Read each column's logical type, such as ``TIMESTAMP(NANOS,false)``, from a Parquet footer."""
        jvm = self._gateway.jvm
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader
        footer = reader.readFooter(
            self._configuration, self._path(jvm.java.net.URI(uri))
        )
        fields = footer.getFileMetaData().getSchema().getFields()
        return {
            field.getName(): str(field.getLogicalTypeAnnotation()) for field in fields
        }

    def create_marker(self, path: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._system.create(self._path(path), False).close()

    @contextmanager
    def staging_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a new hidden staging directory under ``parent_dir`` and delete it on exit."""
        staging_dir = f"{parent_dir}/_staging-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(staging_dir))
        try:
            yield staging_dir
        finally:
            self._system.delete(self._path(staging_dir), True)

    def concatenate(
        self, header: bytes, part_files: Sequence[str], target: str
    ) -> None:
        """Write ``header`` followed by ``part_files`` to ``target``, in the same directory as the staged parts.

        HDFS concatenates the blocks without moving data. Other file systems fall back to a stream copy.
        """
        paths = [
            path
            for path in map(self._path, part_files)
            if self._system.getFileStatus(path).getLen() > 0
        ]
        supports_concat = self._scheme == "hdfs"
        with closing(self._system.create(self._path(target), False)) as output:
            output.write(header)
            for path in [] if supports_concat else paths:
                with closing(self._system.open(path)) as source:
                    source.transferTo(output)
        if supports_concat and paths:
            self._system.concat(self._path(target), self._array(self._path, paths))

    def publish(self, source: str, target: str) -> None:
        """Rename a completed file to ``target``, overwriting any existing file."""
        rename_options = getattr(self._package, "Options$Rename")
        context = self._package.FileContext.getFileContext(
            self._system.getUri(), self._configuration
        )
        context.rename(
            self._path(source),
            self._path(target),
            self._array(rename_options, [rename_options.OVERWRITE]),
        )

    def _array(self, java_class, items: Iterable):
        items = list(items)
        array = self._gateway.new_array(java_class, len(items))
        array[:] = items
        return array
