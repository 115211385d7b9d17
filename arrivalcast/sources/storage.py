"""File utilities for any Hadoop-compatible file system."""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from arrivalcast.errors import StorageError


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self.resolve()
        return fs.isFile(path)

    def match_count(self) -> int:
        """Count the files and directories that match the path as a glob pattern."""
        fs, path = self.resolve()
        return len(fs.globStatus(path) or ())

    def entry_count(self, pattern: str = "*") -> int:
        """Count the entries in this directory whose names match the glob pattern."""
        return (Location(self.spark, escape_glob(self.path)) / pattern).match_count()

    def entry_names(self, pattern: str = "*") -> list[str]:
        """List the entry names in this directory that match the glob pattern."""
        fs, path = (Location(self.spark, escape_glob(self.path)) / pattern).resolve()
        return [status.getPath().getName() for status in fs.globStatus(path) or ()]

    def canonical_paths(self) -> set[str]:
        """Return canonical URIs, each with a trailing slash, for the path and all its glob matches."""
        fs, path = self.resolve()
        canonical_uris = set()
        for hadoop_path in [
            path,
            *(status.getPath() for status in fs.globStatus(path) or ()),
        ]:
            uri = fs.makeQualified(hadoop_path).toUri()
            real_path = (
                os.path.realpath(uri.getPath())
                if uri.getScheme() == "file"
                else uri.getPath()
            )
            canonical_uris.add(
                f"{uri.getScheme()}://{uri.getHost() or uri.getAuthority() or ''}{real_path.rstrip('/')}/"
            )
        return canonical_uris

    def listing_digest(self) -> str | None:
        """Hash the paths, sizes and modification times of the files Spark would read; None if nothing matches."""
        if not self.match_count():
            return None
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        count, digest = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        return f"{count}:{digest}"

    def byte_count(self) -> int:
        """Return the total size in bytes of everything at or under the path, treated as a glob pattern."""
        fs, path = self.resolve()
        return sum(
            fs.getContentSummary(status.getPath()).getLength()
            for status in fs.globStatus(path) or ()
        )

    def first_file_name(self) -> str | None:
        """Return the name of the first non-hidden file at or under the path, treated as a glob pattern."""
        fs, path = self.resolve()

        def iter_file_names(statuses) -> Iterator[str]:
            for status in statuses or ():
                name = status.getPath().getName()
                if not name.startswith(("_", ".")):
                    yield from (
                        [name]
                        if status.isFile()
                        else iter_file_names(fs.listStatus(status.getPath()))
                    )

        return next(iter_file_names(fs.globStatus(path)), None)

    def read_text(self) -> str:
        fs, path = self.resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, content: str) -> None:
        fs, path = self.resolve()
        stream = fs.create(path, True)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def publish_as(self, target: "Location") -> None:
        """Rename a fully written file to ``target``, which must not exist, so readers never see a partial write."""
        fs, path = self.resolve()
        if target.exists() or not fs.rename(path, target.resolve()[1]):
            raise StorageError(
                f"{target.path} could not be made; is another job writing there?"
            )

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )
