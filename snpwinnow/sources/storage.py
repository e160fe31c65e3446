"""List, stage and publish paths on any file system that Spark can write to."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Outputs replaced by a later run are archived in a sibling directory with this name.
SUPERSEDED_NAME = "_superseded"


class Storage:
    """Wrapper for the Hadoop file system at ``location``. Handles metadata operations only, never file contents."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system's scheme and host."""
        return self._files.makeQualified(self._path(path)).toString()

    def is_folder(self, path: str) -> bool:
        return self._files.isDirectory(self._path(path))

    @property
    def is_mounted(self) -> bool:
        """Whether paths use the local ``file`` scheme. On a cluster, such paths must be on a shared mount."""
        return self._files.getUri().getScheme() == "file"

    def mounted_path(self, path: str) -> str:
        """Return the absolute local path that tasks use to open a file on a mount."""
        return self._files.makeQualified(self._path(path)).toUri().getPath()

    def has_match(self, pattern: str) -> bool:
        return len(self._files.globStatus(self._path(pattern)) or ()) > 0

    def names(self, directory: str) -> list[str]:
        """List a directory's entry names in sorted order, excluding the hidden ones that Spark also ignores."""
        statuses = (
            self._files.globStatus(self._path(f"{escape_glob(directory)}/*")) or ()
        )
        entry_names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in entry_names if name[0] not in "_.")

    def make_folder(self, directory: str) -> None:
        self._files.mkdirs(self._path(directory))

    def touch(self, path: str) -> None:
        self._files.createNewFile(self._path(path))

    def rename(self, source: str, target: str) -> None:
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def can_join(self, directory: str) -> bool:
        """Return whether the file system supports concat, which :meth:`join_parts` needs for multiple part files."""
        return self._files.hasPathCapability(
            self._path(directory), "fs.capability.paths.concat"
        )

    def join_parts(self, directory: str) -> str:
        """Concatenate one Spark job's part files into a single file in the same directory and return its path."""
        parts = [
            f"{directory}/{name}" for name in sorted(self.names(directory), key=len)
        ]
        if len(parts) == 1:
            return parts[0]
        self.touch(merged_path := f"{directory}/whole")
        if parts:
            sources = self._gateway.new_array(self._path, len(parts))
            sources[:] = [self._path(part) for part in parts]
            self._files.concat(self._path(merged_path), sources)
        return merged_path

    def archive(self, path: str) -> None:
        """Move an obsolete output to an archive directory that readers ignore. Deleting it is left to its owner."""
        parent_dir, name = split_path(path)
        self.make_folder(f"{parent_dir}/{SUPERSEDED_NAME}")
        self.rename(path, f"{parent_dir}/{SUPERSEDED_NAME}/{name}-{uuid.uuid4().hex}")

    def publish(self, source: str, target: str) -> None:
        """Rename a completed file or directory to its final path. An existing target is archived, not deleted."""
        if self.exists(target):
            self.archive(target)
        self.rename(source, target)

    def new_folder(
        self, parent_dir: str, name: str
    ) -> tuple[str, Callable[[], object]]:
        """Create a uniquely named directory. Return its path and a cleanup callback, the only way to delete it."""
        path = posixpath.join(parent_dir, f"{name}-{uuid.uuid4().hex}")
        self.make_folder(path)
        return path, lambda: self._files.delete(self._path(path), True)

    @contextmanager
    def staging(self, parent_dir: str) -> Iterator[str]:
        """Yield a new hidden directory under ``parent_dir``, and delete it and any unpublished contents on exit."""
        path, cleanup = self.new_folder(parent_dir, "_staging")
        try:
            yield path
        finally:
            cleanup()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop match ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def split_path(path: str) -> tuple[str, str]:
    """Split a path into its parent directory and base name."""
    parent_dir, name = posixpath.split(path.rstrip("/"))
    return parent_dir or ".", name


@contextmanager
def published(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path to write to, and publish it as ``target`` only if the block succeeds."""
    storage = Storage(spark, target)
    parent_dir, name = split_path(target)
    with storage.staging(parent_dir) as staging_dir:
        yield f"{staging_dir}/{name}"
        storage.publish(f"{staging_dir}/{name}", posixpath.join(parent_dir, name))
