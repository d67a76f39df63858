"""Atomic commits to an output folder on any Hadoop file system.

New files are staged first. Renaming a small manifest to `_PENDING` commits the change, and the
files are then moved into place. If interrupted, the moves resume the next time the folder is opened.
Nothing is deleted: replaced files are retained under `_changes`, which readers ignore.
Only one writer per folder is supported at a time.
"""

import json
import time
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import SparkSession

ALL_PATHS = "*"

_CHANGES_DIR = "_changes"
_PENDING = "_PENDING"
_SUCCESS_MARKER = "_SUCCESS"


class OutputFolder:
    """An output folder with atomic commits. Opening it rolls forward any interrupted commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())
        if self.has(_PENDING):
            manifest = json.loads(self._read_text(_PENDING))
            self._move_into_place(manifest["change"], manifest["replaced"])

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._at()).toString()

    def has(self, name: str) -> bool:
        """Return whether the named entry exists in the folder."""
        return self._fs.exists(self._at(name))

    def is_published(self) -> bool:
        """Return whether any output has been written to the folder, even with zero rows."""
        return self.has(_SUCCESS_MARKER) or bool(self.names())

    def names(self, subdir: str = "") -> list[str]:
        """List the files and folders visible to readers, skipping `_` and `.` prefixes."""
        if not self.has(subdir):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(subdir))
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def publish(
        self, write_fn: Callable[[str], None], overwrite_paths: Collection[str] = ()
    ) -> None:
        """Commit the output of `write_fn(path)`, replacing the entries in `overwrite_paths`.

        Entries can be at any depth. Include `ALL_PATHS` to overwrite the whole folder.
        """
        change_dir = (
            f"{_CHANGES_DIR}/{time.strftime('%Y%m%d_%H%M%S')}-{uuid.uuid4().hex[:8]}"
        )
        write_fn(f"{self.path}/{change_dir}/new")
        replaced_paths = (
            self.names()
            if ALL_PATHS in overwrite_paths
            else list(filter(self.has, overwrite_paths))
        )
        manifest = {
            "change": change_dir,
            "replaced": replaced_paths,
            "emptied": list(overwrite_paths),
        }
        self.write_text(f"{change_dir}/plan.json", json.dumps(manifest))
        self._move(f"{change_dir}/plan.json", _PENDING)
        self._move_into_place(change_dir, replaced_paths)

    def emptied(self) -> set[str]:
        """Return the `overwrite_paths` of all completed commits, whether or not they existed."""
        manifest_paths = filter(
            self.has,
            (f"{_CHANGES_DIR}/{name}/plan.json" for name in self.names(_CHANGES_DIR)),
        )
        return {
            name
            for path in manifest_paths
            for name in json.loads(self._read_text(path))["emptied"]
        }

    def remember[Value](self, name: str, value: Value) -> Value:
        """Persist a JSON value for reruns unless one already exists. Return the stored value."""
        if not self.has(name):
            self.write_text(
                temp_name := f"{name}.{uuid.uuid4().hex}", json.dumps(value)
            )
            self._move(temp_name, name)
        return json.loads(self._read_text(name))

    def date_in_name_order(self) -> None:
        """Set modification times so a file stream, which reads oldest first, follows name order."""
        for position, name in enumerate(
            sorted(self.names(), key=lambda name: (len(name), name)), 1
        ):
            self._fs.setTimes(self._at(name), position * 1000, -1)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        stream = self._fs.create(self._at(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _move_into_place(self, change_dir: str, replaced_paths: list[str]) -> None:
        for name in replaced_paths:
            if not self.has(backup_path := f"{change_dir}/old/{name}"):
                self._fs.mkdirs(self._at(backup_path).getParent())
                self._move(name, backup_path)
        self._merge(f"{change_dir}/new", "")
        self.write_text(_SUCCESS_MARKER, "")
        self._move(_PENDING, f"{change_dir}/plan.json")

    def _merge(self, source: str, target: str) -> None:
        """Move entries from source to target, recursing only into folders that exist in both."""
        existing_names = set(self.names(target))
        for name in self.names(source):
            move_fn = self._merge if name in existing_names else self._move
            move_fn(f"{source}/{name}", f"{target}/{name}")

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def _move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._at(source), self._at(target)):
            raise OSError(f"Could not move {source} to {target} in {self.path}")

    def _read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()
