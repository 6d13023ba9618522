"""Atomically replace the contents of a directory.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failed job leaves
nothing to read. Here every write goes to a new subdirectory, and a numbered manifest under
``_versions`` then records which subdirectories are current. An interruption leaves either the old
version or the new one. Only one process may write to a directory at a time. For readers outside
Spark, the text file ``_CURRENT`` also lists the current subdirectories, one per line.

Superseded files are deleted only if this process wrote them. Files from earlier runs are never
touched; ``find_stale_paths`` lists them so that a storage administrator can clean them up.
"""

import json
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from controlscope.sources import files

INDEX = "_versions"
POINTER = "_CURRENT"
DRAFT_PREFIX = "data"
# Subdirectories for the superseded and in-progress versions of reports published at fixed paths.
EARLIER = "_earlier"
DRAFTS = "_drafts"


@dataclass(frozen=True)
class Version:
    """A manifest holding the relative directories of each named part, plus writer metadata."""

    parts: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def folders_in_use(self) -> set[str]:
        """Return the directories of all parts and the draft directories that contain them."""
        folders = {folder for part in self.parts.values() for folder in part}
        return folders | {folder.split("/")[0] for folder in folders}


class VersionedFolder:
    """A directory whose readers see only published versions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def current(self) -> Version:
        """Return the latest published version, or an empty version if none exists."""
        return self._load(self._entries())

    def absolute(self, relative_path: str) -> str:
        """Resolve a relative path against this directory."""
        return f"{self.folder}/{relative_path}"

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield the relative name of a new subdirectory, which is deleted if the block raises."""
        path = files.allocate_path(self.folder, DRAFT_PREFIX)
        try:
            yield posixpath.basename(path)
        except Exception:
            files.delete_if_owned(self.spark, path)
            raise

    def publish(self, version: Version, based_on: Version | None = None) -> None:
        """Commit ``version`` as the current version, raising if ``based_on`` has been superseded."""
        manifests = self._entries()
        current = self._load(manifests)
        if based_on not in (None, current):
            raise RuntimeError(
                f"another writer has changed {self.folder} in the meantime"
            )
        superseded = current.folders_in_use() - version.folders_in_use()
        version_number = (
            int(manifests[-1].removesuffix(".json")) + 1 if manifests else 1
        )
        manifest_path = self.absolute(f"{INDEX}/{version_number:012d}.json")
        files.create_atomically(
            self.spark, manifest_path, json.dumps(asdict(version), indent=1)
        )
        if version.parts != current.parts:
            lines = (
                f"{folder}\n"
                for _, part in sorted(version.parts.items())
                for folder in part
            )
            files.write_text(self.spark, self.absolute(POINTER), "".join(lines))
        for relative_path in [
            *superseded,
            *(f"{INDEX}/{name}" for name in manifests[:-1]),
        ]:
            files.delete_if_owned(self.spark, self.absolute(relative_path))

    def leftovers(self) -> list[str]:
        """List stale paths that the current version does not need. Call only while no job is writing."""
        manifests = self._entries()
        version = self._load(manifests)
        in_use = version.folders_in_use()
        candidates = [
            name for name in self._subfolders("") if name.startswith(f"{DRAFT_PREFIX}-")
        ]
        for draft in {folder.split("/")[0] for folder in in_use if "/" in folder}:
            candidates += [f"{draft}/{name}" for name in self._subfolders(draft)]
        candidates += [f"{INDEX}/{name}" for name in manifests[:-2]]
        return sorted(self.absolute(path) for path in candidates if path not in in_use)

    def _subfolders(self, relative_path: str) -> list[str]:
        return files.list_names(
            self.spark, self.absolute(relative_path), folders_only=True
        )

    def _entries(self) -> list[str]:
        names = files.list_names(self.spark, self.absolute(INDEX))
        return [name for name in names if name.endswith(".json")]

    def _load(self, manifests: list[str]) -> Version:
        if not manifests:
            return Version()
        text = files.read_text(self.spark, self.absolute(f"{INDEX}/{manifests[-1]}"))
        return Version(**json.loads(text))


def find_stale_paths(spark: SparkSession, folder: str) -> list[str]:
    """List stale paths in all versioned and shared directories at or below ``folder``."""
    names = files.list_names(spark, folder, folders_only=True)
    if posixpath.basename(folder.rstrip("/")) in (EARLIER, DRAFTS):
        return [posixpath.join(folder, name) for name in names]
    stale_paths = []
    if INDEX in names:
        stale_paths = VersionedFolder(spark, folder).leftovers()
        names = [
            name for name in names if not name.startswith((INDEX, f"{DRAFT_PREFIX}-"))
        ]
    nested_paths = (
        find_stale_paths(spark, posixpath.join(folder, name)) for name in names
    )
    return stale_paths + [path for paths in nested_paths for path in paths]
