"""Versioned storage for writing to the same path again without modifying earlier runs' output.

Each table or model is saved to a new numbered directory. A version is committed once it contains ``_SUCCESS``, the
marker Spark's committer writes last, so an interrupted run leaves the previous version active.
"""

import json
from functools import cached_property

from pyspark.sql import SparkSession

from wattloom.sources.files import Folder

_VERSION_PREFIX = "version-"
_METADATA_FILE = "_notes.json"
_SUCCESS_MARKER = "_SUCCESS"


class Version(Folder):
    """A numbered version directory. Version 0 is the parent directory itself."""

    def __init__(self, spark: SparkSession, parent_path: str, number: int) -> None:
        self.number = number
        self.name = f"{_VERSION_PREFIX}{number:06d}" if number else ""
        super().__init__(spark, f"{parent_path}/{self.name}")

    @cached_property
    def notes(self) -> dict:
        """The metadata that the writer stored with this version."""
        return json.loads(self.read_text(_METADATA_FILE))

    def describe(self, metadata: dict) -> None:
        """Write the metadata for a version that a subsequent Spark write will commit."""
        self.write_text(_METADATA_FILE, json.dumps(metadata))

    def complete(self, metadata: dict) -> None:
        """Write the metadata and commit the version."""
        self.describe(metadata)
        self.write_text(_SUCCESS_MARKER, "")


class VersionStore(Folder):
    """The version directories under a path. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._spark = spark
        self._opened: dict[int, Version] = {}

    def _numbers(self, glob_suffix: str = "") -> list[int]:
        return sorted(
            int(name.split("/")[0].removeprefix(_VERSION_PREFIX))
            for name in self.names(f"{_VERSION_PREFIX}*{glob_suffix}")
        )

    def _open(self, number: int) -> Version:
        if number not in self._opened:
            self._opened[number] = Version(self._spark, self.path, number)
        return self._opened[number]

    def begin(self, *, first_in_place: bool = False) -> Version:
        """Create the next version, empty. With ``first_in_place``, use the root path itself if it is new."""
        next_number = max((existing.number for existing in self.begun()), default=0) + 1
        version = self._open(0 if first_in_place and not self.holds() else next_number)
        version.create()
        return version

    def begun(self) -> list[Version]:
        """Return all versions that have their own directory, committed or not."""
        self._opened = {number: self._open(number) for number in self._numbers()}
        return list(self._opened.values())

    def any_begun(self) -> bool:
        """Return whether any run has started writing to this path."""
        return self.holds(_METADATA_FILE) or bool(self._numbers())

    def completed(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        in_place = (
            [0] if self.holds(_SUCCESS_MARKER) and self.holds(_METADATA_FILE) else []
        )
        return list(map(self._open, in_place + self._numbers(f"/{_SUCCESS_MARKER}")))

    def newest(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        if not (versions := self.completed()):
            raise FileNotFoundError(f"nothing has been saved at {self.path}")
        return versions[-1]
