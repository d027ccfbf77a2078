"""Archiving of consumed files, which keeps a landing directory cheap to list.

A file stream lists its entire directory on every trigger. If a single stream owns the directory,
Spark can archive each batch's files once that batch is committed and the next one starts. Nothing
is deleted, and batch reads cover both locations. New files must not reuse an archived file's path.
"""

from dataclasses import dataclass

from tapewire.folders import Folder

_OWNER_MARKER = "_owner"


@dataclass(frozen=True)
class ConsumedFiles:
    """An archive directory on the same file system as the landing directories, but outside them."""

    folder: Folder

    def of(self, landing_dir: Folder) -> Folder:
        """Return the archive location for a landing directory. Files keep their full path."""
        return self.folder / landing_dir.absolute_path().lstrip("/")

    def claim(
        self, landing_dir: Folder, checkpoint_dir: Folder | None
    ) -> dict[str, str]:
        """Register a stream as the landing directory's only consumer and return its source options.

        A second stream is rejected because it would miss the files archived by the first.
        """
        if checkpoint_dir is None or landing_dir.is_file():
            raise ValueError(
                "Files can only be moved from a folder, by a stream with progress."
            )
        if f"{self.folder.uri()}/".startswith(f"{landing_dir.uri()}/"):
            raise ValueError(f"Consumed files would land again in {self.folder.path}.")
        archive_dir = self.of(landing_dir)
        if not (archive_dir / f"{_OWNER_MARKER}.json").exists():
            archive_dir.write_json(_OWNER_MARKER, {"progress": checkpoint_dir.uri()})
        owner = archive_dir.read_json(_OWNER_MARKER)["progress"]
        if owner != checkpoint_dir.uri():
            raise ValueError(
                f"{landing_dir.path} is already consumed by the stream at {owner}."
            )
        # Disable cleaner threads so that archiving is synchronous and done when the stream ends.
        landing_dir.spark.conf.set(
            "spark.sql.streaming.fileSource.cleaner.numThreads", "0"
        )
        return {"cleanSource": "archive", "sourceArchiveDir": self.folder.uri()}
