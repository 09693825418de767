"""Multi-directory commit protocol: stage new files, write a commit marker, move them into place.

A job that fails before writing the marker changes nothing. If it fails afterwards, the next writer
completes the commit. Assumes a single writer. Replaced files are never deleted: they are archived
in `_replaced`, which is never read and can be expired by the storage retention policy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from chartspark.workspace import HadoopFileSystem, new_sortable_id


class StagingPaths(NamedTuple):
    """Staging paths for overwriting (`replacing`) or appending to (`adding`) directories by name.

    `retiring` collects the individual files to remove, each as `directory/file`.
    """

    replacing: str
    adding: str
    retiring: list[str]


class StagedFolder:
    """Stages writes to the direct subdirectories of `root`. Calls `on_commit` after each commit."""

    def __init__(
        self, spark: SparkSession, root: str, on_commit: Callable[[], None]
    ) -> None:
        self.root = root
        self._folders = HadoopFileSystem(spark, root)
        self._swapped = on_commit

    def is_changing(self) -> bool:
        return bool(self._marked())

    @contextmanager
    def change(self) -> Iterator[StagingPaths]:
        staging_dir = f"{self.root}/_stage/{new_sortable_id()}"
        stage = StagingPaths(f"{staging_dir}/replacing", f"{staging_dir}/adding", [])
        yield stage
        if stage.retiring:
            self._folders.write_lines(f"{staging_dir}/_RETIRING", stage.retiring)
        self._folders.mark(f"{staging_dir}/_STAGED")
        self.finish()

    def finish(self) -> None:
        """Complete pending commits. Safe to retry, since only the remaining files are moved."""
        for staging_dir in self._marked():
            self._take_out(staging_dir)
            self._put_in(f"{staging_dir}/replacing")
            self._put_in(f"{staging_dir}/adding")
            self._swapped()
            self._folders.move(
                staging_dir, f"{self.root}/_replaced/{staging_dir.rpartition('/')[2]}"
            )

    def _take_out(self, staging_dir: str) -> None:
        fs = self._folders
        dirs_to_replace = set(fs.children(f"{staging_dir}/replacing")) & set(
            fs.children(self.root)
        )
        fs.move_all(dirs_to_replace, self.root, staging_dir)
        for manifest in fs.find(f"{staging_dir}/_RETIRING"):
            files_to_remove = set(fs.read_lines(manifest)) - set(
                fs.relative(staging_dir, "*/*")
            )
            fs.move_all(files_to_remove, self.root, staging_dir)

    def _put_in(self, source_dir: str) -> None:
        """Move staged directories into the root, merging their contents into existing ones."""
        fs = self._folders
        if dir_names := set(fs.children(source_dir)):
            fs.move_all(dir_names - set(fs.children(self.root)), source_dir, self.root)
            fs.move_all(fs.relative(source_dir, "*/*"), source_dir, self.root)

    def _marked(self) -> list[str]:
        markers = self._folders.find(f"{self.root}/_stage/*/_STAGED")
        return [marker.removesuffix("/_STAGED") for marker in markers]
