"""Working directories on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from itertools import groupby
from typing import TypeVar
from urllib.parse import unquote, urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# About half a million chart rows, which expand roughly 30x in a sort or a hash table.
STORED_BYTES_PER_TASK = 4 << 20

_MOVES_AT_ONCE = 8
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Item = TypeVar("Item")
Result = TypeVar("Result")

_intermediate_paths: list[str] = []
_scoped_intermediate_paths: ContextVar[list[str]] = ContextVar(
    "intermediates", default=_intermediate_paths
)


class HadoopFileSystem:
    """A minimal wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._sequence_of = getattr(spark._jvm, "scala.Predef").genericWrapArray
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def find(self, pattern: str) -> list[str]:
        """Return sorted glob matches, fetched in bulk to avoid a JVM round trip per path."""
        if not (statuses := self._system.globStatus(self._path(pattern))):
            return []
        return sorted(
            self._sequence_of(self._paths_of(statuses)).mkString("\n").split("\n")
        )

    def children(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries, excluding the `_SUCCESS` marker."""
        names = (path.rpartition("/")[2] for path in self.find(f"{directory}/*"))
        return [name for name in names if name != "_SUCCESS"]

    def relative(self, directory: str, pattern: str) -> list[str]:
        """Return the glob matches under `directory` as relative paths."""
        depth = pattern.count("/") + 1
        return [
            "/".join(path.split("/")[-depth:])
            for path in self.find(f"{directory}/{pattern}")
        ]

    def address(self, path: str) -> str:
        """Return the fully qualified URI of a path."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, file: str) -> int:
        return self._system.getFileStatus(self._path(file)).getLen()

    def make(self, directory: str) -> str:
        """Create a directory if it does not exist, and return its fully qualified URI."""
        self._system.mkdirs(self._path(directory))
        return self.address(directory)

    def mark(self, file: str) -> None:
        """Create an empty marker file to record that a step has finished."""
        self._system.create(self._path(file), False).close()

    def write_lines(self, file: str, lines: Iterable[str]) -> None:
        with closing(self._system.create(self._path(file), False)) as stream:
            stream.write("\n".join(lines).encode())

    def read_lines(self, file: str) -> list[str]:
        with closing(self._system.open(self._path(file))) as stream:
            return bytes(stream.readAllBytes()).decode().splitlines()

    def move(self, source: str, target: str) -> None:
        self._system.mkdirs(self._path(target.rpartition("/")[0]))
        self.rename(source, target)

    def move_all(self, names: Collection[str], source: str, target: str) -> None:
        """Move paths between directories, in parallel because remote storage is slow."""
        for parent in {f"{target}/{name}".rpartition("/")[0] for name in names}:
            self._system.mkdirs(self._path(parent))
        sources, targets = (
            [f"{root}/{name}" for name in names] for root in (source, target)
        )
        with ThreadPoolExecutor(_MOVES_AT_ONCE) as pool:
            list(pool.map(self.rename, sources, targets))

    def rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}.")

    def remove(self, directory: str) -> None:
        """Recursively delete a directory. Use only on directories the caller wrote in this run."""
        path = self._path(directory)
        if not self._system.delete(path, True) and self._system.exists(path):
            raise OSError(f"Could not remove {directory}.")


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartspark-"))
    return sc.getCheckpointDir()


def new_sortable_id() -> str:
    """Return a unique ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path, tracked for later cleanup, for data backing a returned DataFrame."""
    path = new_scratch_path(spark, purpose)
    _scoped_intermediate_paths.get().append(path)
    return path


def release_intermediates(spark: SparkSession) -> None:
    """Delete this process's intermediate directories. Call this after its results are saved."""
    while _intermediate_paths:
        path = _intermediate_paths.pop()
        HadoopFileSystem(spark, path).remove(path)


@contextmanager
def own_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate directories on exit. Results must be saved elsewhere."""
    created_paths: list[str] = []
    token = _scoped_intermediate_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_intermediate_paths.reset(token)
        for path in created_paths:
            HadoopFileSystem(spark, path).remove(path)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory path on shared storage and delete it on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        HadoopFileSystem(spark, path).remove(path)


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` and read them back to truncate their lineage. `path` must not exist yet."""
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_and_clean_shuffle(rows: DataFrame, path: str) -> DataFrame:
    """Like `save`, but Spark deletes the shuffle files immediately after the write."""
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP, None):
        return save(rows, path)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return save(rows, path)
    finally:
        conf.unset(_SHUFFLE_CLEANUP)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` on shared storage so that repeated reads do not recompute them."""
    return save(rows, new_intermediate_path(rows.sparkSession, purpose))


def spread(rows: DataFrame, key: str, scan: DataFrame | None = None) -> DataFrame:
    """Repartition `rows` by `key` so that expensive per-row work uses every core.

    Shuffles only if `rows` (or their source `scan`, if given) has fewer partitions than cores.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if scan is None else scan).rdd.getNumPartitions()
    return rows if num_partitions >= num_cores else rows.repartition(num_cores, key)


def tasks_for(rows: DataFrame, weight: float = 1) -> int:
    """Return a shuffle partition count that keeps the data per task bounded as the input grows.

    The count is based on input file size, scaled by `weight` to account for row fan-out.
    Adaptive execution cannot do this: it only coalesces partitions, based on compressed size.
    """
    num_tasks = math.ceil(weight * estimate_task_count(rows))
    return max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)


def estimate_task_count(rows: DataFrame) -> float:
    """Estimate the number of tasks needed for `rows` from the total size of the input files."""
    spark, total_bytes = rows.sparkSession, 0
    for _, uris in groupby(sorted(rows.inputFiles()), lambda uri: urlsplit(uri)[:2]):
        files = [unquote(uri) for uri in uris]
        total_bytes += sum(map(HadoopFileSystem(spark, files[0]).size, files))
    return total_bytes / STORED_BYTES_PER_TASK


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with config overrides that are isolated from concurrent jobs."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def read_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str], **options: str
) -> DataFrame:
    """Read zero or more Parquet paths. With none, `limit(0)` lets the optimizer prune the input."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).options(**options).parquet(*folders)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark jobs concurrently, such as one per site, and wait for all.

    A failure is raised only after the other jobs have finished.
    """
    with meanwhile(spark, job, items) as futures:
        return [future.result() for future in futures]


@contextmanager
def meanwhile(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[list[Future[Result]]]:
    """Run a few Spark jobs in the background. On exit, wait for them and propagate any failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        yield futures
    for future in futures:
        future.result()
