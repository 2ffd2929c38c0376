"""Folders and files of the jobs, in any store that Spark reads.

Every write of a result goes to a folder of its own, ``attempt=<id>`` below the
result's folder, and counts once Spark has put its ``_SUCCESS`` marker there. Work
that is replayed after a stop writes a further attempt; readers take one attempt with
a marker and never see what a stopped run left half written. Nothing is overwritten.

Results of a stream are named by the micro-batches they cover, ``batches=<first>-<last>``.
Ten results in a row are merged into one, ten of those into the next, so a reader opens
few of them however long the stream has run.

Listing and moving files goes through Spark's own Hadoop client on the driver.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.shipping import ship_by_value

ship_by_value(__name__)

MARKER = "_SUCCESS"
TIER = 10
"""Results of a stream that are merged into one."""

MOVES_AT_ONCE = 16

_written: set[str] = set()
_replaced: dict[str, list[str]] = {}
"""Folders written by this run, and those of them that merged results stand for, by the merged tier."""


def literal(path: str) -> str:
    """A path that file readers take as it is, not as a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def _hadoop(path: str):
    """Hadoop's file system and path object for a path."""
    context = SparkContext.getOrCreate()
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()), place


def list_files(folder: str) -> Iterator[tuple[str, int, float]]:
    """``(path, size, time of last change in seconds)`` of every file below a folder; none if it is missing.

    Folders are listed one by one: on local disks Hadoop's recursive listing starts a process for every file.
    """
    filesystem, place = _hadoop(folder)
    folders = [place] if filesystem.exists(place) else []
    while folders:
        for file in filesystem.listStatus(folders.pop()):
            if file.isDirectory():
                folders.append(file.getPath())
            else:
                yield file.getPath().toString(), file.getLen(), file.getModificationTime() / 1000


def move_files(moves: Iterable[tuple[str, str]]) -> None:
    """Moves files from the first to the second path of every pair, several at once.

    Target folders are created; files that are gone are left out. A file that is there already
    stays; the new one gets a number behind its name.
    """
    new_path = SparkContext.getOrCreate()._jvm.org.apache.hadoop.fs.Path  # looking up the class takes longer than a move
    systems, made = {}, set()

    def move(pair: tuple[str, str]) -> None:
        source, target = pair
        root = re.match(r"([a-zA-Z][\w+.-]*:(//[^/]*)?)?", source)[0]
        filesystem = systems.get(root) or systems.setdefault(root, _hadoop(source)[0])
        place, free, number = new_path(source), new_path(target), 0
        if not filesystem.exists(place):
            return
        folder = target.rpartition("/")[0]
        if folder not in made:
            filesystem.mkdirs(free.getParent())
            made.add(folder)
        while filesystem.exists(free):
            number += 1
            free = new_path(f"{target}.{number}")
        if not filesystem.rename(place, free):
            raise OSError(f"cannot move {source} to {free.toString()}")

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        for _ in pool.map(move, moves):
            pass


def list_in_groups(spark: SparkSession) -> None:
    """Looks up many given paths in a few tasks, unless the session has a number of its own.

    Spark's usual 10,000 mean a task for each path, which takes far longer than looking at a file.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(name) == "10000":
        spark.conf.set(name, str(4 * spark.sparkContext.defaultParallelism))


def filesystem_of(path: str):
    """pyarrow file system and path for a ``file:``, scheme or plain path.

    For Python code on executors, which has no Hadoop client. Only the scheme and authority
    are read as a URI, so names may hold any character.
    """
    from pyarrow import fs as pafs
    scheme, separator, rest = path.partition("://")
    if not separator:
        return pafs.LocalFileSystem(), path.removeprefix("file:")
    authority, _, tail = rest.partition("/")
    if scheme == "file":
        return pafs.LocalFileSystem(), f"/{tail}"
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    filesystem, base = pafs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, f"{base.rstrip('/')}/{tail}"


def write_attempt(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Writes ``df`` as Parquet to a new attempt below ``folder``; returns its path."""
    path = f"{folder}/attempt={uuid.uuid4().hex}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    _written.add(path)
    return path


def complete_attempts(folder: str) -> dict[str, str]:
    """Path of one complete attempt of every result below ``folder``, by the result's name.

    A result right at ``folder`` has the empty name.
    """
    folder = folder.rstrip("/")
    found = {}
    for below in ("", "/*"):
        filesystem, pattern = _hadoop(f"{literal(folder)}{below}/attempt=*/{MARKER}")
        for marker in filesystem.globStatus(pattern) or []:
            attempt = marker.getPath().getParent()
            name = attempt.getParent().getName() if below else ""
            found[name] = max(attempt.getName(), found.get(name, ""))
    return {name: "/".join(filter(None, [folder, name, attempt])) for name, attempt in found.items()}


def remove_folder(path: str) -> None:
    """Deletes a folder this job wrote earlier in the same run."""
    filesystem, place = _hadoop(path)
    filesystem.delete(place, True)


# -- results of a stream ---------------------------------------------------------------

def _name(first: int, last: int) -> str:
    return f"batches={first}-{last}"


def is_stored(folder: str, batch_id: int) -> bool:
    """Whether a micro-batch has its result."""
    return bool(complete_attempts(f"{folder}/{_name(batch_id, batch_id)}"))


def write_batch(df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Stores one micro-batch's result; returns it as stored, without its ``batch_id`` column."""
    path = write_attempt(df.withColumn("batch_id", F.lit(batch_id)), f"{folder}/{_name(batch_id, batch_id)}")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_batch(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """One micro-batch's result."""
    return spark.read.schema(schema).parquet(complete_attempts(f"{folder}/{_name(batch_id, batch_id)}")[""])


def _covering(folder: str, before: int | None) -> list[tuple[int, int, str]]:
    """``(first, last, path)`` of the widest results that do not overlap, in order."""
    spans = []
    for name, path in complete_attempts(folder).items():
        first, last = map(int, name.partition("=")[2].split("-"))
        if before is None or last < before:
            spans.append((first, -last, path))
    chosen: list[tuple[int, int, str]] = []
    for first, last, path in sorted(spans):
        if not chosen or first > chosen[-1][1]:
            chosen.append((first, -last, path))
    return chosen


def read_batches(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """Results of all micro-batches, with ``batch_id``; no rows if there are none.

    With ``before``, only those of earlier micro-batches, none of which may be missing.
    """
    chosen = _covering(folder, before)
    ends = [-1, *(last for _, last, _ in chosen)]
    if before is not None and ([first for first, *_ in chosen] != [end + 1 for end in ends[:-1]] or ends[-1] != before - 1):
        raise FileNotFoundError(f"not all results of the batches before {before} are in {folder}, so counts cannot go on")
    schema = f"{schema}, batch_id INT"
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[path for *_, path in chosen])


def merge_batches(spark: SparkSession, folder: str, schema: str, batch_id: int,
                  merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merges full tiers of the results before ``batch_id``, whose micro-batches are done for good.

    ``merge`` reduces rows of several micro-batches, which have a ``batch_id``, to fewer rows that
    mean the same. Results that this run wrote are removed when the next tier of their size is
    merged, as other readers may still be using them; those of earlier runs stay.
    """
    size = TIER
    while batch_id and batch_id % size == 0:
        parts = [part for part in _covering(folder, batch_id) if part[0] >= batch_id - size]
        target = f"{folder}/{_name(batch_id - size, batch_id - 1)}"
        if len(parts) > 1:
            rows = spark.read.schema(f"{schema}, batch_id INT").parquet(*[path for *_, path in parts])
            write_attempt(merge(rows), target)
            for path in _replaced.pop(f"{folder} {size}", []):
                remove_folder(path)
            _replaced[f"{folder} {size}"] = [path for *_, path in parts if path in _written]
        size *= TIER
