"""Parquet tables that readers only ever see whole, however their writers end.

A load writes its files into a folder of its own, which no reader knows yet. Then
it commits: one small file lists all parts of the table, the new one included, and
readers open what the latest such list names. A job that dies before its commit
leaves nothing visible, and a merge swaps many parts for one in the same single
step. Files that no list names any more stay until someone deletes them.

One job at a time may write a table. Any number may read it.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Parts of one level that are merged into a part of the next.
MERGED_AT_ONCE = 8

#: Partition folders that are compacted at the same time.
FOLDERS_AT_ONCE = 32


class Part(NamedTuple):
    """One load's files: the batches in it, how often it was merged, and its subfolders that count.

    A table without partition folders has the subfolder ``""``.
    """

    folder: str
    first: int | None
    last: int | None
    level: int
    subfolders: tuple[str, ...]


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and a maker of its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, make = _file_system(spark, folder)
    return sorted(f.getPath().getName() for f in fs.listStatus(make(folder))) if fs.exists(make(folder)) else []


def _commits(spark: SparkSession, table: str) -> list[str]:
    return [name for name in _names(spark, f"{table}/_commits") if name.endswith(".json")]


def exists(spark: SparkSession, table: str) -> bool:
    return bool(_commits(spark, table))


def parts(spark: SparkSession, table: str) -> list[Part]:
    """The parts of the latest commit; one that was cut short doesn't count."""
    fs, make = _file_system(spark, table)
    for name in reversed(_commits(spark, table)):
        stream = fs.open(make(f"{table}/_commits/{name}"))
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        try:
            return [Part(*part[:4], tuple(part[4])) for part in json.loads(text)]
        except ValueError:
            continue
    return []


def commit(spark: SparkSession, table: str, of_table: Sequence[Part]) -> None:
    """Make ``of_table`` the table's parts in one step."""
    fs, make = _file_system(spark, table)
    number = 1 + max((int(name.removesuffix(".json")) for name in _commits(spark, table)), default=0)
    # Creating the file fails if another job has just used the same number.
    stream = fs.create(make(f"{table}/_commits/{number:012d}.json"), False)
    try:
        stream.write(bytearray(json.dumps(of_table).encode()))
    finally:
        stream.close()


def write_part(
    rows: DataFrame, table: str, first: int | None = None, last: int | None = None, level: int = 0, by: str | None = None
) -> Part:
    """Write ``rows`` as a part that isn't visible before its commit; ``by`` names a partition column."""
    folder = f"load={uuid.uuid4().hex}"
    path = f"{table}/parts/{folder}"
    writer = rows.write
    (writer.partitionBy(by) if by else writer).parquet(path)
    found = [name for name in _names(rows.sparkSession, path) if name.startswith(f"{by}=")] if by else [""]
    return Part(folder, first, last, level, tuple(found))


def read_parts(spark: SparkSession, table: str, schema: T.StructType, of_table: Sequence[Part] | None = None) -> DataFrame:
    """The rows of the committed parts, or of those given."""
    chosen = parts(spark, table) if of_table is None else of_table
    paths = [f"{table}/parts/{part.folder}/{name}".rstrip("/") for part in chosen for name in part.subfolders]
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("basePath", f"{table}/parts")
    return reader.parquet(*paths).select(*schema.fieldNames())


def holds_batch(of_table: Sequence[Part], batch: int) -> bool:
    return any(part.first is not None and part.first <= batch <= part.last for part in of_table)


def add_increment(
    rows: DataFrame, table: str, batch: int, schema: T.StructType, fold: Callable[[DataFrame], DataFrame]
) -> None:
    """Commit one batch's rows, and merge parts as soon as there are several of a level.

    ``fold`` turns the rows of several parts into fewer that mean the same. After
    n batches a reader opens about ``MERGED_AT_ONCE`` * log(n) parts at most, and each
    row is rewritten once for each level. A batch that was committed is left as it is.
    """
    spark = rows.sparkSession
    of_table = parts(spark, table)
    if holds_batch(of_table, batch):
        return
    of_table.append(write_part(rows.select(*schema.fieldNames()), table, batch, batch))
    commit(spark, table, of_table)
    while full := [part for part in of_table if part.level == of_table[-1].level][: MERGED_AT_ONCE]:
        if len(full) < MERGED_AT_ONCE:
            return
        merged = fold(read_parts(spark, table, schema, full)).select(*schema.fieldNames())
        first, last = min(part.first for part in full), max(part.last for part in full)
        of_table = [part for part in of_table if part not in full]
        of_table.append(write_part(merged, table, first, last, full[0].level + 1))
        commit(spark, table, of_table)


def replace_rows(rows: DataFrame, table: str, batch: int) -> None:
    """Commit ``rows`` in place of all earlier ones, unless ``batch`` was committed."""
    spark = rows.sparkSession
    if not holds_batch(parts(spark, table), batch):
        commit(spark, table, [write_part(rows, table, 0, batch)])


def data_files(spark: SparkSession, table: str) -> dict[str, list[int]]:
    """The size in bytes of each data file that a reader opens, by partition folder."""
    fs, make = _file_system(spark, table)
    found: dict[str, list[int]] = {}
    for part in parts(spark, table):
        for name in part.subfolders:
            files = fs.listStatus(make(f"{table}/parts/{part.folder}/{name}".rstrip("/")))
            found.setdefault(name, []).extend(f.getLen() for f in files if f.getPath().getName().startswith("part-"))
    return found


def compact(spark: SparkSession, table: str, schema: T.StructType, by: str, order: Sequence[str], target_bytes: int) -> None:
    """Rewrite each partition folder that lies in more files than its bytes need.

    The rows of a folder already lie together, so each is merged by a job of its own
    that reads its files straight into as many tasks as ``target_bytes`` asks for, and
    no row is shuffled. Several such jobs run at a time. Nothing changes for readers
    until the commit. A folder that was rewritten stays as it is until rows are added.
    """
    of_table = parts(spark, table)
    files = data_files(spark, table)
    loads: dict[str, list[Part]] = {name: [] for name in files}
    for part in of_table:
        for name in part.subfolders:
            loads[name].append(part)
    needed = {name: math.ceil(sum(sizes) / target_bytes) for name, sizes in files.items()}
    chosen = {
        name for name, sizes in files.items()
        if len(sizes) > needed[name] and (len(loads[name]) > 1 or loads[name][0].level == 0)
    }
    if not chosen:
        return

    @inheritable_thread_target(spark)
    def merge(name: str) -> Part:
        sources = [part._replace(subfolders=(name,)) for part in loads[name]]
        rows = read_parts(spark, table, schema, sources).coalesce(needed[name])
        return write_part(rows.sortWithinPartitions(by, *order), table, level=1, by=by)

    with ThreadPool(min(len(chosen), FOLDERS_AT_ONCE)) as pool:
        merged = pool.map(merge, sorted(chosen, key=lambda name: -sum(files[name])), chunksize=1)
    kept = (part._replace(subfolders=tuple(n for n in part.subfolders if n not in chosen)) for part in of_table)
    commit(spark, table, [*(part for part in kept if part.subfolders), *merged])
