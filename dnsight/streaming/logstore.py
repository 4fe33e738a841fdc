"""A stored log table that holds each query id once, fed by batches or a stream.

The table is Parquet partitioned by ``log_date`` (the UTC date of the
query). Copies of one id always share a timestamp, so they always share
a date: checking a batch for ids already stored only has to read the
partitions of the dates in the batch, never the whole table.

A batch becomes visible in one step, once all its files are written
(``dnsight.sources.committed``). One that was cut off is run again and finds
either none of its rows stored or all of them. Each row carries the ``batch_id``
of the stream batch that stored it; exports appended by hand carry none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnsight.functions import timeutil as tu
from dnsight.sources import committed
from dnsight.sources.schemas import DNS_LOGS, LOG_COLUMNS

BATCH = "batch_id"
DATE = "log_date"

STORE_COLUMNS = (*LOG_COLUMNS, DATE)

STORE_SCHEMA = T.StructType(
    [*DNS_LOGS.fields, T.StructField(BATCH, T.LongType()), T.StructField(DATE, T.DateType())]
)


def with_log_date(logs: DataFrame) -> DataFrame:
    """Add ``log_date``, the UTC calendar date of the epoch-second timestamp."""
    return logs.withColumn(DATE, tu.utc_date("timestamp"))


def _append(rows: DataFrame, store: str, batch_id: int | None, earlier: DataFrame | None = None) -> None:
    """Write ``rows`` and make them visible together, but for those whose ids ``earlier`` holds."""
    spark = rows.sparkSession
    tagged = clustered_for_write(rows, earlier).withColumn(BATCH, F.lit(batch_id).cast("long"))
    part = committed.write_part(tagged.select(*STORE_SCHEMA.fieldNames()), store, by=DATE)
    if part.subfolders:
        committed.commit(spark, store, [*committed.parts(spark, store), part])


def create_store(spark: SparkSession, store: str, initial: DataFrame | None = None) -> None:
    """Create the log table at ``store`` if absent, optionally seeded with ``initial`` rows."""
    if committed.exists(spark, store):
        return
    if initial is not None:
        _append(with_log_date(initial.select(*LOG_COLUMNS)), store, 0)
    if not committed.exists(spark, store):
        committed.commit(spark, store, [])


def read_store(spark: SparkSession, store: str, with_batch: bool = False) -> DataFrame:
    """The stored log rows (13 log columns and ``log_date``)."""
    df = committed.read_parts(spark, store, STORE_SCHEMA)
    return df if with_batch else df.select(*STORE_COLUMNS)


def compact_store(spark: SparkSession, store: str, target_bytes: int = 128 << 20) -> None:
    """Merge the files of each date into as few as ``target_bytes`` allows, in client order."""
    committed.compact(spark, store, STORE_SCHEMA, DATE, ("client", "id"), target_bytes)


def store_files(spark: SparkSession, store: str) -> DataFrame:
    """``log_date, files``: the data files that a reader opens for each date."""
    files = committed.data_files(spark, store)
    rows = [(name.split("=", 1)[1], len(sizes)) for name, sizes in files.items()]
    return spark.createDataFrame(rows, "log_date string, files long").withColumn(DATE, F.col(DATE).cast("date"))


def batch_dates(rows: DataFrame) -> list:
    """Distinct ``log_date`` values of a batch.

    A batch covers a bounded span of calendar days, so this list stays
    small whatever the batch volume; it becomes a partition filter. Copies
    of an id share a date, so the raw rows give the same list as the
    deduplicated ones and no shuffle of whole rows is needed.
    """
    return [r[0] for r in rows.select(DATE).distinct().collect()]


def clustered_for_write(rows: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Rows range-partitioned on ``(log_date, id)``, each id once and none that ``earlier`` holds.

    Every task then holds a contiguous run of dates, so a load spanning
    many days writes about one file per task and date boundary instead of
    one per task and date, and a day holding most rows is split over many
    tasks by the sampled range bounds. Deduplicating on the same keys
    reuses that partitioning and leaves rows sorted by date for the writer.
    The ids of ``earlier`` take the same way, so whole rows are shuffled once.
    The other columns travel as one, which an id of ``earlier`` leaves empty: a
    large store then adds little to what a task has to sort.
    """
    if earlier is None:
        return rows.repartitionByRange(DATE, "id").dropDuplicates([DATE, "id"])
    others = [name for name in rows.columns if name not in (DATE, "id")]
    both = rows.select(DATE, "id", F.struct(*others).alias("row")).unionByName(earlier.select(DATE, "id"), allowMissingColumns=True)
    once = both.repartitionByRange(DATE, "id").groupBy(DATE, "id").agg(
        F.first("row").alias("row"), F.bool_or(F.col("row").isNull()).alias("stored")
    )
    return once.where(~F.col("stored")).select(DATE, "id", "row.*").select(*rows.columns)


def append_new_ids(batch: DataFrame, store: str, batch_id: int | None = None) -> list:
    """Append the rows of ``batch`` whose ids the table does not hold yet.

    Repeats inside the batch are stored once. Returns the dates the batch
    touched, which callers use to read back what it stored.
    """
    spark = batch.sparkSession
    rows = with_log_date(batch.select(*LOG_COLUMNS))
    dates = batch_dates(rows)
    if not dates:
        return []
    stored = read_store(spark, store, with_batch=True).where(F.col(DATE).isin(dates))
    earlier = stored.select(DATE, "id")
    # Copies of an id share a date, so (date, id) identifies a stored id and
    # only the partitions of the batch's dates are read. When those dates
    # hold nothing yet (a first load of new days) there is nothing to compare.
    _append(rows, store, batch_id, earlier if earlier.limit(1).count() else None)
    return dates


def batch_rows(spark: SparkSession, store: str, dates: list, batch_id: int) -> DataFrame:
    """The rows one batch stored, read back with partition and statistics pruning."""
    df = read_store(spark, store, with_batch=True)
    return df.where(F.col(DATE).isin(dates) & (F.col(BATCH) == F.lit(batch_id)))


def append_log_batch(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Append one export batch to an existing log table; returns the table as stored.

    Appending the same rows again, or overlapping and late exports, adds
    nothing. Only the partitions of the batch's dates are read.
    """
    append_new_ids(batch, store)
    return read_store(spark, store)


def log_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Resolver exports under ``source`` read as a stream with the declared log schema.

    ``source`` is a folder that export files land in, or a single export file.
    """
    return file_stream(spark, DNS_LOGS, source, fmt, max_files_per_trigger)


def file_stream(
    spark: SparkSession,
    schema: T.StructType,
    source: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files under ``source`` read as a stream; a single file streams as its own folder.

    Spark's file stream source watches folders, so a file path is read as
    its parent folder filtered to that file's name.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder, name = split_file_path(spark, source)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.load(folder)


def split_file_path(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """``(folder, file name)`` when ``path`` is a file, else ``(path, None)``.

    The check goes through the Hadoop file system of the path, so it works
    for any store the cluster can read.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def run_until_caught_up(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> None:
    """Process all input available now in micro-batches, then stop.

    Progress is kept under ``checkpoint``: a restart resumes after the
    last committed batch, and a batch that was cut short runs again.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer.trigger(availableNow=True).start().awaitTermination()


def ingest_logs(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    after_batch: Callable[[DataFrame, int, list], None] | None = None,
) -> DataFrame:
    """Load exports read as a stream into the log table, each id once; returns the table.

    ``after_batch(new_rows, batch_id, dates)`` runs after each batch has
    been stored, with the rows that batch added; derived tables hang off it.
    """
    create_store(spark, store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Batch ids start at 0 in the stream; the seed rows own tag 0.
        tag = int(batch_id) + 1
        dates = append_new_ids(batch, store, tag)
        if after_batch is not None and dates:
            after_batch(batch_rows(spark, store, dates, tag), tag, dates)

    run_until_caught_up(log_stream(spark, source, fmt, max_files_per_trigger), handle, checkpoint)
    return read_store(spark, store)
