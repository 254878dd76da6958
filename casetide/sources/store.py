"""Partitioned Parquet tables: creation, per-partition upsert and document folders.

Upserts rewrite only the partitions a batch touches. The batch's partition
values (report days, hours) are the only thing collected to the driver; they
are bounded by the calendar, not by the data. Old rows of those partitions are
read with a partition filter and merged with the batch by a grouped struct max.
The merged rows are written beside the table first, in a folder that readers
do not see, and replace the old partitions from there. Replacing a partition
removes its old files before the new ones are in place; a job that ends in
between loses nothing, because the next upsert replaces the partitions again
from that folder. Where no row is stored yet, there is nothing to lose, and the
batch is written straight into its partitions. A replayed batch yields the same merge, so every write here is
idempotent. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.operators.facts import latest_by
from casetide.schemas import DEFAULT_TABLE, FACTS_DDL
from casetide.session import work_dir

# Merged rows wait here, below a table's folder, until they have replaced their partitions.
PENDING, FINISHED = "_pending", "_finished"


def _exists(spark: SparkSession, location: str) -> bool:
    fs, path = _filesystem(spark, location)
    return fs.exists(path)


def _filesystem(spark: SparkSession, location: str) -> tuple:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


@contextmanager
def written(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as a written table in the shared working folder, for as long as the block runs."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, folder = _filesystem(spark, path)
        fs.delete(folder, True)


def _mkdirs(spark: SparkSession, location: str) -> None:
    fs, path = _filesystem(spark, location)
    fs.mkdirs(path)


def table_name(name: str | None) -> str:
    """The facts table name; a missing or empty name means the default."""
    return name if name else DEFAULT_TABLE


def stored_table(spark: SparkSession, name: str | None) -> DataFrame:
    """The stored table of that name in the current database, also where a temporary view has the name too."""
    full_name = f"`{spark.catalog.currentDatabase()}`.`{table_name(name)}`"
    spark.catalog.refreshTable(full_name)
    return spark.table(full_name)


def ensure_table(spark: SparkSession, name: str | None, location: str, ddl: str = FACTS_DDL,
                 partition_col: str = "report_date") -> DataFrame:
    """Creates the table partitioned by ``partition_col`` if absent; never touches rows.

    An existing table, or existing files at ``location``, are left as they are;
    the catalog entry is (re)registered under the name and its partitions
    discovered from the folder.
    """
    full_name = f"`{spark.catalog.currentDatabase()}`.`{table_name(name)}`"
    if not _exists(spark, location):
        _mkdirs(spark, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full_name} ({ddl}) USING parquet "
        f"PARTITIONED BY ({partition_col}) LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(full_name)
    return stored_table(spark, name)


def _in_partitions(partition_col: str, values: list) -> Column:
    """Whether a row is in one of the partitions; None is the partition of rows without a value."""
    named = F.col(partition_col).isin([v for v in values if v is not None])
    return named | F.col(partition_col).isNull() if None in values else named


def read_partitions(spark: SparkSession, location: str, schema: str, partition_col: str,
                    values: list) -> DataFrame | None:
    """Rows of the given partitions (partition-pruned), or None for a new table."""
    if not values or not _exists(spark, location):
        return None
    return spark.read.schema(schema).parquet(location).where(_in_partitions(partition_col, values))


def read_or_empty(spark: SparkSession, location: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """A stored table, or an empty one of the same schema when nothing was written."""
    if not _exists(spark, location):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(location)


def touched_partitions(batch: DataFrame, partition_col: str) -> list:
    """Distinct partition values of a batch, None among them; bounded by the calendar, not the data."""
    return [r[0] for r in batch.select(partition_col).distinct().collect()]


def replace_partitions(rows: DataFrame, location: str, partition_col: str) -> None:
    """Replaces the partitions that ``rows`` touch, and no others."""
    # The rebalance hint lets adaptive execution split a heavy partition value
    # across tasks and merge light ones, instead of one task per value.
    (
        rows.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(location)
    )


def finish_upsert(spark: SparkSession, location: str, schema: str, partition_col: str) -> int:
    """Replaces partitions again whose replacement a job did not live to finish; returns how many upserts that were.

    A finished one is only marked: removing what another job wrote is left to the table's owner.
    """
    pending = f"{location.rstrip('/')}/{PENDING}"
    if not _exists(spark, pending):
        return 0
    fs, folder = _filesystem(spark, pending)
    left = [str(s.getPath()) for s in fs.listStatus(folder)]
    left = [p for p in left if _exists(spark, f"{p}/_SUCCESS") and not _exists(spark, f"{p}/{FINISHED}")]
    for path in left:
        replace_partitions(spark.read.schema(schema).parquet(path), location, partition_col)
        _mkdirs(spark, f"{path}/{FINISHED}")
    return len(left)


def merge_partitions(
    spark: SparkSession,
    batch: DataFrame,
    location: str,
    schema: str,
    partition_col: str,
    keys: list[str],
    order: list[str],
    columns: list[str],
    replaced: DataFrame | None = None,
) -> list:
    """Upserts ``batch`` into the table at ``location``, one row per ``keys``.

    Per key the row greatest in ``order`` wins among stored and batch rows; of
    equal ones, the batch's. The batch may have many rows for a key, and is read
    twice, so it should be stored if it takes long to compute. Stored rows whose ``keys`` are in ``replaced(keys,
    partition_col)`` go, also where the batch has no row for them. Only the
    partitions of these two tables are rewritten. Returns their values.
    """
    finish_upsert(spark, location, schema, partition_col)
    batch = batch.select(*columns)
    values = touched_partitions(batch if replaced is None else replaced, partition_col)
    if not values:
        return []
    merged = batch.withColumn("_in_batch", F.lit(True))
    stored = read_partitions(spark, location, schema, partition_col, values)
    if stored is not None and stored.isEmpty():
        stored = None
    before = []
    if stored is not None:
        if replaced is not None:
            before = touched_partitions(stored, partition_col)
            stored = stored.join(replaced.select(*keys).distinct(), keys, "left_anti")
        merged = stored.select(*columns).withColumn("_in_batch", F.lit(False)).unionByName(merged)
    payload = [c for c in columns if c not in keys and c not in order]
    result = latest_by(merged, keys, [*order, "_in_batch"], payload).select(*columns)
    if stored is None:
        replace_partitions(result, location, partition_col)
        return values
    pending = f"{location.rstrip('/')}/{PENDING}/{uuid.uuid4().hex}"
    result.write.parquet(pending)
    merged = spark.read.schema(result.schema).parquet(pending)
    left = touched_partitions(merged, partition_col) if before else []
    replace_partitions(merged, location, partition_col)
    fs, folder = _filesystem(spark, pending)
    fs.delete(folder, True)
    # Overwriting leaves partitions alone that have no rows any more.
    for value in before:
        if value not in left:
            overwrite_partition(spark, batch.limit(0), location, schema, partition_col, value)
    return values


def append_new(spark: SparkSession, batch: DataFrame, location: str, schema: str,
               partition_col: str, keys: list[str]) -> None:
    """Appends batch rows whose ``keys`` are not yet stored.

    Copies inside the batch collapse to one row; rows stored by an earlier,
    possibly replayed, batch are removed by an anti-join against the touched
    partitions only. Rows are brought together by partition before they are
    written, so a batch adds few files to each, however many tasks read it.
    """
    values = touched_partitions(batch, partition_col)
    if not values:
        return
    fresh = batch.dropDuplicates(keys)
    stored = read_partitions(spark, location, schema, partition_col, values)
    if stored is not None:
        fresh = fresh.join(stored.select(*keys), keys, "left_anti")
    fresh.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(location)


def overwrite_partition(spark: SparkSession, rows: DataFrame, location: str, ddl: str, partition_col: str,
                        value: str | dt.date | None, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Replaces exactly one partition with ``rows``, even when ``rows`` is empty.

    A static partition spec in ``INSERT OVERWRITE`` clears that partition and
    nothing else; the table entry used for it is external, so dropping the
    entry afterwards leaves the files in place.
    """
    spark = rows.sparkSession  # a stream's batch has a session of its own, and with it its own views
    name = f"_partition_target_{uuid.uuid4().hex[:12]}"
    view = f"_partition_rows_{uuid.uuid4().hex[:12]}"
    spec = "NULL" if value is None else f"'{value}'"
    opts = ", ".join(f"'{k}' '{v}'" for k, v in (options or {}).items())
    spark.sql(
        f"CREATE TABLE `{name}` ({ddl}) USING {fmt} "
        + (f"OPTIONS ({opts}) " if opts else "")
        + f"PARTITIONED BY ({partition_col}) LOCATION '{location}'"
    )
    try:
        cols = [c for c in spark.table(name).columns if c != partition_col]
        rows.select(*cols).createOrReplaceTempView(view)
        spark.sql(
            f"INSERT OVERWRITE TABLE `{name}` PARTITION ({partition_col} = {spec}) "
            f"SELECT {', '.join('`' + c + '`' for c in cols)} FROM `{view}`"
        )
    finally:
        spark.catalog.dropTempView(view)
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")


def write_documents(docs: DataFrame, target: str, fmt: str = "json", day_col: str = "DATE",
                    id_col: str | None = None, options: dict[str, str] | None = None) -> None:
    """Writes search documents: JSON lines in one folder per day, or a search connector.

    Days written again replace their folder (dynamic partition overwrite); NULL
    counts are written as null, not omitted. For a connector format such as
    ``org.elasticsearch.spark.sql`` the id column becomes the document id, so a
    re-export overwrites documents instead of duplicating them.
    """
    if fmt == "json":
        (
            docs.hint("rebalance", day_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("ignoreNullFields", "false")
            .partitionBy(day_col)
            .json(target)
        )
        return
    writer = docs.write.format(fmt).mode("append")
    if id_col:
        writer = writer.option("es.mapping.id", id_col)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(target)
