"""Report files: raw lines from daily CSV files or from a landed line table.

Both forms give (path, line_no, line), zero-based line numbers with the
header at 0. Batch reads take files in splits, so a file may have any size.
Streaming reads take each new file whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _relative_path(base: str | None) -> Column:
    """A file's path, below ``base`` if it lies there."""
    path = F.col("_metadata.file_path")
    if not base:
        return path
    prefix = base.rstrip("/") + "/"
    at = F.instr(path, prefix)
    return F.when(at > 0, F.substring(path, at + len(prefix), F.length(path))).otherwise(path)


def split_file_lines(files: DataFrame, base: str | None = None) -> DataFrame:
    """(path, line_no, line) from whole files with ``value`` and ``_metadata``.

    A line break is \\n or \\r\\n; the empty piece after a final line break is
    not a line. With ``base``, paths are made relative to it.
    """
    # The text is only read to split it: a column taken from it beside the lines would be computed for each line.
    content = F.regexp_replace("value", r"\r?\n\z", "")
    return files.where(F.col("value") != "").select(
        _relative_path(base).alias("path"), F.posexplode(F.split(content, r"\r?\n", -1)).alias("line_no", "line"))


def number_file_lines(lines: DataFrame, base: str | None = None, most_sent_splits: int = 1_000_000) -> DataFrame:
    """(path, line_no, line) from lines read in splits, with ``value`` and ``_metadata``.

    A first pass counts the lines of every split. The lines of a file's earlier
    splits, plus a line's place in its own one, give its number. A carriage return at a line's
    end belongs to the break. The counts, one row for each split, go to all tasks
    up to ``most_sent_splits``; more of them are joined as Spark sees fit.
    """
    # Rows of a split come in order, so their ids follow each other in both passes.
    placed = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                          _relative_path(base).alias("path"), "value", F.monotonically_increasing_id().alias("id"))
    splits = placed.groupBy("file", "split").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")).persist()
    if starts.count() <= most_sent_splits:
        starts = F.broadcast(starts)
    return placed.join(starts, ["file", "split"]).select(
        "path", (F.col("id") + F.col("shift")).cast("int").alias("line_no"), F.regexp_replace("value", r"\r$", "").alias("line"))


def read_report_text_files(
    spark: SparkSession,
    pattern: str,
    streaming: bool = False,
    base: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw lines of the report files matching ``pattern`` (a path or glob).

    Streaming reads pick up new files as they land, oldest first; with
    ``max_files_per_trigger`` each micro-batch takes at most that many files.
    """
    if streaming:
        reader = spark.readStream.format("text").option("wholetext", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return split_file_lines(reader.load(pattern).select("value", "_metadata"), base)
    return number_file_lines(spark.read.text(pattern, lineSep="\n").select("value", "_metadata"), base)


def spread(df: DataFrame) -> DataFrame:
    """Deals the rows of a scan out to ``casetide.input.partitions`` tasks, if the session sets it.

    The setting is off by default, and belongs to inputs that are too small to
    be read in more than a few splits: parsing takes more time than reading.
    It shuffles the raw text. Rows are hashed on all their columns, so a retried
    task gets the same rows.
    """
    partitions = df.sparkSession.conf.get("casetide.input.partitions", None)
    return df.repartition(int(partitions), *[F.col(f"`{c}`") for c in df.columns]) if partitions else df
