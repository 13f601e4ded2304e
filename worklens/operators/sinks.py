"""Table sinks with the service's write semantics, on plain Parquet folders.

- ``insert_if_absent``: history tables; a row is added only if its key is new, and the
  first write of a key wins, also within one batch.
- ``replace_run``, ``replace_runs``: the rows of one or several run dates are replaced,
  including by an empty result; other dates stay untouched.
- ``full_refresh``: the whole table is replaced.
- ``append_rows``: rows are added; empty input adds nothing.

A replacement never touches the rows it replaces. It writes a new version beside them, in
``_versions``, and at the very end an empty file into ``_current`` whose name says which version
now holds the table or the run date. Who reads meanwhile sees the old rows or the new ones,
and a writer that stops half-way leaves the old ones. Read such tables with ``read_current``.
Old versions stay until the storage's own clean-up rules remove them. All writers assume that no
other one changes the same table at the same time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from worklens.functions.columns import to_date_value


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The folders directly below ``path``, which may be missing."""
    fs, hpath = _fs(spark, path)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    return sorted(f"{path.rstrip('/')}/{status.getPath().getName()}" for status in found if status.isDirectory())


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and fs.getFileStatus(hpath).isFile()


def ensure_table(spark: SparkSession, path: str, schema: StructType, replaced: bool = False) -> None:
    """Create an empty Parquet table with ``schema`` if ``path`` holds none. ``replaced``: for
    a table that is replaced, whole or by run date, and not added to."""
    if current_folders(spark, path):
        return
    empty = spark.createDataFrame([], schema)
    if replaced:
        full_refresh(empty, path)
    else:
        empty.write.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with its declared schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path)


def first_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: deterministic within a batch (the smallest row by its columns)."""
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in others])
    return df.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1).drop("_k")


def insert_if_absent(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                     partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose key is not stored yet (first write wins, also within
    the batch). A missing table is created by the first write.

    New files become visible only when the write job commits, so the stored keys read by
    the anti join are those from before this write.
    """
    fresh = first_per_key(df, keys)
    if path_exists(spark, path):
        existing = read_stored(spark, path, df.schema).select(*[F.col(k).alias(f"_old_{k}") for k in keys])
        same_key = [fresh[k].eqNullSafe(existing[f"_old_{k}"]) for k in keys]
        fresh = fresh.join(existing, same_key, "left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


WHOLE = "all"  # stands for the table itself where others stand for run dates


def _current_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """The newest finished version of the whole table and of each run date."""
    fs, marks = _fs(spark, f"{path.rstrip('/')}/_current")
    names = [status.getPath().getName() for status in fs.listStatus(marks)] if fs.exists(marks) else []
    return dict(name.split(".", 1) for name in sorted(names) if not name.startswith("."))


def _new_version(spark: SparkSession, path: str) -> str:
    """A name that sorts after those of all finished versions."""
    numbers = [int(version.split("-")[0]) for version in _current_versions(spark, path).values()]
    return f"{max(numbers, default=0) + 1:012d}-{uuid.uuid4().hex[:12]}"


def _make_current(spark: SparkSession, path: str, key: str, version: str) -> None:
    fs, mark = _fs(spark, f"{path.rstrip('/')}/_current/{key}.{version}")
    fs.create(mark, False).close()


def current_folders(spark: SparkSession, path: str, runs: list | None = None) -> list[str]:
    """The folders that hold the rows of a table now, or those of some run dates. A table that
    is only ever added to is one folder."""
    root = path.rstrip("/")
    if not path_exists(spark, f"{root}/_versions"):
        return [root] if path_exists(spark, root) else []
    wanted = None if runs is None else {WHOLE} | {to_date_value(ds).isoformat() for ds in runs}
    return [f"{root}/_versions/{version}/_run={key}" for key, version in _current_versions(spark, path).items()
            if wanted is None or key in wanted]


def read_current(spark: SparkSession, path: str, runs: list | None = None, schema=None) -> DataFrame:
    """The rows of a stored table as they are now, or of the folders of some run dates (no more
    than a hint: filter them as well). A later replacement does not change what is read."""
    reader = spark.read.schema(schema) if schema else spark.read
    # Without a version of these run dates, any other one tells the columns.
    folders = current_folders(spark, path, runs) or current_folders(spark, path)
    return reader.parquet(*folders)


def _write_version(df: DataFrame, path: str, key: str) -> None:
    spark = df.sparkSession
    version = _new_version(spark, path)
    df.write.parquet(f"{path.rstrip('/')}/_versions/{version}/_run={key}")
    _make_current(spark, path, key, version)


def replace_run(spark: SparkSession, df: DataFrame, path: str, ds,
                date_col: str = "execution_date") -> None:
    """Replace the rows of run date ``ds`` by those that ``df`` has of it.

    An empty ``df`` empties that run; other run dates are untouched.
    """
    day = to_date_value(ds)
    _write_version(df.where(F.col(date_col) == F.lit(day)), path, day.isoformat())


def replace_runs(spark: SparkSession, df: DataFrame, path: str, dates: list | None = None,
                 date_col: str = "execution_date") -> None:
    """Replace the rows of several run dates in one write; without ``dates``, those of all.
    Run dates without rows in ``df`` are emptied."""
    version = _new_version(spark, path)
    folder = f"{path.rstrip('/')}/_versions/{version}"
    days = None if dates is None else {to_date_value(ds) for ds in dates}
    rows = df if days is None else df.where(F.col(date_col).isin(days))
    rows.withColumn("_run", F.col(date_col)).write.partitionBy("_run").parquet(folder)
    written = {name.rsplit("_run=", 1)[1] for name in folders_in(spark, folder)}
    stored = set(_current_versions(spark, path)) - {WHOLE}
    emptied = (stored if days is None else {day.isoformat() for day in days}) - written
    for key in sorted(written):
        _make_current(spark, path, key, version)
    for key in sorted(emptied) or ([] if written or stored else [WHOLE]):
        _write_version(spark.createDataFrame([], df.schema), path, key)


def read_runs(spark: SparkSession, path: str, schema: StructType,
              date_col: str = "execution_date") -> DataFrame:
    """Read a table with a partition folder ``date_col=<date>`` for each run date."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def full_refresh(df: DataFrame, path: str) -> None:
    """Replace the whole table with ``df``, which may be read from it."""
    _write_version(df, path, WHOLE)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` (an empty input writes nothing new)."""
    df.write.mode("append").parquet(path)


def write_parquet(df: DataFrame, path: str, replace: bool = False) -> None:
    """Columnar export; an existing target fails unless ``replace`` (then fully replaced)."""
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)


CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """One UTF-8 CSV file with a header; text holding commas, quotes or line breaks is
    quoted with quotes doubled; null is an empty field.

    A single file needs a single writer task: use it for report-sized frames only.
    """
    (df.coalesce(1).write.mode("overwrite" if replace else "errorifexists")
     .options(**CSV_OPTIONS, nullValue="", emptyValue='""').csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read such a file back. What stands for null here appears in no text, so that an empty
    field stays null and a quoted empty one stays empty."""
    return (spark.read.schema(schema)
            .options(**CSV_OPTIONS, nullValue="\x00null", emptyValue="", multiLine="true").csv(path))


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append to a relational table through JDBC (one transaction per partition)."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def write_json_arrays(df: DataFrame, folder: str, file_col: str, order_col: str) -> list[str]:
    """Write one UTF-8 JSON array file per value of ``file_col`` into ``folder``.

    ``df`` holds ``file_col`` (the target file name) and ``order_col``; every other column
    goes into the JSON objects (nulls written as null). Rows of one file are sent to one
    task and written in ``order_col`` order as the lines ``[obj``, ``,obj`` ... ``]``, so
    no file is assembled in memory. An existing file of the same name is replaced; other
    files in ``folder`` stay. Returns the written file names.
    """
    spark = df.sparkSession
    fields = [c for c in df.columns if c not in (file_col,)]
    obj = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    by_file = Window.partitionBy(file_col).orderBy(order_col)
    pos = F.row_number().over(by_file)
    line = F.concat(F.when(pos == 1, F.lit("[")).otherwise(F.lit(",")), obj,
                    F.when(F.lead(F.lit(1)).over(by_file).isNull(), F.lit("]")).otherwise(F.lit("")))
    staged = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    (df.repartition(file_col).select(file_col, order_col, line.alias("value"))
     .sortWithinPartitions(file_col, order_col).drop(order_col)
     .write.partitionBy(file_col).text(staged))
    fs, _ = _fs(spark, staged)
    jvm = spark.sparkContext._jvm
    written = []
    for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staged)):
        name = status.getPath().getName()
        if not status.isDirectory() or "=" not in name:
            continue
        target_name = _unescape_partition(name.split("=", 1)[1])
        parts = [s.getPath() for s in fs.listStatus(status.getPath())
                 if s.getPath().getName().startswith("part-") and s.getLen() > 0]
        if len(parts) != 1:
            raise RuntimeError(f"expected one data file for {target_name}, found {len(parts)}")
        target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{target_name}")
        # An atomic rename that replaces a file of the same name landed earlier.
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
        overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        renames = spark.sparkContext._gateway.new_array(
            jvm.org.apache.hadoop.fs.Options.Rename, 1)
        renames[0] = overwrite
        context.rename(parts[0], target, renames)
        written.append(target_name)
    fs.delete(jvm.org.apache.hadoop.fs.Path(staged), True)
    return sorted(written)


def _unescape_partition(value: str) -> str:
    from urllib.parse import unquote
    return unquote(value)
