"""Raw landing files of the daily extraction.

Each run date ``DS`` lands, under ``.../works/<DS>/``, one JSON array per publication day
``DS-6..DS`` split into page files ``work_<DS>_<pub>_<shard>-<page>.json``. The listing
table holds every written version of a path; the newest version of a path is live.
A live file may be empty or cut short; such files are skipped by readers, reported by
the checks and copied aside by the quarantine job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DateType, DoubleType, StringType, StructField,
                               StructType)

from worklens.functions.columns import date_literal, short_id, to_date_value
from worklens.session import keep

_NAMED = StructType([StructField("id", StringType()), StructField("display_name", StringType())])

# The seven fields the extraction keeps for every work, as they appear in the JSON text.
RAW_WORK_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("display_name", StringType()),
    StructField("doi", StringType()),
    StructField("publication_date", DateType()),
    StructField("primary_topic", StructType([
        StructField("id", StringType()),
        StructField("display_name", StringType()),
        StructField("subfield", _NAMED),
        StructField("field", _NAMED),
        StructField("domain", _NAMED),
    ])),
    StructField("referenced_works", ArrayType(StringType())),
    StructField("fwci", DoubleType()),
])

_FILE_NAME = r"work_(\d{4}-\d{2}-\d{2})_(\d{4}-\d{2}-\d{2})_[^/]*\.json$"
_RUN_FOLDER = r"/works/(\d{4}-\d{2}-\d{2})/"
# So many paths and times are sent to every task; more are joined.
BROADCAST_FILES = 100_000


def run_folder_date(path: str = "path"):
    """Run date of a landing path: the date folder after ``works/``."""
    return F.try_to_date(F.nullif(F.regexp_extract(F.col(path), _RUN_FOLDER, 1), F.lit("")))


def with_file_dates(files: DataFrame) -> DataFrame:
    """Add ``run_date`` and ``publication_date`` parsed from the file name."""
    name_run = F.nullif(F.regexp_extract("path", _FILE_NAME, 1), F.lit(""))
    name_pub = F.nullif(F.regexp_extract("path", _FILE_NAME, 2), F.lit(""))
    return (files.withColumn("run_date", F.try_to_date(name_run))
            .withColumn("publication_date", F.try_to_date(name_pub)))


def live_files(batch_files: DataFrame) -> DataFrame:
    """The newest version (greatest ``modified_at``) of every path.

    Versions are compared by path and time alone; only then is the content of the live ones
    read, from the stretch of the listing between their first and last path. The live keys
    are broadcast while they are few, so that no content is shuffled.
    """
    newest = keep(batch_files.groupBy("path", "modified_at").agg(F.count("*").alias("copies"))
                  .groupBy("path").agg(F.max("modified_at").alias("modified_at"),
                                       F.max_by("copies", "modified_at").alias("copies")))
    n, first, last, copies = newest.agg(F.count("*"), F.min("path"), F.max("path"), F.max("copies")).first()
    keys = newest.select("path", "modified_at")
    live = (batch_files.where(F.col("path").between(F.lit(first), F.lit(last)))
            .join(F.broadcast(keys) if n <= BROADCAST_FILES else keys, ["path", "modified_at"], "left_semi")
            .select(batch_files.columns))
    return live if (copies or 1) == 1 else live.dropDuplicates(["path", "modified_at"])


def objects_of(content: Column) -> Column:
    """The objects of a JSON array as texts; null unless ``content`` is exactly one complete
    array.

    With a name before it and another one after it, text that ends early or goes on behind
    the array gives other names than these two.
    """
    names = F.json_object_keys(F.concat(F.lit('{"elements":'), content, F.lit(',"end":0}')))
    elements = F.from_json(content, "array<string>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # A text that starts like an object is told apart by its type, in the few files with one.
    parsed = F.when(content.contains('"{'), F.try_parse_json(content))
    types = F.transform(F.try_variant_get(parsed, "$", "array<variant>"), F.schema_of_variant)
    found = F.zip_with(elements, F.coalesce(types, F.array().cast("array<string>")),
                       lambda e, t: F.when(e.startswith("{") & (t.isNull() | t.startswith("OBJECT")), e))
    return F.when(names == F.array(F.lit("elements"), F.lit("end")), F.filter(found, lambda e: e.isNotNull()))


def with_file_check(files: DataFrame) -> DataFrame:
    """Add ``reason`` ('empty', 'malformed' or null for a readable file) and ``n_works``.

    A readable file is one complete JSON array; ``[]`` is readable and holds no works. Only
    its objects are works.
    """
    n = F.array_size(objects_of(F.col("content"))).cast("long")  # null for unreadable content
    return (files.withColumn("n_works", F.when(F.col("length") > 0, n))
            .withColumn("reason", F.when(F.col("length") == 0, F.lit("empty"))
                        .when(F.col("n_works").isNull(), F.lit("malformed"))))


def files_of_run(batch_files: DataFrame, ds) -> DataFrame:
    """Live files under the run folder of ``ds``."""
    folder = f"/works/{to_date_value(ds).isoformat()}/"
    return live_files(batch_files.where(F.col("path").contains(folder)))


def parse_works(files: DataFrame, *others: str) -> DataFrame:
    """One row per JSON object of the readable ones of ``files`` (repeats kept), typed by
    ``RAW_WORK_SCHEMA``, with ``_pos``, the object's position in its file."""
    return (files.select(*others, F.posexplode(objects_of(F.col("content"))).alias("_pos", "_text"))
            .select(*others, "_pos", F.from_json("_text", RAW_WORK_SCHEMA).alias("w"))
            .select(*others, "_pos", "w.*"))


# Columns that identify one object of the landed files: its file and its position there.
OBJECT_KEY = ("path", "_pos")


def run_works(batch_files: DataFrame, ds) -> DataFrame:
    """Typed work objects of run ``ds``: live readable files only, repeated objects kept.
    ``path`` and ``_pos`` identify each object."""
    return parse_works(files_of_run(batch_files, ds), "path")


def flatten_run_works(works: DataFrame, ds=None, run_col: str | None = None) -> DataFrame:
    """The narrow frame shared by the highlight, keyword and citation branches.

    ``execution_date`` is ``ds``, or the ``run_col`` column when several runs are flattened.
    """
    topic = F.col("primary_topic")
    run = F.col(run_col) if run_col else date_literal(ds)
    return works.select(
        run.alias("execution_date"),
        short_id("id").alias("work_id"),
        F.col("id").alias("openalex_url"),
        "doi",
        F.col("display_name").alias("title"),
        "publication_date",
        "fwci",
        F.when(topic.isNull(), F.lit("None")).otherwise(short_id(topic["domain"]["id"])).alias("domain_id"),
        F.when(topic.isNull(), F.lit("")).otherwise(topic["domain"]["display_name"]).alias("domain_name"),
        F.when(F.col("referenced_works").isNotNull(), F.size("referenced_works")).alias("n_refs"),
        "referenced_works",
    )


TYPED_COLUMNS = ["run_date", "id", "display_name", "doi", "publication_date", "fwci",
                 "referenced_works", "domain_id", "domain_name", "field_name", "subfield_name"]


def typed_run_works(works: DataFrame, ds) -> DataFrame:
    """Run works as stored rows: the seven fields with the topic reduced to its names."""
    topic = F.col("primary_topic")
    return works.select(
        date_literal(ds).alias("run_date"), "id", "display_name", "doi", "publication_date",
        "fwci", "referenced_works",
        short_id(topic["domain"]["id"]).alias("domain_id"),
        topic["domain"]["display_name"].alias("domain_name"),
        topic["field"]["display_name"].alias("field_name"),
        topic["subfield"]["display_name"].alias("subfield_name"),
    )


def check_run_files(batch_files: DataFrame, ds, days: int = 7) -> DataFrame:
    """Status of every expected publication day ``ds-(days-1)..ds`` of run ``ds``.

    ``status`` is 'missing' without files, else 'empty' if a live file has no bytes, else
    'malformed' if a live file is not one complete JSON array, else 'ok'. ``n_works``
    counts the objects of the day's readable files.
    """
    day = to_date_value(ds)
    expected = [day - _dt.timedelta(days=i) for i in range(days - 1, -1, -1)]
    files = with_file_check(with_file_dates(files_of_run(batch_files, ds)))
    per_day = (files.groupBy("publication_date").agg(
        F.count("*").alias("files"),
        F.max(F.col("reason") == "empty").alias("_any_empty"),
        F.max(F.col("reason") == "malformed").alias("_any_bad"),
        F.sum("n_works").alias("_n")))
    spine = files.sparkSession.createDataFrame([(d,) for d in expected], "publication_date date")
    joined = spine.join(per_day, "publication_date", "left")
    files_n = F.coalesce(F.col("files"), F.lit(0)).cast("long")
    status = (F.when(files_n == 0, F.lit("missing"))
              .when(F.coalesce("_any_empty", F.lit(False)), F.lit("empty"))
              .when(F.coalesce("_any_bad", F.lit(False)), F.lit("malformed"))
              .otherwise(F.lit("ok")))
    return joined.select(
        date_literal(ds).alias("run_date"), "publication_date", files_n.alias("files"),
        status.alias("status"), F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_works"))


class BatchCheckError(RuntimeError):
    """Raised by the strict check when a run's landed files are not all usable."""


def require_usable(report_rows, allow_missing: bool = False) -> None:
    """Strict mode: fail when any day is empty or malformed, or missing unless allowed."""
    bad = [r for r in report_rows
           if r["status"] != "ok" and not (allow_missing and r["status"] == "missing")]
    if bad:
        detail = ", ".join(f"{r['publication_date']}: {r['status']}" for r in bad)
        raise BatchCheckError(f"landed files not usable: {detail}")


def list_landed_files(spark, folder: str) -> DataFrame:
    """A landing folder listed like the stored listing table:
    ``(path, modified_at, length, content)``, one row per ``*.json`` file."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.json")
             .option("recursiveFileLookup", "true").load(folder))
    return files.select("path", F.col("modificationTime").alias("modified_at"), "length",
                        F.col("content").cast("string").alias("content"))


def read_landed_works(spark, folder: str, arrays: bool = True) -> DataFrame:
    """All work objects of the ``*.json`` files under ``folder`` (repeats kept).

    ``arrays=True`` reads one JSON array per file (the landing layout); ``False`` reads
    JSON Lines, as Spark's own JSON writer produces.
    """
    return (spark.read.schema(RAW_WORK_SCHEMA).option("multiLine", "true" if arrays else "false")
            .option("pathGlobFilter", "*.json").option("recursiveFileLookup", "true")
            .option("mode", "PERMISSIVE").json(folder))


def select_work_fields(works: DataFrame) -> DataFrame:
    """The seven fields the extraction keeps, the topic reduced to its names and ids."""
    topic = F.col("primary_topic")
    return works.select(
        "id", "display_name", "doi", "publication_date",
        F.when(topic.isNotNull(), F.struct(
            topic["id"].alias("id"), topic["display_name"].alias("display_name"),
            topic["subfield"].alias("subfield"), topic["field"].alias("field"),
            topic["domain"].alias("domain"))).alias("primary_topic"),
        "referenced_works", "fwci")
