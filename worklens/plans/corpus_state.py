"""The corpus on a run date as counts that are carried forward from run to run.

Two tables of the warehouse hold it. ``corpus_works`` has, for each run date, the versions that
were new then, with the few columns that statistics use. ``corpus_counts`` has the number of
works of each combination of these columns. A run reads the versions updated since the last one,
finds the versions that they replace in ``corpus_works``, and adds the new and takes away the old.
The counts are replaced last, so a run that stops half-way is simply done again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.columns import date_literal, end_of_day_utc, to_date_value
from worklens.operators import sinks
from worklens.operators.versions import latest_per_id
from worklens.plans import statistics
from worklens.session import keep

# Statistics look back this many days; older publication dates need not be told apart.
DAYS = 7
KEYS = ["created_date", "publication_date", *statistics.MEASURE_COLUMNS]


def _count(rows: DataFrame, ds: dt.date) -> DataFrame:
    """Works by ``KEYS``, with only the dates that matter on ``ds`` and later: of creation, if it
    is still to come, and of recent publication."""
    later = lambda column, day: F.when(F.col(column) > date_literal(day), F.col(column))
    dates = {"created_date": later("created_date", ds),
             "publication_date": later("publication_date", ds - dt.timedelta(days=DAYS))}
    return rows.withColumns(dates).groupBy(*KEYS).agg(F.sum("works").alias("works")).where(F.col("works") != 0)


def corpus_on(wh, works: DataFrame, ds) -> DataFrame:
    """What ``statistics.corpus_on`` gives, as counts, from the versions updated since the last run.

    A run date before the last one is computed from the whole export. So are the counts if the
    number of versions up to the last run has changed, since some have then come in late or gone.
    """
    day, spark = to_date_value(ds), wh.spark
    visible = lambda until: works.where(F.col("updated_date") < end_of_day_utc(until))
    stored = wh.read("corpus_counts") if wh.has("corpus_counts") else None
    last = stored.select("since", "as_of", "versions").first() if stored is not None else None
    if last and last["versions"] != visible(last["as_of"]).count():
        last = None
    if last and last["as_of"] > day:
        return statistics.corpus_on(works, ds)
    if not last or last["as_of"] < day:
        rows = statistics.stats_projection(visible(day)).where(F.col("created_date").isNotNull())
        if last:
            rows = rows.where(F.col("updated_date") >= end_of_day_utc(last["as_of"]))
        new = keep(latest_per_id(rows))
        changes = new.withColumn("works", F.lit(1))
        if last:
            held = wh.read("corpus_works").where(
                F.col("execution_date").between(date_literal(last["since"]), date_literal(last["as_of"])))
            old = latest_per_id(held.join(new.select("id"), "id", "left_semi")).withColumn("works", F.lit(-1))
            changes = changes.select(*KEYS, "works").union(old.select(*KEYS, "works")).union(stored.select(*KEYS, "works"))
        sinks.replace_run(spark, new.withColumn("execution_date", date_literal(day)), wh.path("corpus_works"), day)
        since = last["since"] if last else day
        sinks.full_refresh(_count(changes, day).withColumns({
            "since": date_literal(since), "as_of": date_literal(day), "versions": F.lit(visible(day).count())}),
            wh.path("corpus_counts"))
    return wh.read("corpus_counts").where(F.col("created_date").isNull()).select(
        "publication_date", *statistics.MEASURE_COLUMNS, "works")
