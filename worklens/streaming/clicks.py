"""Chat-button clicks delivered as raw JSON payloads.

A payload qualifies when it parses as a JSON object with a user name and a first action
whose value is non-null. A delivery logged twice is one delivery (its rows are copies);
platform retries carry their own delivery id and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

PAYLOAD_SCHEMA = StructType([
    StructField("user", StructType([
        StructField("id", StringType()), StructField("username", StringType()),
        StructField("team_id", StringType())])),
    StructField("channel", StructType([StructField("id", StringType()), StructField("name", StringType())])),
    StructField("trigger_id", StringType()),
    StructField("actions", ArrayType(StructType([
        StructField("action_id", StringType()), StructField("value", StringType()),
        StructField("action_ts", StringType()), StructField("type", StringType())]))),
])

_MICROS_PER_DAY = 86_400_000_000


def parse_clicks(actions: DataFrame) -> DataFrame:
    """Add ``user_id``, ``answer``, ``action_ts`` and ``problem`` (null when the payload
    qualifies, else why not)."""
    p = F.from_json("payload", PAYLOAD_SCHEMA)
    first = F.get(F.col("_p.actions"), 0)
    parsed = actions.withColumn("_p", p)
    # A JSON object has a key list; text that does not parse or another JSON value has none.
    is_object = F.json_object_keys("payload").isNotNull()
    problem = (F.when(~F.coalesce(is_object, F.lit(False)) | F.col("_p").isNull(), F.lit("unparseable"))
               .when(F.col("_p.user.username").isNull(), F.lit("no user"))
               .when(first.isNull(), F.lit("no action"))
               .when(first["value"].isNull(), F.lit("no value")))
    return parsed.select(
        *actions.columns, F.col("_p.user.username").alias("user_id"),
        first["value"].alias("answer"), first["action_ts"].alias("action_ts"),
        problem.alias("problem"))


def click_date(action_ts, received_at) -> F.Column:
    """UTC day of the click: the action time (decimal seconds since 1970) when it parses,
    else the receipt time."""
    secs = F.col(action_ts).try_cast("decimal(24,6)")
    days = F.floor(secs / F.lit(86400))
    # Other units than seconds give days past the year 9999: such a time does not parse.
    from_action = F.date_from_unix_date(F.when(F.abs(days) <= 2_932_896, days).try_cast("int"))
    from_receipt = F.date_from_unix_date(
        F.floor(F.unix_micros(F.col(received_at)) / F.lit(_MICROS_PER_DAY)).cast("int"))
    return F.coalesce(from_action, from_receipt)


def selections(clicks: DataFrame) -> DataFrame:
    """Qualifying deliveries, one row per delivery id (stateful de-duplication when
    streaming)."""
    good = clicks.where(F.col("problem").isNull())
    return good.dropDuplicates(["delivery_id"]).select("delivery_id", "received_at", "user_id",
                                                       "answer", "action_ts")


def quarantined(clicks: DataFrame) -> DataFrame:
    return clicks.where(F.col("problem").isNotNull()).select(
        "delivery_id", "received_at", "payload", "problem")


def with_click_date(sel: DataFrame) -> DataFrame:
    return sel.withColumn("click_date", click_date("action_ts", "received_at"))


def deliveries_by_day(sel: DataFrame) -> DataFrame:
    """Qualifying deliveries per (click day, answer)."""
    return with_click_date(sel).groupBy("click_date", "answer").agg(F.count("*").alias("selections"))


def users_by_day(sel: DataFrame) -> DataFrame:
    """Distinct users per (click day, answer): one row per (day, answer, user) is kept
    (state spread over those keys), then counted."""
    dated = with_click_date(sel).dropDuplicates(["click_date", "answer", "user_id"])
    return dated.groupBy("click_date", "answer").agg(F.count("*").alias("users"))


def counts_by_day(sel: DataFrame) -> DataFrame:
    """Selections and distinct users per (click day, answer), for batch input."""
    return deliveries_by_day(sel).join(users_by_day(sel), ["click_date", "answer"]).select(
        "click_date", "answer", F.col("selections").cast("long"), F.col("users").cast("long"))
