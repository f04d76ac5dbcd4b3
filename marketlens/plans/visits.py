"""Visits: runs of a user's events without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import MONEY, money, money_to_double

PAUSE_MINUTES = 30
PURCHASE = "purchase"


def _runs(frame: DataFrame, keys: list[str], pause: Column) -> DataFrame:
    """Join rows (``start``, ``end`` and counts) of the same keys that follow each other in less than ``pause``."""
    ordered = Window.partitionBy(*keys).orderBy("start", "end")
    pauses = F.col("start") - F.lag("end").over(ordered) >= pause
    return (
        frame.withColumn("pauses", F.when(pauses, 1).otherwise(0))
        .withColumn("run", F.sum("pauses").over(ordered))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *[F.sum(c).alias(c) for c in ("events", "purchases", "value")])
        .drop("run")
    )


def user_visits(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per visit of a user: first and last event, events, purchases and their value.

    A pause of ``pause_minutes`` or more starts a new visit. Rows that are equal in
    every column are one event; those without user or time are left out.

    A user can have a large share of all events. Events are joined to runs within
    each day first. A day has room for a few runs only, so joining the runs of all
    days takes little, and a visit may still last for days.
    """
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    bought = F.col("event_type") == PURCHASE
    known = (
        events.where("user_id is not null and ts is not null")
        .distinct()
        .select(
            "user_id",
            F.to_date("ts").alias("day"),
            F.col("ts").alias("start"),
            F.col("ts").alias("end"),
            F.lit(1).alias("events"),
            F.when(bought, 1).otherwise(0).alias("purchases"),
            F.coalesce(F.when(bought, money("value")), F.lit(0)).cast(MONEY).alias("value"),
        )
    )
    visits = _runs(_runs(known, ["user_id", "day"], pause), ["user_id"], pause)
    return visits.select(
        "user_id",
        F.col("start").alias("visit_start"),
        F.col("end").alias("visit_end"),
        F.col("events").cast("bigint").alias("event_count"),
        F.col("purchases").cast("bigint").alias("purchase_count"),
        money_to_double("value").alias("purchase_value"),
    )
