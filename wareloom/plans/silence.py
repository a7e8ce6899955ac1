"""The risk that a user falls silent, learned from earlier weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEK = 7
SPANS = (3, 7, 14, 28)
SIGNALS = [f"days_{n}" for n in SPANS] + ["events_7", "events_28", "idle", "idle_share", "tenure"]


def silence_risk(facts: DataFrame, cutoff: dt.date, past_weeks: int = 4) -> DataFrame:
    """Probability that a user has no event in the seven days after ``cutoff``.

    One row per user with an event by then: user_id, risk.  ``facts`` are the facts
    known at the cutoff, with the ``batch_date`` on which each arrived.

    A logistic regression learns from the same question asked one to ``past_weeks``
    weeks earlier, whose answers are known by now.  Each question sees only what had
    arrived by its own date.  Without such answers every risk is 0.5; if all answers
    were equal, the risk is their share with one user of each kind added.
    """
    daily = facts.groupBy("user_id", F.to_date("used_at").alias("day"), "batch_date").agg(F.count("*").alias("n"))
    daily = daily.where(F.col("day") <= F.lit(cutoff))
    asked = [cutoff - dt.timedelta(days=WEEK * w) for w in range(1, past_weeks + 1)]
    past = _signals(daily, asked).persist()
    try:
        users, silent = past.agg(F.count("*"), F.coalesce(F.sum("silent"), F.lit(0))).first()
        now = _signals(daily, [cutoff])
        if silent in (0, users):
            return now.select("user_id", F.lit((silent + 1) / (users + 2)).alias("risk"))
        vectors = VectorAssembler(inputCols=SIGNALS, outputCol="signals")
        model = LogisticRegression(featuresCol="signals", labelCol="silent", regParam=0.001).fit(vectors.transform(past))
    finally:
        past.unpersist()
    return model.transform(vectors.transform(now)).select("user_id", vector_to_array("probability")[1].alias("risk"))


def _signals(daily: DataFrame, asked: list[dt.date]) -> DataFrame:
    """Per user and date asked: how active the user was up to it, and ``silent`` after it."""
    at = F.explode(F.array(*[F.lit(d) for d in asked])).alias("asked")
    rows = daily.select("*", at).where(
        (F.col("day") <= F.date_add("asked", WEEK)) & (F.col("batch_date") <= F.date_add("asked", WEEK))
    )
    seen = (F.col("day") <= F.col("asked")) & (F.col("batch_date") <= F.col("asked"))
    age = F.datediff("asked", "day")

    def days(length: int) -> Column:
        return F.log1p(F.count_distinct(F.when(seen & (age < length), F.col("day"))))

    def events(length: int) -> Column:
        return F.log1p(F.coalesce(F.sum(F.when(seen & (age < length), F.col("n"))), F.lit(0)))

    idle, tenure = F.min(F.when(seen, age)), F.max(F.when(seen, age)) + 1
    return rows.groupBy("user_id", "asked").agg(
        *[days(n).alias(f"days_{n}") for n in SPANS], events(7).alias("events_7"), events(28).alias("events_28"),
        F.log1p(idle).alias("idle"), (idle / tenure).alias("idle_share"), F.log1p(tenure).alias("tenure"),
        F.min(F.when(F.col("day") > F.col("asked"), 0).otherwise(1)).alias("silent"),
    ).where("idle is not null")


def with_outcome(risks: DataFrame, later_facts: DataFrame, cutoff: dt.date) -> DataFrame:
    """Add ``went_silent``: no event in the seven days after ``cutoff``, as known a week later."""
    day = F.to_date("used_at")
    returned = later_facts.where((day > F.lit(cutoff)) & (day <= F.lit(cutoff + dt.timedelta(days=WEEK))))
    return risks.join(returned.select("user_id", F.lit(False).alias("gone")).distinct(), "user_id", "left").select(
        "user_id", "risk", F.coalesce("gone", F.lit(True)).alias("went_silent")
    )
