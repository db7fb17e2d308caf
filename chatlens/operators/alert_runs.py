"""Alert episodes put together from breach runs that are kept per day.

An episode can only change where minutes changed. So each day keeps one row with its runs
of breaching minutes, and new minutes mean judging their own day and the two after it, as
far as the cost rule looks back. Runs that meet at midnight are joined when the episodes
are read, which takes the rows of days and not the minutes of all history.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.operators.alerts import SCORE_SUM, minute_ts

DAY = 1440
# Days whose minutes can matter to a day, with itself: the cost rule looks 1,500 minutes back.
REACH = 3
# Per rule: severity and the minutes that a breach must last.
RULES = {"high_latency_p95": ("P2", 30), "high_error_rate": ("P1", 5), "cost_budget_spike": ("P2", 15),
         "quality_drop": ("P2", 15)}
DAY_ROWS = ("day_no long, first_fact long, last_fact long, last_finished long, "
            "runs array<struct<rule: string, s: long, e: long, worst: double>>")


def day_number(minute: str = "m"):
    """Days since the epoch of a minute counted from there."""
    return F.floor(F.col(minute) / DAY)


def days_to_judge(changed: Collection[int]) -> list[int]:
    """The days whose runs may differ once minutes of the ``changed`` days do."""
    return sorted({day + i for day in changed for i in range(REACH)})


def days_to_read(judged: Collection[int]) -> list[int]:
    """The days whose minutes it takes to judge the days ``judged``."""
    return sorted({day - i for day in judged for i in range(REACH)})


def _breaches(minutes: DataFrame) -> DataFrame:
    """Minutes that break the latency, error or quality rule, with the measured value."""
    finished = F.col("failed") + F.col("ok")
    latency = F.when(F.col("facts") > 0, F.col("p95"))
    errors = F.when(finished > 0, F.col("failed") / finished * 100.0)
    quality = F.when(F.col("q_n") > 0, (F.col("q_sum").cast(SCORE_SUM) / F.col("q_n").cast("decimal(10,0)"))
                     .cast("double"))
    judged = [("high_latency_p95", latency, latency > 5000), ("high_error_rate", errors, errors > 5),
              ("quality_drop", quality, quality < 0.8)]
    return (minutes.select("day_no", "m", F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), value.cast("double").alias("value"), breach.alias("breach"))
        for rule, value, breach in judged]))).where("breach").drop("breach"))


def _cost_breaches(minutes: DataFrame, days: DataFrame, first_fact: int) -> DataFrame:
    """Minutes whose trailing hour cost over twice the hourly mean of the day before it."""
    spine = days.select("day_no", F.explode(F.sequence(
        (F.col("day_no") - REACH + 1) * DAY, (F.col("day_no") + 1) * DAY - 1)).alias("m"))
    by_minute = Window.partitionBy("day_no").orderBy("m")
    total = F.sum(F.coalesce("cost", F.lit(0.0))).over(by_minute.rowsBetween(Window.unboundedPreceding, 0))
    spent = spine.join(minutes.where("facts > 0").select("m", "cost"), "m", "left").withColumn("total", total)
    spent = spent.withColumns({"hour_ago": F.lag("total", 60).over(by_minute),
                               "start": F.lag("total", 1500).over(by_minute)})
    hourly = F.col("total") - F.col("hour_ago")
    return (spent.where((F.col("m") >= F.col("day_no") * DAY) & (F.col("m") >= first_fact + 1499)
                        & (hourly > (F.col("hour_ago") - F.col("start")) / 24.0 * 2.0))
            .select("day_no", "m", F.lit("cost_budget_spike").alias("rule"), hourly.alias("value")))


def _worst(value: str, rule: str = "rule"):
    return F.when(F.col(rule) == "quality_drop", F.min(value)).otherwise(F.max(value))


def runs_by_day(minutes: DataFrame, judged: Collection[int], first_fact: int | None) -> DataFrame:
    """One row for each day of ``judged``: its breach runs and where its minutes begin and end.

    ``minutes`` holds the stored measures of at least ``days_to_read(judged)``, and
    ``first_fact`` is the first minute of all that has a successful response. Minutes
    after the last response are judged as well; readers cut them off.
    """
    days = minutes.sparkSession.createDataFrame([(day,) for day in judged], "day_no long")
    near = minutes.withColumn("day_no", day_number())
    own = near.join(F.broadcast(days), "day_no")
    breaches = _breaches(own)
    if first_fact is not None:
        breaches = breaches.unionByName(_cost_breaches(minutes, days, first_fact))
    place = F.row_number().over(Window.partitionBy("day_no", "rule").orderBy("m"))
    runs = (breaches.withColumn("run", F.col("m") - place).groupBy("day_no", "rule", "run")
            .agg(F.min("m").alias("s"), F.max("m").alias("e"), _worst("value").alias("worst"))
            .groupBy("day_no").agg(F.collect_list(F.struct("rule", "s", "e", "worst")).alias("runs")))
    fact = F.when(F.col("facts") > 0, F.col("m"))
    seen = own.groupBy("day_no").agg(
        F.min(fact).alias("first_fact"), F.max(fact).alias("last_fact"),
        F.max(F.when(F.col("failed") + F.col("ok") > 0, F.col("m"))).alias("last_finished"))
    return (days.join(seen, "day_no", "left").join(runs, "day_no", "left")
            .select("day_no", "first_fact", "last_fact", "last_finished", "runs"))


def joined_runs(day_rows: DataFrame) -> DataFrame:
    """All breach runs, joined across midnight: rule, s, e, worst and the rule's last minute."""
    last = day_rows.agg(F.max("last_fact").alias("last_fact"), F.max("last_finished").alias("last_finished"))
    parts = (day_rows.select(F.inline("runs")).crossJoin(F.broadcast(last))
             .withColumn("last", F.when(F.col("rule") == "high_error_rate", F.col("last_finished"))
                         .otherwise(F.col("last_fact")))
             .where("s <= last").withColumn("e", F.least("e", "last")))
    in_order = Window.partitionBy("rule").orderBy("s")
    parts = parts.withColumn("new", F.coalesce(F.lag("e").over(in_order) != F.col("s") - 1, F.lit(True)).cast("int"))
    return (parts.withColumn("run", F.sum("new").over(in_order)).groupBy("rule", "run")
            .agg(F.min("s").alias("s"), F.max("e").alias("e"), _worst("worst").alias("worst"), F.max("last").alias("last"))
            .drop("run").withColumn("minutes", F.col("e") - F.col("s") + 1))


def _rules(runs: DataFrame) -> DataFrame:
    return F.broadcast(runs.sparkSession.createDataFrame(
        [(rule, *rest) for rule, rest in RULES.items()], "rule string, severity string, hold long"))


def episodes_of(runs: DataFrame) -> DataFrame:
    """The runs that lasted long enough to alert, as episodes."""
    return (runs.join(_rules(runs), "rule").where("minutes >= hold").select(
        "rule", "severity", minute_ts(F.col("s")).alias("started_at"),
        minute_ts(F.col("s") + F.col("hold")).alias("fired_at"),
        F.when(F.col("e") < F.col("last"), minute_ts(F.col("e") + 1)).alias("resolved_at"),
        F.col("minutes").alias("breach_minutes"), "worst"))


def states_of(runs: DataFrame) -> DataFrame:
    """Each rule's state at its last minute: firing, pending, resolved or ok, with the open run."""
    is_open = F.col("e") == F.col("last")
    found = _rules(runs).join(runs, "rule", "left").groupBy("rule", "hold").agg(
        F.max(F.when(is_open, F.col("s"))).alias("s"),
        F.coalesce(F.max(F.when(is_open, F.col("minutes"))), F.lit(0).cast("long")).alias("run_minutes"),
        F.coalesce(F.bool_or(~is_open & (F.col("minutes") >= F.col("hold"))), F.lit(False)).alias("closed"))
    state = (F.when(F.col("run_minutes") >= F.col("hold"), "firing").when(F.col("run_minutes") > 0, "pending")
             .when(F.col("closed"), "resolved").otherwise("ok"))
    return found.select("rule", state.alias("state"), minute_ts(F.col("s")).alias("run_started_at"), "run_minutes")
