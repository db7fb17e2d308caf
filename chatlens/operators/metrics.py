"""Aggregate service metrics over the event log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions import timecols as tc
from chatlens.operators.logs import response_facts, trailing_window

RANK_PCTS = (50, 95, 99)


def value_histogram(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., value, cnt) rows: one per distinct value, pre-aggregated map-side."""
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("cnt"))


def rank_from_histogram(hist: DataFrame, value: str, by: Sequence[str] = (),
                        pcts: Sequence[int] = RANK_PCTS,
                        names: Sequence[str] | None = None) -> DataFrame:
    """Exact rank percentiles from a value histogram.

    The rank is round_half_even(p / 100 * n + 0.5) clamped to 1..n, and the
    value is the smallest one whose running count reaches it. The window
    runs over distinct values per group, never over raw rows.
    """
    names = list(names or [f"p{p}" for p in pcts])
    w = Window.partitionBy(*by).orderBy(value) if by else Window.orderBy(value)
    total = Window.partitionBy(*by) if by else Window.partitionBy()
    running = (hist.withColumn("_cum", F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_n", F.sum("cnt").over(total)))
    ranks = []
    for p, name in zip(pcts, names):
        rank = F.rint(F.lit(p / 100.0) * F.col("_n").cast("double") + F.lit(0.5))
        rank = F.least(F.greatest(rank, F.lit(1.0)), F.col("_n").cast("double"))
        ranks.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).cast("double").alias(name))
    return running.groupBy(*by).agg(F.max("_n").alias("n"), *ranks)


def rank_percentiles(logs: DataFrame, by: Sequence[str] = ("feature",)) -> DataFrame:
    """Exact rank-based latency percentiles of successful responses per group."""
    facts = response_facts(logs)
    hist = value_histogram(facts, "latency_ms", by)
    return rank_from_histogram(hist, "latency_ms", by).select(*by, "n", "p50", "p95", "p99")


def snapshot_from_parts(hist: DataFrame, sums: DataFrame, failures: DataFrame) -> DataFrame:
    """Assemble the lifetime snapshot from its three mergeable parts.

    ``hist``: (latency_ms, cnt) of successes; ``sums``: one row with
    traffic, cost_sum (decimal), cost_n, tokens_in, tokens_out, quality_sum
    (decimal), quality_n; ``failures``: (error_type, cnt).
    """
    ranks = rank_from_histogram(hist, "latency_ms", (), names=["latency_p50", "latency_p95", "latency_p99"])
    ranks = hist.agg(F.lit(1).alias("_k")).join(ranks.withColumn("_k", F.lit(1)), "_k", "left")
    errs = failures.agg(F.map_from_entries(F.collect_list(F.struct("error_type", "cnt"))).alias("error_breakdown"))
    zero = F.lit(0.0)
    return (sums.crossJoin(ranks).crossJoin(errs).select(
        F.coalesce(F.col("traffic"), F.lit(0).cast("long")).alias("traffic"),
        F.coalesce("latency_p50", zero).alias("latency_p50"),
        F.coalesce("latency_p95", zero).alias("latency_p95"),
        F.coalesce("latency_p99", zero).alias("latency_p99"),
        F.coalesce(F.bround(F.col("cost_sum") / F.col("cost_n"), 4).cast("double"), zero).alias("avg_cost_usd"),
        F.coalesce(F.bround(F.col("cost_sum"), 4).cast("double"), zero).alias("total_cost_usd"),
        F.coalesce("tokens_in", F.lit(0).cast("long")).alias("tokens_in_total"),
        F.coalesce("tokens_out", F.lit(0).cast("long")).alias("tokens_out_total"),
        F.coalesce(F.bround(F.col("quality_sum") / F.col("quality_n"), 4).cast("double"), zero).alias("quality_avg"),
        "error_breakdown"))


def snapshot_parts(logs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mergeable parts of the lifetime snapshot for a set of log rows."""
    facts = response_facts(logs)
    hist = value_histogram(facts, "latency_ms")
    cost = F.col("cost_usd").cast("decimal(18,6)")
    quality = F.col("quality_score").cast("decimal(18,6)")
    sums = facts.agg(
        F.count(F.lit(1)).alias("traffic"),
        F.sum(cost).alias("cost_sum"), F.count(cost).alias("cost_n"),
        F.sum("tokens_in").alias("tokens_in"), F.sum("tokens_out").alias("tokens_out"),
        F.sum(quality).alias("quality_sum"), F.count(quality).alias("quality_n"))
    failures = (logs.where(F.col("event") == "request_failed")
                .groupBy(F.coalesce(F.col("error_type"), F.lit("unknown")).alias("error_type"))
                .agg(F.count(F.lit(1)).alias("cnt")))
    return hist, sums, failures


def snapshot_keys(logs: DataFrame) -> DataFrame:
    """One mergeable aggregate holding every part of the snapshot.

    Rows keyed (kind, latency_ms, error_type): 'lat' rows count response
    facts per latency value with their cost, token and quality sums; 'err'
    rows count failures per error type. The same aggregation runs on a
    stream.
    """
    from chatlens.operators.logs import is_response_fact
    fact = is_response_fact()
    failed = F.col("event") == "request_failed"
    rows = logs.where(fact | failed)
    cost = F.col("cost_usd").cast("decimal(18,6)")
    quality = F.col("quality_score").cast("decimal(18,6)")
    return rows.groupBy(
        F.when(fact, F.lit("lat")).otherwise(F.lit("err")).alias("kind"),
        F.when(fact, F.col("latency_ms")).alias("latency_ms"),
        F.when(~fact, F.coalesce(F.col("error_type"), F.lit("unknown"))).alias("error_type"),
    ).agg(F.count(F.lit(1)).alias("cnt"), F.sum(F.when(fact, cost)).alias("cost_sum"),
          F.count(F.when(fact, cost)).alias("cost_n"), F.sum(F.when(fact, F.col("tokens_in"))).alias("tokens_in"),
          F.sum(F.when(fact, F.col("tokens_out"))).alias("tokens_out"),
          F.sum(F.when(fact, quality)).alias("quality_sum"), F.count(F.when(fact, quality)).alias("quality_n"))


def snapshot_from_keys(keys: DataFrame) -> DataFrame:
    """The lifetime snapshot from ``snapshot_keys`` rows."""
    lat = keys.where(F.col("kind") == "lat")
    hist = lat.select("latency_ms", "cnt")
    sums = lat.agg(F.sum("cnt").alias("traffic"), F.sum("cost_sum").alias("cost_sum"),
                   F.sum("cost_n").alias("cost_n"), F.sum("tokens_in").alias("tokens_in"),
                   F.sum("tokens_out").alias("tokens_out"), F.sum("quality_sum").alias("quality_sum"),
                   F.sum("quality_n").alias("quality_n"))
    failures = keys.where(F.col("kind") == "err").select("error_type", "cnt")
    return snapshot_from_parts(hist, sums, failures)


def metrics_snapshot(logs: DataFrame) -> DataFrame:
    """Lifetime metrics over successful requests plus failures per error type.

    The log is scanned and aggregated once; the small keyed aggregate is
    materialised and every part of the snapshot is read from it.
    """
    from chatlens.session import materialize
    return snapshot_from_keys(materialize(snapshot_keys(logs)))


def approx_latency_percentiles(logs: DataFrame, step: str = "1 hour", accuracy: int = 1000) -> DataFrame:
    """Approximate p50/p95/p99 latency per bucket with an exact row count.

    ``percentile_approx`` keeps a bounded summary per bucket; its rank
    error is at most n / accuracy.
    """
    facts = response_facts(logs)
    agg = facts.groupBy(tc.bucket("ts", step).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("_p"))
    return agg.select("bucket", "n", *[F.col("_p")[i].cast("double").alias(n)
                                       for i, n in enumerate(("p50", "p95", "p99"))])


def daily_active_users_approx(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact line count and HyperLogLog++ distinct users and sessions."""
    timed = logs.where(F.col("ts").isNotNull())
    return timed.groupBy(tc.local_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("user_id_hash", rsd).alias("users"),
        F.approx_count_distinct("session_id", rsd).alias("sessions"))


def session_usage(logs: DataFrame) -> DataFrame:
    """Requests, outcomes, time span, tokens and cost per chat session."""
    rows = logs.where(F.col("session_id").isNotNull())
    timed = F.col("ts").isNotNull()
    from chatlens.operators.logs import is_response_fact
    fact = is_response_fact()
    zero = F.lit(0).cast("long")
    return rows.groupBy("session_id").agg(
        F.min(F.when(timed, F.col("user_id_hash"))).alias("user_id_hash"),
        F.count_if(timed & (F.col("event") == "request_received")).alias("requests"),
        F.count_if(fact).alias("responses"),
        F.count_if(timed & (F.col("event") == "request_failed")).alias("failures"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.coalesce(F.sum(F.when(fact, F.col("tokens_in"))), zero).alias("tokens_in"),
        F.coalesce(F.sum(F.when(fact, F.col("tokens_out"))), zero).alias("tokens_out"),
        F.coalesce(F.sum(F.when(fact, F.col("cost_usd"))), F.lit(0.0)).alias("cost_usd"))


def top_users_by_cost(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the greatest spend and their share of all spend."""
    facts = response_facts(logs).where(F.col("user_id_hash").isNotNull())
    per_user = facts.groupBy("user_id_hash").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("tokens_out").alias("tokens_out"),
        F.sum("cost_usd").alias("cost_usd"))
    top = per_user.orderBy(F.col("cost_usd").desc(), F.col("user_id_hash").asc()).limit(k)
    total = facts.agg(F.sum("cost_usd").alias("_total"))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("cost_usd").desc(), F.col("user_id_hash").asc())))
    return ranked.crossJoin(total).select(
        F.col("rank").cast("int"), "user_id_hash", "responses", "tokens_out", "cost_usd",
        (F.try_divide("cost_usd", "_total") * F.lit(100.0)).alias("share_pct"))


def daily_cost(logs: DataFrame, tz: str = "UTC+7", budget: float = 2.5) -> DataFrame:
    """Spend per local day, idle days included, against the daily budget."""
    facts = response_facts(logs)
    from chatlens.session import materialize
    agg = materialize(facts.groupBy(tc.local_date("ts", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("responses"), F.sum("tokens_in").alias("tokens_in"),
        F.sum("tokens_out").alias("tokens_out"), F.sum("cost_usd").alias("cost_usd")))
    days = (agg.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
            .where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("day")))
    zero = F.lit(0).cast("long")
    out = days.join(agg, "day", "left").select(
        "day", F.coalesce("responses", zero).alias("responses"),
        F.coalesce("tokens_in", zero).alias("tokens_in"),
        F.coalesce("tokens_out", zero).alias("tokens_out"),
        F.coalesce("cost_usd", F.lit(0.0)).alias("cost_usd"))
    return out.withColumn("over_budget", F.col("cost_usd") >= F.lit(budget))


def usage_by_feature_model(logs: DataFrame, window: int | None = None) -> DataFrame:
    """Responses, tokens and cost per (feature, model), per feature and in total."""
    facts = response_facts(trailing_window(logs, window))
    measures = [F.count(F.lit(1)).alias("responses"), F.sum("tokens_in").alias("tokens_in"),
                F.sum("tokens_out").alias("tokens_out"), F.sum("cost_usd").alias("cost_usd")]
    grouped = (facts.rollup("feature", "model").agg(F.grouping_id().alias("_g"), *measures)
               .where(F.col("_g") < 3)
               .withColumn("level", F.when(F.col("_g") == 0, "feature_model").otherwise("feature"))
               .drop("_g"))
    total = facts.agg(*measures).select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("feature"),
        F.lit(None).cast("string").alias("model"), "responses", "tokens_in", "tokens_out", "cost_usd")
    zero = F.lit(0).cast("long")
    out = grouped.unionByName(total).select(
        "level", "feature", "model", "responses",
        F.coalesce("tokens_in", zero).alias("tokens_in"),
        F.coalesce("tokens_out", zero).alias("tokens_out"),
        F.coalesce("cost_usd", F.lit(0.0)).alias("cost_usd"))
    return out.withColumn(
        "out_in_ratio",
        F.when(F.col("tokens_in") != 0, F.col("tokens_out") / F.col("tokens_in")))


def price_requests(logs: DataFrame, in_price=3, out_price=15) -> DataFrame:
    """Every response re-priced exactly, with a flag where the logged cost disagrees."""
    from chatlens.functions.scoring import price
    rows = logs.where((F.col("event") == "response_sent") & F.col("tokens_in").isNotNull()
                      & F.col("tokens_out").isNotNull())
    cost = price(F.col("tokens_in"), F.col("tokens_out"), in_price, out_price)
    priced = rows.select("ts", "correlation_id", "model", "tokens_in", "tokens_out",
                         cost.alias("cost_usd"), F.col("cost_usd").alias("logged_cost_usd"))
    mismatch = (F.col("logged_cost_usd").isNull()
                | (F.abs(F.col("logged_cost_usd") - F.col("cost_usd").cast("double")) > F.lit(0.0000005)))
    return priced.withColumn("mismatch", mismatch)


def flag_doubtful_answers(logs: DataFrame) -> DataFrame:
    """Each response fact with whether its preview looks doubtful."""
    from chatlens.functions.scoring import doubtful_answer
    facts = response_facts(logs)
    return facts.select("ts", "correlation_id", "feature",
                        doubtful_answer(F.col("answer_preview")).alias("doubtful"))


def cost_by_model_daily(logs: DataFrame, tz: str = "UTC+7") -> DataFrame:
    """Spend and tokens per local day and model, with the model's share of the day.

    Shows which model drives a day's cost; a null model is its own group.
    """
    facts = response_facts(logs)
    per = facts.groupBy(tc.local_date("ts", tz).alias("day"), "model").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("tokens_in").alias("tokens_in"),
        F.sum("tokens_out").alias("tokens_out"), F.sum("cost_usd").alias("cost_usd"))
    day_total = F.sum("cost_usd").over(Window.partitionBy("day"))
    return per.withColumn("day_share_pct",
                          F.when(day_total != 0, F.col("cost_usd") / day_total * F.lit(100.0)))
