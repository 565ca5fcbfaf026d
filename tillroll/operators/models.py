"""Member value models and demand forecasts, trained with Spark MLlib.

Features are per-member aggregates of purchase lines (one row per member,
folded on the map side); MLlib's estimators then run distributed over those
rows.  Nothing is collected to the driver except model coefficients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.expressions import is_purchase
from tillroll.operators.baskets import order_tasks

RFM_FEATURES = ("log_recency", "log_orders", "log_amount")


def _facts_in_one_pass(buys: DataFrame, recent: F.Column) -> DataFrame:
    return (buys.groupBy("member_id")
            .agg(F.max("date_id").alias("last_date"), F.min("date_id").alias("first_date"),
                 F.countDistinct("order_id").alias("orders"),
                 F.countDistinct("date_id").alias("active_days"),
                 F.sum("rrp_amount").cast("double").alias("amount"),
                 F.countDistinct("product_line").alias("lines_bought"),
                 F.sum(recent.cast("int")).alias("recent_lines")))


def _facts_by_order(buys: DataFrame, recent: F.Column, tasks: int) -> DataFrame:
    """The same facts with bounded memory: no line is copied for each value
    that is counted, and lines fold in ``tasks`` tasks, where their order is."""
    totals = (buys.select("member_id", "order_id", "date_id", "rrp_amount")
              .repartition(tasks, "member_id", "order_id")
              .groupBy("member_id", "order_id")
              .agg(F.max("date_id").alias("last_date"), F.min("date_id").alias("first_date"),
                   F.sum("rrp_amount").alias("amount"), F.sum(recent.cast("int")).alias("recent_lines"))
              .groupBy("member_id")
              .agg(F.max("last_date").alias("last_date"), F.min("first_date").alias("first_date"),
                   F.count("order_id").alias("orders"), F.sum("amount").cast("double").alias("amount"),
                   F.sum("recent_lines").alias("recent_lines")))

    def different(column: str, name: str) -> DataFrame:
        return buys.select("member_id", column).distinct().groupBy("member_id").agg(F.count(column).alias(name))

    return (totals.join(different("date_id", "active_days"), "member_id")
            .join(different("product_line", "lines_bought"), "member_id"))


def member_features(lines: DataFrame, cutoff: dt.date, tasks: int | None = None) -> DataFrame:
    """Per member, from purchase lines dated before ``cutoff``: recency,
    frequency, spend, tenure, variety and recent activity.  With ``tasks``
    they are folded by order in so many tasks, which gives the same rows in
    another order."""
    buys = lines.where(is_purchase() & F.col("member_id").isNotNull() & (F.col("date_id") < F.lit(cutoff)))
    recent = F.col("date_id") >= F.lit(cutoff - dt.timedelta(days=365))
    agg = _facts_by_order(buys, recent, tasks) if tasks else _facts_in_one_pass(buys, recent)
    return agg.select(
        "member_id", "last_date", "orders", "amount",
        F.datediff(F.lit(cutoff), "last_date").alias("recency_days"),
        F.datediff(F.lit(cutoff), "first_date").alias("tenure_days"),
        F.log1p(F.datediff(F.lit(cutoff), "last_date").cast("double")).alias("log_recency"),
        F.log1p(F.col("orders").cast("double")).alias("log_orders"),
        F.log1p(F.greatest(F.col("amount"), F.lit(0.0))).alias("log_amount"),
        F.log1p(F.col("active_days").cast("double")).alias("log_active_days"),
        F.log1p(F.col("lines_bought").cast("double")).alias("log_lines"),
        F.log1p(F.col("recent_lines").cast("double")).alias("log_recent_lines"),
        F.log1p(F.datediff(F.lit(cutoff), "first_date").cast("double")).alias("log_tenure"),
    )


def member_rfm_kmeans(lines: DataFrame, as_of: dt.date, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster buying members on standardised log recency, frequency and
    spend.  Segments are numbered by their centre's spend, 0 the lowest."""
    feats = member_features(lines, as_of)  # the clusters found depend on the order of these rows
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(RFM_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed),
    ]).fit(feats)
    scored = model.transform(feats)
    centres = model.stages[-1].clusterCenters()
    order = sorted(range(len(centres)), key=lambda i: (centres[i][2], centres[i][1]))
    mapping = F.create_map(*[x for rank, c in enumerate(order) for x in (F.lit(c), F.lit(rank))])
    return scored.select("member_id", "recency_days", "orders", F.col("amount").alias("amount"),
                         mapping[F.col("_cluster")].cast("int").alias("segment"))


PROPENSITY_FEATURES = ("log_recency", "log_orders", "log_amount", "log_active_days",
                       "log_lines", "log_recent_lines", "log_tenure")


def _bought_between(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return (lines.where(is_purchase() & F.col("member_id").isNotNull()
                        & (F.col("date_id") >= F.lit(start)) & (F.col("date_id") < F.lit(end)))
            .select("member_id").distinct().withColumn("label", F.lit(1.0)))


def member_repurchase_propensity(lines: DataFrame, cutoff: dt.date, horizon_days: int = 365) -> DataFrame:
    """Probability that each past buyer buys within ``horizon_days`` after
    ``cutoff``, from rows dated before the cutoff only.

    A logistic regression is trained one horizon earlier: features before
    ``cutoff - horizon`` against purchases in [cutoff - horizon, cutoff),
    then applied to features before ``cutoff``.
    """
    train_cut = cutoff - dt.timedelta(days=horizon_days)
    tasks = order_tasks(lines)
    train = (member_features(lines, train_cut, tasks)
             .join(_bought_between(lines, train_cut, cutoff), "member_id", "left")
             .fillna({"label": 0.0}))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(PROPENSITY_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", probabilityCol="_p",
                           regParam=0.01, maxIter=50),
    ]).fit(train)
    scored = model.transform(member_features(lines, cutoff, tasks))
    return scored.select("member_id", vector_to_array("_p")[1].alias("propensity"))


def weekly_line_units(lines: DataFrame) -> DataFrame:
    """Units per product line and week (weeks start on Monday)."""
    return (lines.where(is_purchase())
            .groupBy("product_line", F.date_trunc("week", "date_id").cast("date").alias("week_start"))
            .agg(F.sum("sales_qty").alias("units")))


def weekly_line_demand_forecast(lines: DataFrame, horizon_weeks: int = 13,
                                history_end: dt.date | None = None) -> DataFrame:
    """Forecast weekly units per product line for the ``horizon_weeks``
    weeks after the last complete week (or the last before ``history_end``).  A week is
    complete if the lines reach its Sunday.

    Seasonal naive with level correction: the same week one year earlier,
    scaled by the ratio of the last 13 weeks to the same 13 weeks a year
    before; lines without a year of history use their last-13-week mean.
    Missing weeks count as zero units.
    """
    weekly = weekly_line_units(lines)
    if history_end is not None:
        weekly = weekly.where(F.col("week_start") < F.lit(history_end))
    last_day = lines.agg(F.max("date_id")).first()[0]
    if last_day is not None:
        weekly = weekly.where(F.date_add("week_start", 6) <= F.lit(last_day))
    last_week = weekly.agg(F.max("week_start").alias("w")).first()["w"]
    if last_week is None:
        return weekly.select("product_line", "week_start", F.col("units").cast("double").alias("forecast_units"))
    recent_from = last_week - dt.timedelta(weeks=12)
    year_ago_to = last_week - dt.timedelta(weeks=52)
    year_ago_from = recent_from - dt.timedelta(weeks=52)
    level = (weekly.groupBy("product_line")
             .agg(F.sum(F.when(F.col("week_start") >= F.lit(recent_from), F.col("units"))).alias("_recent"),
                  F.sum(F.when(F.col("week_start").between(F.lit(year_ago_from), F.lit(year_ago_to)),
                               F.col("units"))).alias("_year_ago")))
    horizon = (level.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))))
               .withColumn("week_start", F.date_add(F.lit(last_week), F.col("h") * 7))
               .withColumn("_season_week", F.date_sub("week_start", 52 * 7)))
    season = weekly.select(F.col("product_line").alias("_season_line"),
                           F.col("week_start").alias("_season_week"), F.col("units").alias("_season"))
    cond = (F.col("product_line").eqNullSafe(F.col("_season_line"))
            & (F.col("_season_week") == F.col("_at_season_week")))
    joined = (horizon.withColumnRenamed("_season_week", "_at_season_week")
              .join(season, cond, "left"))
    ratio = F.when(F.col("_year_ago") > 0, F.col("_recent") / F.col("_year_ago"))
    seasonal = F.coalesce(F.col("_season"), F.lit(0)) * ratio
    fallback = F.coalesce(F.col("_recent"), F.lit(0)) / F.lit(13.0)
    forecast = F.greatest(F.coalesce(seasonal, fallback), F.lit(0.0))
    w = Window.partitionBy("product_line").orderBy("week_start")
    return joined.select("product_line", "week_start", F.col("h").alias("weeks_ahead"),
                         forecast.cast("double").alias("forecast_units")) \
        .withColumn("cumulative_units", F.sum("forecast_units").over(w))
