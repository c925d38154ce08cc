"""Usage forecasts: one regression learned across all series of all formats and tiers.

Shares span several powers of ten, so the model works on their logarithms. What it knows of a pokemon in a
month is its present share, the mean and number of its months so far, and how its format and tier stand;
what it learns is the share in the next month that has a report. Months that a pokemon misses are
not read as zero.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["format_id", "elo_tier", "pokemon"]
# Added before taking logarithms, so that a share of zero has one.
SMALL = 0.01
FEATURES = ["level", "mean_level", "months", "table_level"]


def usage_features(usage: DataFrame) -> DataFrame:
    """Each usage row with what is known by its month, and `target`, the pokemon's next logarithm (or NULL)."""
    so_far = Window.partitionBy(*SERIES).orderBy("month")
    level = usage.select("month", *SERIES, "usage_pct", F.log(F.greatest("usage_pct", F.lit(0.0)) + SMALL).alias("level"))
    known = level.filter("NOT isnan(level)").select(
        "*", F.avg("level").over(so_far).alias("mean_level"), F.log(F.count(F.lit(1)).over(so_far)).alias("months"), F.lead("level").over(so_far).alias("target"))
    table = level.groupBy("month", "format_id", "elo_tier").agg(F.avg("level").alias("table_level"))
    return known.join(table, ["month", "format_id", "elo_tier"])


def usage_forecast(usage: DataFrame, known_before: str = None, reg: float = 0.01) -> DataFrame:
    """The forecast share of each pokemon in the month after its format and tier's latest report.

    With `known_before` ('yyyy-MM') only earlier months are used, as they stood then. A table without two
    months of any pokemon gives the present shares. Columns: month, format_id, elo_tier, pokemon,
    last_usage_pct, forecast_pct.
    """
    if known_before is not None:
        usage = usage.filter(F.col("month") < known_before)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(usage_features(usage))
    learned = rows.filter("target IS NOT NULL")
    latest = rows.withColumn("latest", F.max("month").over(Window.partitionBy("format_id", "elo_tier"))).filter("month = latest")
    if learned.isEmpty():
        forecast = latest.withColumn("prediction", F.col("level"))
    else:
        forecast = LinearRegression(labelCol="target", regParam=reg).fit(learned).transform(latest)
    coming = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    return forecast.select(coming.alias("month"), *SERIES, F.col("usage_pct").alias("last_usage_pct"),
                           F.greatest(F.exp("prediction") - SMALL, F.lit(0.0)).alias("forecast_pct"))
