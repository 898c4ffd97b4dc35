"""Titles to recommend to each viewer, learned from what all viewers watched.

Matrix factorisation (alternating least squares for implicit feedback, from Spark ML) gives every viewer and every title
a short vector; their product says how well a title suits a viewer. Each watched (viewer, title) pair counts once for
training, weighted by the logarithm of its views, so one very active viewer or a title played in a loop doesn't dominate.

Spark ML scores viewers against titles block by block and keeps the best few. A viewer's own titles must be taken out
again, so a viewer of 300 titles needs the best 310. To keep lists short, viewers are scored in groups by the number of
titles that they know: up to 16, up to 32, and so on.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.functions.columns import content_title, watched
from viewlytics.operators.content import date_column
from viewlytics.session import scratch_path

# Viewers who know up to this many titles are scored together; each further group knows up to twice as many.
FEW_TITLES = 16


def watched_titles(events: DataFrame) -> DataFrame:
    """Watched events with a viewer, a title and a date: userId, realtitle, eventDate."""
    return watched(events).select(
        "userId", content_title().alias("realtitle"), date_column(events).alias("eventDate")).dropna()


def _numbered(rows: DataFrame, column: str, number: str) -> DataFrame:
    """Each distinct value of ``column`` with a number from 0 without gaps, which ALS needs to fit its integers.

    Values are numbered within their partition; a partition's base is the size of those before it.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, number)
    place = F.monotonically_increasing_id()
    rows.select(column).distinct().select(column, place.alias("place")).write.parquet(path)
    values = spark.read.schema(f"{column} string, place long").parquet(path)
    part = F.shiftright("place", 33)
    # One row for each partition, so this window is small.
    sizes = values.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return values.join(sizes.select("part", before.alias("base")), part == F.col("part")).select(
        column, (F.col("base") + F.col("place").bitwiseAND((1 << 33) - 1)).cast("int").alias(number))


def title_recommendations(events: DataFrame, as_of: str = "2025-06-15", n: int = 10, rank: int = 16,
                          seed: int = 7) -> DataFrame:
    """For every viewer who watched something by ``as_of``, the ``n`` best titles new to them: userId, rank, realtitle,
    score.

    Only titles watched by ``as_of`` are recommended, and nothing later is learned from. Viewers who know almost every
    title get what is left. Of equal scores, the title first in order comes first.
    """
    spark = events.sparkSession
    known = watched_titles(events).where(F.col("eventDate") <= F.lit(as_of).cast("date"))
    views = known.groupBy("userId", "realtitle").agg(F.log1p(F.count("*")).cast("float").alias("weight"))
    viewers, titles = _numbered(views, "userId", "viewer"), _numbered(views, "realtitle", "title")
    path = scratch_path(spark, "views")
    views.join(viewers, "userId").join(titles, "realtitle").select("viewer", "title", "weight").write.parquet(path)
    numbered = spark.read.schema("viewer int, title int, weight float").parquet(path)
    if numbered.isEmpty():
        return spark.createDataFrame([], "userId string, rank int, realtitle string, score double")
    model = ALS(userCol="viewer", itemCol="title", ratingCol="weight", implicitPrefs=True, rank=rank, maxIter=8,
                regParam=0.1, alpha=10.0, seed=seed).fit(numbered)

    sizes = numbered.groupBy("viewer").agg(F.count("*").alias("known"))
    most = sizes.agg(F.max("known")).first()[0]
    found, low, high = [], 0, FEW_TITLES
    while low < most:
        group = sizes.where((F.col("known") > low) & (F.col("known") <= high)).select("viewer")
        best = model.recommendForUserSubset(group, n + min(high, most))
        found.append(best.select("viewer", F.explode("recommendations").alias("best")).select("viewer", "best.*"))
        low, high = high, high * 2
    scored = found[0]
    for more in found[1:]:
        scored = scored.unionByName(more)
    order = Window.partitionBy("viewer").orderBy(F.desc("rating"), "realtitle")
    return (
        scored.join(numbered, ["viewer", "title"], "left_anti").join(titles, "title")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
        .join(viewers, "viewer").select("userId", "rank", "realtitle", F.col("rating").cast("double").alias("score"))
    )
