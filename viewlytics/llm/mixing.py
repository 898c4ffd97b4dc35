"""Mix sources to target weights by repeating documents a random, reproducible number of times.

A source with n documents and target weight w gets the mean repetition rate w * total / n. Each document's count is
drawn from the Poisson distribution with that mean: a hash of seed and document gives a uniform number, and the
inverse of the distribution function turns it into a count. Documents are repeated by their count, and a hash of
document and copy deals all rows out at random. Everything is a built-in DataFrame function, and the same input
gives the same output on any cluster.

A null source is a source of its own. A null id or text is hashed as null. Rows that are equal in id and text get
the same count. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlytics.session import scratch_path

# Above this mean, a count is the sum of several draws with a smaller mean, which has the same distribution.
MAX_MEAN = 64.0
# Up to this many sources, their rates (under 2 KB each) are sent to every task.
BROADCAST_SOURCES = 10_000


def _uniform(*of: Column) -> Column:
    """A number in [0, 1) from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) * F.lit(2.0 ** -53)


def source_rates(documents: DataFrame, weights: Mapping[str, float] | None = None, power: float = 0.5) -> DataFrame:
    """source, mean (repetition rate), draws, cdf (of the Poisson distribution with mean ``mean / draws``).

    ``weights`` gives each source's share of the mix, in any unit; sources it leaves out get none. Without it, a
    source weighs its number of documents to ``power``, which lifts small sources and dampens large ones.
    """
    sizes = documents.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("n", F.lit(power)))
    else:
        pairs = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None)
        weighed = sizes.withColumn("weight", F.coalesce(pairs[F.col("source")] if weights else pairs, F.lit(0.0)))
    total = weighed.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    mean = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight") * F.col("all_n") / F.col("n"))
    # The table of totals is a single row.
    rates = weighed.join(F.broadcast(total)).select("source", F.coalesce(mean, F.lit(0.0)).alias("mean"))
    rates = rates.withColumn("draws", F.greatest(F.lit(1), F.ceil(F.col("mean") / MAX_MEAN)).cast("int"))
    each = F.col("mean") / F.col("draws")
    # Terms up to 12 deviations and 20 past the mean reach 1 within double precision.
    terms = F.sequence(F.lit(1), F.ceil(each + 12 * F.sqrt(each) + 20).cast("int"))
    start = F.struct(F.exp(-each).alias("p"), F.array(F.exp(-each)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * each / k
        return F.struct(p.alias("p"), F.array_append(state["sums"], F.element_at(state["sums"], -1) + p).alias("sums"))

    return rates.withColumn("cdf", F.aggregate(terms, start, add, lambda state: state["sums"]))


def mix(documents: DataFrame, weights: Mapping[str, float] | None = None, power: float = 0.5,
        seed: int = 0, number: str = "copy") -> DataFrame:
    """``documents`` (doc_id, text, source, others), repeated to the target weights and dealt out at random.

    Adds the copy's number, from 1, as ``number``. Other columns stay, whatever their names, except one named like that,
    which is replaced.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "source-rates")
    source_rates(documents, weights, power).write.parquet(folder)
    rates = spark.read.parquet(folder).select(F.struct("source", "draws", "cdf").alias("rate"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # The row travels as one struct, so its column names clash with nothing.
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns if c.lower() != number.lower()]).alias("row"))
    rows = rows.withColumn("key", F.xxhash64(F.lit(seed), "row.doc_id", "row.text"))
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("rate.draws")), F.lit(0),
        lambda so_far, i: so_far + F.size(F.filter(F.col("rate.cdf"), lambda p: p <= _uniform(F.col("key"), i))))
    return (
        rows.join(rates, F.col("row.source").eqNullSafe(F.col("rate.source")))
        .withColumn("times", drawn).where("times > 0")
        .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed), "key", "copy"))
        .repartition("place").sortWithinPartitions("place")
        .select("row.*", F.col("copy").alias(number))
    )
