"""Compare rows that share a bucket, in tasks of bounded size.

Near-duplicate searches deal each row into several buckets and compare the rows of each bucket. A bucket may hold any
number of rows. One with more than ``BLOCK`` is cut into blocks, and every pair of blocks is a task of its own, so
all its pairs are compared and no task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 2000


def with_blocks(rows: DataFrame, light: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """``rows`` (node long, buckets array<long>, others), one for each bucket and pair of blocks to compare.

    ``light`` may give the same nodes and buckets more cheaply; it is read to count the rows of each bucket.

    Adds ``bucket``, ``low``, ``high`` (the key of a task) and ``block`` (the row's own block, one of the two).
    """
    light = (rows if light is None else light).select("node", F.explode("buckets").alias("bucket"))
    sizes = (light.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > block)
             .select("bucket", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    # Only rows in large buckets get an entry here.
    large = (light.join(sizes, "bucket").groupBy("node")
             .agg(F.map_from_entries(F.collect_list(F.struct("bucket", "blocks"))).alias("large")))
    parts = F.coalesce(F.col("large")[F.col("bucket")], F.lit(1))
    return (
        rows.join(large, "node", "left").withColumn("bucket", F.explode("buckets"))
        .withColumn("blocks", parts)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .drop("large", "blocks", "other")
    )


def wanted_pairs(buckets: list[list[int]], bucket: int, block: np.ndarray, across: bool) -> np.ndarray:
    """Which pairs of a task's rows are to be compared here, as a symmetric matrix.

    ``across`` says that the task is for two blocks (``low`` and ``high`` differ), whether or not ``block`` still has
    rows of both: only pairs across them are compared. Rows that also meet in a smaller bucket are compared there alone.
    """
    n = len(block)
    wanted = block[:, None] != block[None, :] if across else ~np.eye(n, dtype=bool)
    sizes = [len(b) for b in buckets]
    flat = np.fromiter((x for b in buckets for x in b), dtype=np.int64, count=sum(sizes))
    owner = np.repeat(np.arange(n), sizes)
    owner, flat = owner[flat < bucket], flat[flat < bucket]
    order = np.argsort(flat, kind="stable")
    owner, flat = owner[order], flat[order]
    for members in np.split(owner, np.flatnonzero(np.diff(flat)) + 1):
        if len(members) > 1:
            wanted[np.ix_(members, members)] = False
    return wanted


def roots(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each row, the smallest node it is connected to through ``linked`` (a symmetric matrix)."""
    labels = nodes.copy()
    far = np.iinfo(np.int64).max
    while True:
        best = np.minimum(labels, np.where(linked, labels[None, :], far).min(axis=1))
        if (best == labels).all():
            return labels
        labels = best
