"""Segment members by the category mix of their purchases."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from posmart.operators.masters import with_categories
from posmart.operators.sales import has_card
from posmart.session import materialize


def cluster_members_by_category(
    lines: DataFrame,
    products: DataFrame,
    items: DataFrame,
    num_segments: int = 6,
    min_lines: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Cluster members with k-means on their share of sales lines in each top-level category.

    Returns ``member``, ``line_count`` and ``segment`` for members with at least ``min_lines``
    categorised lines. The category hierarchy determines the number of features.
    """
    categories = sorted(
        code for (code,) in items.select("item_code1").dropna().distinct().collect()
    )
    shares = [avg((col("item_code1") == code).cast("double")) for code in categories]
    profiles = (
        with_categories(lines.filter(has_card()), products, items)
        .filter(col("item_code1").isNotNull())
        .groupBy("member")
        .agg(
            count("*").alias("line_count"),
            array(shares).cast("array<double>").alias("shares"),
        )
        .filter(col("line_count") >= min_lines)
    )
    profiles = materialize(profiles, "taste-profiles").withColumn(
        "features", array_to_vector("shares")
    )
    if profiles.isEmpty():
        return profiles.select("member", "line_count", lit(0).alias("segment"))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
    ).fit(profiles)
    return model.transform(profiles).select("member", "line_count", "segment")
