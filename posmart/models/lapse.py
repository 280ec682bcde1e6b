"""Predict the probability that a member lapses (churns)."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from posmart.operators.identity import restate
from posmart.operators.sales import has_card, sold_between
from posmart.session import materialize

# Without training data, treat both outcomes as equally likely.
_DEFAULT_PROBABILITY = 0.5


def lapse_scores(
    lines: DataFrame,
    id_map: DataFrame,
    cutoff: date,
    horizon_days: int = 91,
    active_days: int = 366,
) -> DataFrame:
    """Score members with a purchase in the ``active_days`` up to the cutoff.

    ``lapse_probability`` is the probability of no purchase in the next ``horizon_days``, and
    ``lapsed`` is the observed outcome. To avoid data leakage, the logistic regression is trained
    on a feature snapshot from one horizon earlier, whose labels are known by the cutoff.
    """
    training_cutoff = cutoff - timedelta(horizon_days)
    date_filter = sold_between(last=cutoff + timedelta(horizon_days))
    member_days = lines.filter(date_filter).select("member", "sale_date").distinct()
    visits = restate(member_days, id_map).filter(has_card()).distinct()
    snapshots = materialize(
        _build_feature_snapshots(
            visits, [training_cutoff, cutoff], horizon_days, active_days
        ),
        "lapse",
    )
    snapshots = snapshots.withColumn("features", array_to_vector("features"))
    training = snapshots.filter(col("cutoff") == training_cutoff).withColumn(
        "label", col("lapsed").cast("int")
    )
    scored = snapshots.filter(col("cutoff") == cutoff)
    if training.isEmpty():
        probability = lit(_DEFAULT_PROBABILITY)
    else:
        scored = (
            LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
            .fit(training)
            .transform(scored)
        )
        probability = vector_to_array(col("probability"))[1]
    return scored.select(
        "member", "recency_days", "lapsed", probability.alias("lapse_probability")
    )


def _build_feature_snapshots(
    visit_days: DataFrame, cutoffs: list[date], horizon_days: int, active_days: int
) -> DataFrame:
    """Build each active member's features from all history up to each cutoff, plus the ``lapsed`` label."""
    days_ago = datediff("cutoff", "sale_date")
    past_visit_age = when(days_ago >= 0, days_ago)
    recency = F.min(past_visit_age)
    tenure = F.max(past_visit_age)
    visit_count = count(past_visit_age)
    recent_visits = count_if(past_visit_age < horizon_days)
    missed_visits = recency * visit_count / (tenure - recency + horizon_days)
    log_features = [
        log1p(value)
        for value in (recency, tenure, visit_count, recent_visits, missed_visits)
    ]
    return (
        visit_days.withColumn("cutoff", explode(lit(cutoffs)))
        .filter(days_ago >= -horizon_days)
        .groupBy("member", "cutoff")
        .agg(
            recency.alias("recency_days"),
            (F.min(days_ago) >= 0).alias("lapsed"),
            array(*log_features, recency / active_days).alias("features"),
        )
        .filter(col("recency_days") < active_days)
    )
