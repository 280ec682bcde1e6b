"""Reports on cardholders.

``lines`` contains valid staged sales lines with a ``sale_date`` column. Reports that take an
``id_map`` track members across card ID changes, pre-aggregating per card before restating IDs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    floor,
    get,
    grouping_id,
    lag,
    lit,
    posexplode,
    sort_array,
    trunc,
    when,
)

from posmart.functions.clock import to_month_index
from posmart.functions.money import MONEY, zero_if_null
from posmart.operators.id_graph import find_identity_groups
from posmart.operators.identity import restate
from posmart.operators.joins import lookup
from posmart.operators.ordered import with_preceding_aggregates
from posmart.operators.sales import (
    has_card,
    is_purchase,
    line_total_aggs,
    sold_between,
    sum_columns,
)
from posmart.operators.sizing import prepare_hash_join_table, repartition_by_row_count
from posmart.session import materialize

SCORE_LEVELS = 5


def build_demographic_cube(
    lines: DataFrame, id_map: DataFrame, members: DataFrame
) -> DataFrame:
    """Build a sales cube over sex, age band and store. ``total_mask`` flags the rolled-up dimensions."""
    yearly_sales = lines.groupBy(
        "member", "office", F.year("sale_date").alias("year")
    ).agg(*line_total_aggs())
    demographics = members.select(
        col("member_code").alias("member"), "sex", "birthyear"
    )
    year = col("year")
    birth_year = col("birthyear")
    age_band = when(
        birth_year.between(year - 119, year),
        (floor((year - birth_year) / 10) * 10).cast("int"),
    )
    return (
        lookup(restate(yearly_sales, id_map), demographics, "member")
        .withColumn("age_band", age_band)
        .cube("sex", "age_band", "office")
        .agg(
            grouping_id().cast("int").alias("total_mask"),
            *sum_columns("line_count", "amount"),
            count_distinct(when(has_card(), col("member"))).alias("member_count"),
        )
        .select(
            "total_mask",
            "sex",
            "age_band",
            "office",
            "line_count",
            "amount",
            "member_count",
        )
    )


def compute_rfm_scores(
    lines: DataFrame, id_map: DataFrame, as_of_date: date
) -> DataFrame:
    """Score each cardholder from 1 to 5 on recency, frequency and monetary value through ``as_of_date``.

    Each score is ``floor(5 * p) + 1``, where ``p`` is the fraction of cardholders ranked strictly lower.
    """
    visits = (
        lines.filter(sold_between(last=as_of_date))
        .groupBy("member", "sale_date")
        .agg(*sum_columns("amount"))
    )
    member_metrics = (
        restate(visits, id_map)
        .filter(has_card())
        .groupBy("member")
        .agg(
            datediff(lit(as_of_date), F.max("sale_date")).alias("recency_days"),
            count_distinct("sale_date").alias("visit_days"),
            *sum_columns("amount"),
        )
    )
    member_metrics = materialize(member_metrics, "member-measures")
    metric_exprs = {
        "r_score": (-col("recency_days")).cast(MONEY),
        "f_score": col("visit_days").cast(MONEY),
        "m_score": col("amount"),
    }
    scores = dict.fromkeys(metric_exprs, lit(1))
    for name, level, threshold in _compute_score_thresholds(
        member_metrics, metric_exprs
    ):
        scores[name] = when(
            metric_exprs[name] >= lit(threshold).cast(MONEY), level
        ).otherwise(scores[name])
    return member_metrics.withColumns(scores)


def compute_cohort_retention(
    lines: DataFrame, id_map: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute monthly retention per admission-month cohort, counting only members with purchases."""
    cohorts = members.select(
        col("member_code").alias("member"),
        trunc("admission_date", "month").alias("cohort_month"),
    )
    months_since_admission = col("month") - to_month_index(col("cohort_month"))
    first_month = F.min("months_since").over(Window.partitionBy("member"))
    cohort_size = F.sum("starters").over(Window.partitionBy("cohort_month"))
    monthly_sales = lines.groupBy(
        "member", to_month_index(col("sale_date")).alias("month")
    ).agg(*sum_columns("amount"))
    return (
        restate(monthly_sales, id_map)
        .filter(has_card())
        .groupBy("member", "month")
        .agg(*sum_columns("amount"))
        .join(cohorts, "member")
        .withColumn("months_since", months_since_admission)
        .filter(col("months_since") >= 0)
        .withColumn("is_first", col("months_since") == first_month)
        .groupBy("cohort_month", "months_since")
        .agg(
            count("*").alias("active_members"),
            *sum_columns("amount"),
            count_if("is_first").alias("starters"),
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_members") / col("cohort_size"))
        .drop("starters")
    )


def compute_trial_and_repeat(
    lines: DataFrame, id_map: DataFrame, within_days: int = 90
) -> DataFrame:
    """Count cardholders who bought each product and those who repurchased within ``within_days`` days.

    Same-day repeat purchases on a card are rare, so pre-aggregating before restating would not help.
    The size of each collected date set is bounded by the number of calendar days.
    """
    gap_days = datediff(get("days", 1), get("days", 0))
    days_to_repeat = when(gap_days <= within_days, gap_days)
    return (
        restate(lines.filter(is_purchase()), id_map)
        .filter(has_card())
        .groupBy("member", "jan_code")
        .agg(sort_array(collect_set("sale_date")).alias("days"))
        .groupBy("jan_code")
        .agg(
            count("*").alias("trial_members"),
            count(days_to_repeat).alias("repeat_members"),
            (count(days_to_repeat) / count("*")).alias("repeat_rate"),
            avg(days_to_repeat).alias("mean_days_to_repeat"),
        )
    )


def compute_brand_switches(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Count transitions between cardholders' top-spend brands on successive purchase days per category."""
    branded_products = prepare_hash_join_table(
        products.select("jan_code", "item_code", "brand_code").dropna(),
        "branded-products",
    )
    purchases = lines.filter(is_purchase() & has_card())
    line_count = purchases.count()
    group_keys = ["member", "item_code", "sale_date", "brand_code"]
    branded_purchases = repartition_by_row_count(
        lookup(purchases, branded_products, "jan_code", "inner"), group_keys, line_count
    )
    # Pre-aggregate to limit skew: each window partition gets at most one row per day and brand.
    daily_sales = repartition_by_row_count(
        branded_purchases.groupBy(group_keys).agg(*sum_columns("amount")),
        ["member", "item_code"],
        line_count,
    )
    # Order each day's top brand first so that selecting it and lagging across days share one sort.
    history_window = Window.partitionBy("member", "item_code").orderBy(
        "sale_date", desc("amount"), "brand_code"
    )
    from_brand_window = Window.partitionBy("item_code", "from_brand")
    return (
        daily_sales.withColumn(
            "is_main",
            ~col("sale_date").eqNullSafe(lag("sale_date").over(history_window)),
        )
        .filter("is_main")
        .withColumn("from_brand", lag("brand_code").over(history_window))
        .filter(col("from_brand").isNotNull())
        .groupBy("item_code", "from_brand", col("brand_code").alias("to_brand"))
        .agg(
            count("*").alias("move_count"),
            count_distinct("member").alias("member_count"),
        )
        .withColumn(
            "move_share",
            col("move_count") / F.sum("move_count").over(from_brand_window),
        )
    )


def build_identity_groups(id_changes: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each ID in ``id_changes`` with the size and total spend of its connected component."""
    member_totals = staged.groupBy(col("member").alias("member_id")).agg(
        *line_total_aggs()
    )
    groups = materialize(find_identity_groups(id_changes), "id-groups")
    group_totals = (
        groups.join(member_totals, "member_id", "left")
        .groupBy("group_key")
        .agg(
            F.min("member_id").alias("group_id"),
            count("*").alias("group_size"),
            coalesce(F.sum("line_count"), lit(0)).alias("group_lines"),
            zero_if_null(F.sum("amount")).alias("group_amount"),
        )
    )
    return lookup(groups, group_totals, "group_key").drop("group_key")


def _compute_score_thresholds(
    member_metrics: DataFrame, metric_exprs: dict[str, Column]
) -> list[tuple]:
    """Return the minimum metric value for each score and level, in ascending order (at most 15 rows)."""
    frequencies = (
        member_metrics.select(
            posexplode(array(*metric_exprs.values())).alias("score", "merit")
        )
        .groupBy("score", "merit")
        .count()
    )
    ranked = with_preceding_aggregates(
        frequencies, ["score", "merit"], sums={"before": col("count")}
    )
    # Each member appears once per score, so subtract member_count for each preceding score.
    member_count = max(member_metrics.count(), 1)
    lower_ranked_count = (
        coalesce("before", lit(0)) - col("score").cast("long") * member_count
    )
    level = (
        call_function("div", lower_ranked_count * SCORE_LEVELS, lit(member_count)) + 1
    )
    thresholds = ranked.groupBy("score", level).agg(F.min("merit")).collect()
    return [
        (list(metric_exprs)[score_index], level, threshold)
        for score_index, level, threshold in sorted(thresholds)
    ]
