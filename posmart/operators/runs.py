"""Job history analysis: script run outcomes, rerun decisions and overlapping runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    greatest,
    hour,
    lit,
    row_number,
    struct,
    when,
)

from posmart.operators.ordered import with_preceding_aggregates

DONE = "DONE"


def get_script_runs(history_df: DataFrame) -> DataFrame:
    """Return script runs, including refreshes and retries, with an ``error_reason`` for failed runs."""
    is_script = (col("job_type") == "QUERY") & (col("statement_type") == "SCRIPT")
    return history_df.filter(is_script).withColumn(
        "error_reason", col("error_result.reason")
    )


def needs_rerun(error_reason: Column, state: Column) -> Column:
    """Return whether a run failed or is unfinished. Evaluates to false when there is no run."""
    return coalesce(error_reason.isNotNull() | (state != DONE), lit(False))


def get_previous_run(history_df: DataFrame, offset: int = 1) -> DataFrame:
    """Return the latest script run after skipping ``offset`` runs, if any. The default skips the calling run."""
    return (
        get_script_runs(history_df)
        .orderBy(desc_nulls_last("start_time"), desc("run_id"))
        .offset(offset)
        .limit(1)
        .select(
            col("run_id").alias("previous_run_id"),
            "error_reason",
            "state",
            needs_rerun(col("error_reason"), col("state")).alias("rerun"),
        )
    )


def get_rerun_decisions(history_df: DataFrame) -> DataFrame:
    """For each script run, return the previous run's outcome and whether it required a rerun."""
    runs_df = get_script_runs(history_df).select(
        "start_time", "run_id", "error_reason", "state"
    )
    # The structs compare by start time and run ID first, so the max over preceding rows is the previous run.
    with_previous_df = with_preceding_aggregates(
        runs_df, ["start_time", "run_id"], maxima={"previous": struct("*")}
    )
    previous = col("previous")
    return with_previous_df.select(
        "run_id",
        previous["run_id"].alias("previous_run_id"),
        previous["error_reason"].alias("previous_reason"),
        previous["state"].alias("previous_state"),
        needs_rerun(previous["error_reason"], previous["state"]).alias("rerun"),
    )


def find_overlapping_runs(history_df: DataFrame) -> DataFrame:
    """Return script runs that started while others were active, with the others' count and latest end time.

    Active runs are counted with a sweep line over all start and end times, which avoids a pairwise self-join.
    """
    runs_df = get_script_runs(history_df).filter(col("end_time") > col("start_time"))
    events_df = runs_df.selectExpr(
        "stack(2, start_time, 1, end_time, -1) AS (instant, step)"
    )
    # Keep the two latest end times per start time: the last run to end needs the second, all others the first.
    end_time = col("end_time")
    end_rank = col("place")
    latest_end_window = Window.partitionBy("start_time").orderBy(end_time.desc())
    latest_ends_df = (
        runs_df.withColumn("place", row_number().over(latest_end_window))
        .filter(end_rank <= 2)
        .select(
            col("start_time").alias("instant"),
            when(end_rank == 1, end_time).alias("last_end"),
            when(end_rank == 2, end_time).alias("second_end"),
        )
    )
    timeline_df = (
        events_df.unionByName(latest_ends_df, allowMissingColumns=True)
        .groupBy("instant")
        .agg(
            F.sum("step").alias("step"),
            *(F.max(name).alias(name) for name in ("last_end", "second_end")),
        )
    )
    cumulative_df = with_preceding_aggregates(
        timeline_df,
        ["instant"],
        sums={"open_before": col("step")},
        maxima={"end_before": col("last_end")},
    )
    latest_peer_end = when(end_time == col("last_end"), col("second_end")).otherwise(
        col("last_end")
    )
    return (
        runs_df.join(cumulative_df, col("start_time") == col("instant"))
        .select(
            "run_id",
            "start_time",
            (coalesce("open_before", lit(0)) + col("step") - 1).alias("active_count"),
            greatest("end_before", latest_peer_end).alias("clear_at"),
        )
        .filter(col("active_count") > 0)
    )


def count_hourly_failures(history_df: DataFrame) -> DataFrame:
    """Count total, failed and unfinished runs per job type and UTC hour. Also supports streaming input."""
    start_time = col("start_time")
    is_failed = col("error_result.reason").isNotNull()
    # Avoid date_trunc, which converts through the session time zone.
    hour_start = start_time.cast("date").cast("timestamp_ntz") + expr(
        "INTERVAL 1 HOUR"
    ) * hour(start_time)
    return (
        history_df.filter(start_time.isNotNull())
        .groupBy("job_type", hour_start.alias("hour_start"))
        .agg(
            count("*").alias("run_count"),
            count_if(is_failed).alias("failed_count"),
            count_if(col("state") != DONE).alias("unfinished_count"),
            F.min(when(is_failed, start_time)).alias("first_failure"),
        )
    )
