"""Test that, on a cluster, streams use few state partitions while batch jobs start with many shuffle partitions."""

import pytest

from posmart import session
from posmart.sources.warehouse import Warehouse
from posmart.streaming import runs, sales
from tests.builders import CLOCK, count_rows, make_df, make_sale_line, staged


@pytest.fixture
def cluster(spark, monkeypatch):
    monkeypatch.setattr(session, "_is_local", lambda _: False)
    new_session = spark.newSession()
    new_session.conf.unset("spark.sql.shuffle.partitions")
    return session.configure_session(new_session)


def count_state_partitions(job, df, base_dir) -> int:
    """Run a streaming job on `df` and return the number of state store partitions in its checkpoint."""
    df.write.parquet(str(base_dir / "inbox"))
    stream_df = df.sparkSession.readStream.schema(df.schema).parquet(
        str(base_dir / "inbox")
    )
    writer = job(stream_df, str(base_dir / "warehouse"), str(base_dir / "checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()
    return sum(
        entry.name.isdigit()
        for entry in (base_dir / "checkpoint" / "state" / "0").iterdir()
    )


def test_store_totals_limit_state_partitions(cluster, tmp_path):
    num_partitions = count_state_partitions(
        sales.total_store_days,
        staged(cluster, make_sale_line(), make_sale_line()),
        tmp_path,
    )
    assert num_partitions <= max(32, cluster.sparkContext.defaultParallelism)
    assert count_rows(
        Warehouse(cluster, str(tmp_path / "warehouse")).read("store_day_totals"),
        "count_number",
    ) == {2: 1}
    assert session.get_shuffle_partitions(cluster) >= 2000


def test_failure_counts_limit_state_partitions(cluster, tmp_path):
    history_df = make_df(
        cluster,
        "run_history",
        [{"run_id": 1, "job_type": "LOAD", "start_time": CLOCK, "state": "DONE"}],
    )
    assert count_state_partitions(runs.count_failures, history_df, tmp_path) <= max(
        32, cluster.sparkContext.defaultParallelism
    )
    assert count_rows(
        Warehouse(cluster, str(tmp_path / "warehouse")).read("hourly_job_failures"),
        "run_count",
    ) == {1: 1}
