"""Test that partition sizes on a cluster stay bounded as data volume grows."""

from pyspark.sql.functions import lit, xxhash64

from posmart import session


def test_scan_and_shuffle_partition_sizes_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(session, "_is_local", lambda _: False)
    cluster_session = spark.newSession()
    # Simulate a dataset large enough that size, not core count, determines the number of partitions.
    cluster_session.conf.set("spark.sql.files.minPartitionNum", "1")
    cluster_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    )
    session.configure_session(cluster_session)

    hash_cols = [xxhash64("id", lit(n)).alias(f"noise{n}") for n in range(10)]
    approx_48mb_df = session.materialize(
        cluster_session.range(0, 600_000, 1, 4).select(hash_cols), "noise"
    )
    assert approx_48mb_df.rdd.getNumPartitions() >= 3
    assert 2 <= approx_48mb_df.hint("rebalance", "noise0").rdd.getNumPartitions() <= 4
