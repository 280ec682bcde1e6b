from unittest.mock import Mock

import pytest

from posmart import session
from posmart.queries.refreshing import daily_sales_summary
from posmart.sources.files import HadoopFileSystem


def test_scratch_space_uses_configured_checkpoint_dir(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    new_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = session.materialize(new_session.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_folder(cluster_session, "numbers")


def test_defaults_do_not_override_explicit_config(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "3")
    session.configure_session(new_session)
    assert new_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert new_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_query_does_not_modify_file_system_or_checkpoint_config(spark, small_extract):
    new_session = spark.newSession()
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    initial_conf = new_session.conf.getAll
    initial_fs_conf = dict(hadoop_conf.getPropsWithPrefix("fs."))
    daily_sales_summary(new_session, small_extract).collect()
    changed_keys = [
        key.lower()
        for key, value in new_session.conf.getAll.items()
        if initial_conf.get(key) != value
    ]
    assert not [key for key in changed_keys if "fs." in key or "checkpoint" in key]
    assert dict(hadoop_conf.getPropsWithPrefix("fs.")) == initial_fs_conf


def test_scratch_tables_are_deleted_even_when_job_fails(spark):
    with pytest.raises(OSError, match="made-up"), session.ScratchSpace(
        spark, "job"
    ) as scratch:
        (file,) = scratch.store(spark.range(3, numPartitions=1), "numbers").inputFiles()
        assert HadoopFileSystem(spark).exists(file)
        raise OSError("made-up failure")
    assert not HadoopFileSystem(spark).exists(file)


def test_releasing_scratch_deletes_only_data_materialized_in_its_scope(spark):
    outer_df = session.materialize(spark.range(3), "earlier")
    with session.releasing_scratch(spark):
        files = session.materialize(outer_df, "inside").inputFiles()
    assert files and not any(map(HadoopFileSystem(spark).exists, files))
    assert outer_df.count() == 3


def test_remove_own_deletes_only_directories_created_by_this_process(spark, tmp_path):
    fs = HadoopFileSystem(spark)
    owned_dir = fs.new_folder(f"{tmp_path}/own-")
    fs.make_folder(owned_dir)
    assert not fs.remove_own(fs.qualify(str(tmp_path))) and not fs.remove_own(
        f"{owned_dir}/.."
    )
    assert fs.remove_own(owned_dir)
    assert tmp_path.exists() and not fs.exists(owned_dir)
