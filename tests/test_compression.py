"""Test that warehouse tables and their backups are compressed with Zstandard."""

import pyarrow.parquet as pq

from posmart.plans.backup import copy_tables
from tests.builders import make_sale_line, write_staging_sales, staged


def test_tables_and_backups_use_zstd_compression(spark, warehouse, tmp_path):
    table_names = [
        write_staging_sales(warehouse, make_sale_line()).name,
        warehouse.table("whole")
        .replace(staged(spark, make_sale_line()).coalesce(1))
        .name,
    ]
    copy_tables(spark, warehouse.folder, str(tmp_path / "backup"), table_names)
    codecs = [
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("part-*.parquet")
    ]
    assert codecs == ["ZSTD"] * 4
