"""Partition settings for clusters."""

from __future__ import annotations

from clickflow.session import MB, cluster_conf


def test_cluster_conf_bounds():
    small = cluster_conf(8, 10 * MB)
    assert small["spark.sql.shuffle.partitions"] == "16"
    mid = cluster_conf(100, 100_000 * MB)
    assert mid["spark.sql.shuffle.partitions"] == str(-(-100_000 // 256))
    huge = cluster_conf(8000, 2**50)
    assert huge["spark.sql.shuffle.partitions"] == str(16 * 8000)
    assert huge["spark.sql.files.maxPartitionBytes"] == str(256 * MB)
