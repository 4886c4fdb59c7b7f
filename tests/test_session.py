"""Scale settings."""

from carepulse.session import scale_conf, shuffle_partitions_for


def test_partition_count_grows_with_input():
    assert shuffle_partitions_for(10, 8) == 16
    assert shuffle_partitions_for(100 * 1024**4, 8000) == 100 * 4096
    assert shuffle_partitions_for(10 * 1024**3, 8) == 40


def test_scale_conf_keeps_adaptive_execution_on():
    conf = scale_conf(1024**4, 1000)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
