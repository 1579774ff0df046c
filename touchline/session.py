"""Session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Adaptive execution with skew splitting and partition coalescing, and an
    on-disk state store so streaming state is not bounded by executor memory.

    ``shuffle_partitions`` is the starting partition count that adaptive
    execution coalesces from; size it so one partition of the largest shuffle
    fits an executor core's memory share (about 100-200 MB each).
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Split a skewed join even when the step after it (an aggregate on the
        # same key) then needs its own shuffle, as in the cohort report.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Delete intermediate results once no DataFrame refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(app_name: str = "touchline", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with :func:`recommended_conf`; the cluster's own settings
    (master, ``spark.checkpoint.dir``, memory) come from spark-submit or defaults."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in recommended_conf(shuffle_partitions).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
