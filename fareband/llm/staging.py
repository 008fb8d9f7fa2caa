"""Checkpoint intermediate tables so they survive executor loss, and join them without partition skew."""

import gc
import math
import threading
from collections.abc import Sequence
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.values import total
from fareband.operators.sizing import Measured, checkpoint, row_bytes

# Join keys with more rows than this setting are salted across multiple tasks.
HOT_KEY_SETTING = "fareband.hotKeyRows"
HOT_KEY_ROWS = 1_000_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8_000_000
_SETTINGS_LOCK = threading.Lock()
_PARTITION_BYTES = 16 * 1024**2
_WORTH_COLLECTING_BYTES = 1024**2
_WORTH_COLLECTING_HEAP_SHARE = 1 / 3
# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows.
_MAX_SALTED_KEYS = 10_000


def limit_text_batches(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    With Spark's default of 64 MB, the JVM and Python copies of a batch use several hundred megabytes of off-heap
    memory per task. The limit is left in place because results are evaluated lazily, after the operator returns.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and immediately clean up its upstream shuffle files."""
    return _drop_size_estimates(checkpoint(_with_shuffle_cleanup(df)))


def _with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    conf = df.sparkSession.conf
    with _SETTINGS_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            # Spark reads the setting when a DataFrame is created, so it applies only to this copy.
            df_copy = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return df_copy


def _drop_size_estimates(df: DataFrame) -> DataFrame:
    """Rebuild a DataFrame without the optimiser's size estimate, which checkpointing preserves.

    Each join multiplies the estimates of its inputs. Over a chain of checkpoints, the number of digits in the
    estimate would grow exponentially, until query planning runs out of time and memory.
    """
    spark, jdf = df.sparkSession, df._jdf
    new_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(new_jdf, spark)


def materialise(df: DataFrame) -> Measured:
    """Checkpoint and measure a DataFrame, then coalesce it based on its size and the cluster's parallelism."""
    spark = df.sparkSession
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    # Use a named metric: an Observation would make the session unserialisable, and MLlib models reference it.
    observed = _with_shuffle_cleanup(df.observe("size", total(row_bytes(df))))
    checkpointed = _drop_size_estimates(checkpoint(observed))
    n_bytes = observed._jdf.queryExecution().observedMetrics().apply("size").getLong(0)
    # Spark releases the broadcasts and checkpoints of finished steps only on garbage collection. Even the
    # smallest broadcast takes a megabyte, so many small steps can fill the heap just like a few large ones.
    if (
        n_bytes >= _WORTH_COLLECTING_BYTES
        or _used_heap_share(spark) >= _WORTH_COLLECTING_HEAP_SHARE
    ):
        _release_memory(spark)
    return Measured(
        checkpointed.coalesce(max(n_cores, math.ceil(n_bytes / _PARTITION_BYTES))),
        n_bytes,
    )


def _release_memory(spark: SparkSession) -> None:
    # Py4J proxies have reference cycles, which keep whole JVM query plans alive until Python's GC also runs.
    gc.collect()
    spark._jvm.System.gc()
    # Not every JVM supports this diagnostic command.
    with suppress(Py4JJavaError):
        _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> str:
    """Release the native memory that the JVM used for JIT compilation, and return the JVM's report.

    Across many different query plans this adds up to hundreds of megabytes, which the C library would otherwise retain.
    """
    java = spark._jvm.java.lang
    management = spark._jvm.javax.management
    arguments = spark.sparkContext._gateway.new_array(java.Object, 4)
    arguments[0] = management.ObjectName("com.sun.management:type=DiagnosticCommand")
    arguments[1] = "systemTrimNativeHeap"
    # Py4J can resolve the method only through the public interface.
    methods = java.Class.forName("javax.management.MBeanServerConnection").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    return invoke.invoke(
        java.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )


def _used_heap_share(spark: SparkSession) -> float:
    runtime = spark._jvm.Runtime.getRuntime()
    return (runtime.totalMemory() - runtime.freeMemory()) / runtime.maxMemory()


def select_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns, forcing Spark to evaluate each one once per row at this point in the plan.

    Spark would otherwise inline each expression where it is used, which can re-evaluate it in every downstream
    filter, or once per element of a downstream ``explode``.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def skew_aware_join(
    df: DataFrame, table: Measured, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed join keys to a materialised table.

    A small table is broadcast. Otherwise the rows of ``df`` are counted per key and only the hot keys are salted,
    which avoids replicating the whole table.
    """
    keys = list(keys)
    if table.is_small:
        return df.join(F.broadcast(table.frame), keys, how)
    rows_per_salt = int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    counts = df.groupBy(*keys).agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
    hot_keys = F.broadcast(
        checkpoint_frame(
            counts.filter(F.col("_salts") > 1)
            .orderBy(F.desc("_salts"))
            .limit(_MAX_SALTED_KEYS)
        )
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    # Salt by partition ID, which spreads out even identical rows and is stable across task retries.
    salted = df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.spark_partition_id() % n_salts
    )
    replicated = table.frame.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_broadcast_overhead(table: Measured) -> Measured:
    """Multiply a table's measured size by four, roughly the memory needed to build its broadcast.

    Use this when the other side of the join is barely larger than the table, so broadcasting saves little.
    """
    return Measured(table.frame, 4 * table.n_bytes)


def rename_columns(table: Measured, **names: str) -> Measured:
    """Rename columns of a materialised table, given as ``old="new"``."""
    return table.narrowed(
        table.frame.toDF(*(names.get(name, name) for name in table.frame.columns))
    )


def bucket_count(df: DataFrame, n_items: int, items_per_bucket: int) -> int:
    """Return the number of hash buckets needed to fit each in a task's memory and keep all cores busy."""
    return max(
        math.ceil(n_items / items_per_bucket),
        df.sparkSession.sparkContext.defaultParallelism,
    )
