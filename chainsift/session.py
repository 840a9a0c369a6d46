"""SparkSession builders with settings tuned for chainsift jobs.

These settings only affect performance; results are the same under any session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative graph algorithms build many small plans; capturing call sites doubles that cost.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let each iteration reuse the generated code compiled for the previous one.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # State for running wallet totals is never evicted, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "chainsift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; the master and its resources come from ``spark-submit``."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def build_local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    return build_session(
        settings={
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            # Local jobs run many short tasks, which benefit from small memory pages and cheap GC.
            "spark.buffer.pageSize": "2m",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m",
        }
    )
