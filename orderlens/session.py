"""Session settings the library relies on."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every entry point needs for correct results:
#  - wall-clock timestamps are UTC; date_trunc/date_format must not shift them;
#  - JSON objects may repeat a key (valid JSON text; the last value wins).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for throughput at scale: adaptive execution re-plans joins from
# measured shuffle sizes, coalesces small partitions and splits skewed ones.
PERFORMANCE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings results depend on to an existing session; the
    caller's performance settings are left as they are."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "orderlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings and no web UI."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**PERFORMANCE_CONF, **REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


# A purchase takes about ten times as much memory in a sort as in a file, and a task
# holds several sorts.  Tasks that read no more than this keep them in memory, however
# large the tables are: bytes of a raw table, bytes of shuffled rows, bytes from which on a
# frequent key's rows are cut for a join (Spark's default is 256 MB, several gigabytes once
# sorted), and bytes of a raw table for which there is one shuffle partition.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": 32 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 << 20,
}
BYTES_PER_PARTITION = 4 << 20


def size_tasks(spark: SparkSession, table: str) -> None:
    """Have the work on the raw table at this path cut finely enough for its size.

    Sizes that the caller set stay.  The number of shuffle partitions is only ever
    raised, since adaptive execution joins those that turn out small.
    """
    for key, size in TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(size))
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    stored = spark.read.format("binaryFile").load(table).agg(F.sum("length")).first()[0] or 0
    needed = -(-stored // BYTES_PER_PARTITION)
    if needed > int(spark.conf.get(initial, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(initial, str(needed))


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes the shuffle files of a step when the step ends.

    Otherwise they stay until the driver happens to collect garbage, and a job of many
    steps needs disk for all of them at once.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only when the setting is absent in a local session (tests, a laptop) is a
    fresh private folder created and recorded in the session; a cluster
    session without the setting is an error, since executors cannot share a
    machine-local folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if not is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="orderlens-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
