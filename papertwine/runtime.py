"""Spark session setup, shared scratch storage and execution helpers used by all jobs."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, pmod, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

FORCE_SKEW_JOINS = "spark.sql.adaptive.forceOptimizeSkewedJoin"
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    FORCE_SKEW_JOINS: "true",
    # Jobs have many stages; these three settings reduce per-stage planning and codegen overhead.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Maximum row count for a broadcast hint, assuming about 100 bytes per row.
MAX_BROADCAST_ROWS = 500_000
# Maximum narrow rows per task in a sort or count, chosen to avoid spilling.
TASK_ROWS = 1_000_000

_checkpoint_setup_lock = threading.Lock()


def build_session(
    app_name: str = "papertwine", settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session with the settings the library is tuned for."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def set_conf_if_unset(spark: SparkSession, name: str, value: str) -> None:
    """Set a Spark config unless already set. Use only for options that do not affect results."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder shared by all executors"
                )
            shared_dir = tempfile.mkdtemp(prefix="papertwine-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path`` on any storage Spark supports."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for the outputs of one run."""
    return f"{get_shared_dir(spark)}/papertwine/{name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_iteration(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but for a DataFrame that is joined again in the next iteration.

    A checkpoint retains Spark's size estimate, which every join multiplies. After about twenty
    iterations, computing that estimate dominates planning time. Writing to Parquet and reading
    back resets it to the actual size. Each call uses a new directory that is deleted on exit.
    """
    spark = frame.sparkSession
    output_dir = new_work_dir(spark, "pass")
    frame.write.parquet(output_dir)
    file_system, hadoop_path = resolve_hadoop_path(spark, output_dir)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(frame.schema).parquet(output_dir)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for CPU-bound stages: shuffle partitions, at least one per core."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 1))


def get_partition_count(spark: SparkSession, rows: int) -> int:
    """Return :func:`get_parallelism`, increased as needed to sort or count ``rows`` in memory."""
    return max(get_parallelism(spark), math.ceil(rows / TASK_ROWS))


def in_lots(frame: DataFrame, count: int) -> DataFrame:
    """Hash-partition ``frame`` into ``count`` partitions and add the partition ID as ``lot``.

    Grouping by ``lot`` needs no further shuffle.
    """
    partition_id = pmod(F.hash(*frame.columns), lit(count))
    return frame.withColumn("lot", partition_id).repartitionById(count, "lot")


def spread(frame: DataFrame, *columns: str | Column) -> DataFrame:
    """Repartition ``frame`` by ``columns`` at full parallelism before expensive per-row work.

    AQE sizes partitions by bytes, which does not reflect the cost of exploding or scoring a row.
    An explicit partition count prevents it from coalescing the partitions.
    """
    return frame.repartition(get_parallelism(frame.sparkSession), *columns)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, and a sort-merge join otherwise.

    This counts the rows, so ``df`` should be materialized and have narrow rows.
    """
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "merge")


def with_column_no_inline(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting later filters inline and recompute it."""
    return frame.withColumn(name, explode(array(value)))


def has_rows(frame: DataFrame) -> bool:
    """Return whether ``frame`` is non-empty, using one parallel scan rather than incremental ones."""
    return bool(frame.select(spark_partition_id()).orderBy(1).limit(1).collect())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Spark job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def parallel_map(
    action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, running their Spark jobs concurrently."""
    spark = SparkSession.active()
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(*actions: Callable[[], Result]) -> list[Result]:
    """Run independent ``actions`` concurrently and return their results in order."""
    return parallel_map(lambda action: action(), actions)
