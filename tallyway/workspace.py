"""Scratch space for intermediate results, on shared storage that survives executor loss."""

import atexit
import gc
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyway.files import File

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

# Compressed input sizes worth repartitioning: (minimum total bytes, maximum bytes per core).
REPARTITION_BYTES_RANGE = (512 * 1024, 32 * 1024 * 1024)

_intermediate_folders: ContextVar[list[File] | None] = ContextVar(
    "short_lived", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, File] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``. MLlib is made to checkpoint there too.

    A local session without that setting gets a temporary folder, which is removed when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or sc.getCheckpointDir()
        or _local_checkpoint_dir(sc.master)
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyway-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tallyway-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table under the checkpoint directory and return a DataFrame that reads it.

    This truncates lineage like ``checkpoint()``, but downstream plans also get column pruning and size statistics.
    The table is deleted when the enclosing ``short_lived_tables`` block exits, or otherwise when the application ends.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized_df] = File(spark, path)
    if (scoped_folders := _intermediate_folders.get()) is None:
        _materialized_folders[materialized_df].remove_at_exit()
    else:
        scoped_folders.append(_materialized_folders[materialized_df])
    return materialized_df


def materialize_result(compute: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize ``compute(*args)``, then delete the intermediate tables it created."""
    outer_context = copy_context()
    with short_lived_tables():
        return outer_context.run(materialize, compute(*args))


def release(df: DataFrame) -> None:
    """Delete the files of a ``materialize`` result, which must not be read again. No-op for any other DataFrame."""
    if (folder := _materialized_folders.pop(df, None)) is not None:
        folder.remove()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger Spark's cleanup of unreferenced shuffle files and cached blocks.

    Spark only detects them during garbage collection, which may not run for half an hour on a mostly idle driver.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete the tables materialized in this block on exit, so long-running streams do not accumulate files."""
    scoped_folders: list[File] = []
    token = _intermediate_folders.set(scoped_folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def target_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage with small input, which Spark would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return a table's file size, scaled to the selected columns. Only a rough estimate for a derived DataFrame."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_small_table(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work, as it may be a single input split.

    Rows are hash-partitioned by ``partition_cols``, or by all columns if none are given. Streams, tables outside
    ``REPARTITION_BYTES_RANGE`` and tables with at least one file per core are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    min_bytes, max_bytes_per_core = REPARTITION_BYTES_RANGE
    if (
        df.isStreaming
        or not min_bytes <= estimate_size_bytes(df) <= max_bytes_per_core * num_cores
        or len(df.inputFiles()) >= num_cores
    ):
        return df
    return df.repartition(num_cores, *(partition_cols or df.columns))
