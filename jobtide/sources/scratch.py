"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import io
import tempfile
import zipfile
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from jobtide.sources import files

# Small row groups let the next stage split a scratch file across several tasks.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 * 1024 * 1024)}

# Unique prefix for everything this process writes to the shared folder.
_PROCESS_FOLDER_NAME = f"jobtide-{uuid4().hex}"


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="jobtide-", ignore_cleanup_errors=True)


def _get_process_folder(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_temp_folder().name
    return f"{root.rstrip('/')}/{_PROCESS_FOLDER_NAME}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below spark.checkpoint.dir. Only a local session may leave that unset."""
    return f"{_get_process_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch space as Parquet and reading it back.

    Unlike caching, this truncates the lineage, survives executor loss, allows downstream column
    pruning, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, unless it was loaded from an archive.

    The zip is stored next to the scratch folder because executors added later still fetch it.
    """
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{_get_process_folder(spark)}-{uuid4().hex[:8]}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.glob_paths(spark, path)[0])


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folder, invalidating any DataFrames that read from it."""
    fs, hadoop_path = files.get_fs_and_path(spark, _get_process_folder(spark))
    fs.delete(hadoop_path, True)
