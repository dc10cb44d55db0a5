"""Helpers for running this package's Python code in Spark tasks, on batches of bounded size."""

import math
import shutil
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

_ARCHIVE_NAME = "tripmetrics-code"


def distribute_library(spark: SparkSession) -> None:
    """Distribute this package to all current and future executors, as ``--py-files`` would."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir() and not any(
        path.endswith(f"{_ARCHIVE_NAME}.zip") for path in sc.listFiles
    ):
        archive_base = Path(
            SparkFiles.getRootDirectory(), uuid.uuid4().hex, _ARCHIVE_NAME
        )
        sc.addPyFile(
            shutil.make_archive(
                str(archive_base), "zip", package_dir.parent, package_dir.name
            )
        )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` and flatten the batches it yields."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (result for batch in batches for result in func(batch)), schema
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split ``texts`` into slices of similar byte size, each at most ``max_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    total_bytes = int(sizes.sum()) + 1
    slice_ids = (
        (np.cumsum(sizes, dtype=np.int64) - sizes)
        * math.ceil(total_bytes / max_bytes)
        // total_bytes
    )
    starts = np.unique(slice_ids, return_index=True)[1].tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])
