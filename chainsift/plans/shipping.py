"""Distribute this package to executors so tasks can import it without installation."""

import gc
import io
import threading
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from chainsift.plans.lineage import new_scratch_path
from chainsift.sources.filesystem import write_bytes

_PACKAGE = Path(__file__).parent.parent

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to executors once per application; call before any task imports it."""
    sc = spark.sparkContext
    with _lock:
        # If the package is not a directory, it was already shipped as an archive via --py-files.
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'chainsift')}.zip"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


@cache
def settle_worker() -> None:
    """Exclude a Python worker's existing objects from garbage collection; call inside tasks.

    Spark runs garbage collection after every task, and scanning the imported modules takes longer
    than a short task itself.
    """
    gc.freeze()
