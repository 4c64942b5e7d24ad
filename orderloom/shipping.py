"""Make this package importable in the executors' Python workers, where it may not be installed."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from orderloom.sources.files import Folder
from orderloom.sources.scratch import new_scratch_path

_PACKAGE = Path(__file__).parent
_ARCHIVE = "orderloom-modules.zip"
_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to current and future executors, once per application."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        # If the package is not a directory, it was imported from a `--py-files` archive.
        if app_id in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        folder = Folder(spark, new_scratch_path(spark, "code"))
        folder.publish(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.absolute()}/{_ARCHIVE}")
        _shipped_app_ids.add(app_id)
