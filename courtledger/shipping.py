"""Distribute this package to the executors so that their Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from courtledger.sources.storage import Location, scratch_folder

_PACKAGE = Path(__file__).parent
_SHIPPING_LOCK = threading.Lock()
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip and ship the package to the executors once per application, unless it was imported from an archive."""
    with _SHIPPING_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        zip_location = Location(spark, f"{scratch_folder(spark, _PACKAGE.name)}.zip")
        zip_location.publish(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.url)
        _SHIPPED_CONTEXTS.add(spark.sparkContext)
