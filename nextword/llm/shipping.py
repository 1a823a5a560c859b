"""Send this package to the executors, for functions that run in their Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add the package to the application's Python files, once; not needed if it came with ``--py-files``."""
    application = spark.sparkContext.applicationId
    if application not in _shipped and os.path.isdir(_PACKAGE):
        archive = os.path.join(tempfile.mkdtemp(prefix="nextword-package-"), os.path.basename(_PACKAGE))
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(_PACKAGE), os.path.basename(_PACKAGE)))
        _shipped.add(application)
