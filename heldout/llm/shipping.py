"""Give the Python workers of a cluster this package."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import heldout

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package to all workers, once for an application, so that it need not be installed there."""
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        package = Path(heldout.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='heldout-package-')}/heldout", "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(application)
