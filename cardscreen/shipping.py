"""Making a Python package importable on the executors.

Jobs that run Python on the executors need this package there. When it is not
installed cluster-wide, the package folder is zipped once per application into
a temporary folder of the driver process, and ``SparkContext.addPyFile`` hands
the archive to every executor, late ones included.
"""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_SHIPPED: set[tuple[str, str]] = set()


def ship(spark: SparkSession, package_dir: str | Path | None = None) -> None:
    """Add ``package_dir`` (this package by default) to the executors' Python path."""
    folder = Path(package_dir or Path(__file__).parent).resolve()
    key = (spark.sparkContext.applicationId, str(folder))
    if key in _SHIPPED:
        return
    target = Path(tempfile.mkdtemp(prefix="package-")).resolve() / f"{folder.name}.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for path in folder.rglob("*.py"):
            z.write(path, path.relative_to(folder.parent).as_posix())
    spark.sparkContext.addPyFile(str(target))
    _SHIPPED.add(key)
