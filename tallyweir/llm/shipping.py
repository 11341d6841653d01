"""Make this package importable on executors that do not have it installed."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from tallyweir.filesystem import FileSystem
from tallyweir.workspace import new_scratch_path

_LIBRARY_ROOT = Path(__file__).resolve().parents[1]
_shipped_to = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library to the shared scratch directory and add it to the executors' import path.

    Runs once per application. If the library is imported from an archive, it has already been
    distributed and this is a no-op.
    """
    sc = spark.sparkContext
    if sc in _shipped_to or not _LIBRARY_ROOT.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(_LIBRARY_ROOT.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_LIBRARY_ROOT.parent))
    path = f"{new_scratch_path(spark, 'library')}.zip"
    fs = FileSystem(spark, path)
    fs.publish(path, buffer.getvalue())
    sc.addPyFile(fs.qualified(path))
    _shipped_to.add(sc)
