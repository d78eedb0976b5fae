"""Where jobs put their intermediate and output folders.

Jobs that write (table conversions, repairs, reports) need a folder that every
executor can reach. On a cluster that is the shared folder named by
``spark.checkpoint.dir``; the same folder is used to cut long lineages with
``DataFrame.checkpoint()``. A local session without the setting gets a fresh
temporary folder, which is only safe because driver and executors share one
machine.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder of the session, setting one up in local mode only."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; a cluster job needs a shared folder for its outputs"
            )
        root = tempfile.mkdtemp(prefix="lakeforge-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named catalog database whose tables live under the shared root."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    location = f"{shared_root(spark)}/warehouse/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, checked through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as it appears in ``_metadata.file_path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toUri().toString()).rstrip("/")


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(hpath)]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


#: Files that are moved at a time. A move is a short call to the file system, so threads of the driver suffice.
MOVES_AT_A_TIME = 32


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files below ``source`` to the same folders below ``target``; names that begin with ``_`` or ``.`` stay."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(source)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = len(fs.makeQualified(root).toString()) + 1
    found, files = [], fs.listFiles(root, True)
    while files.hasNext():
        file = files.next().getPath()
        if file.getName()[0] not in "_.":
            found.append(file.toString())
    with ThreadPoolExecutor(MOVES_AT_A_TIME) as pool:
        for _ in pool.map(lambda file: move_file(spark, file, f"{target.rstrip('/')}/{file[prefix:]}"), found):
            pass


def move_file(spark: SparkSession, file: str, place: str) -> None:
    """Move one file, making the folder it goes to."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(file), jvm.org.apache.hadoop.fs.Path(place)
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not move {file} to {place}")


def make_mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, whose name says that a step is done."""
    jvm = spark.sparkContext._jvm
    mark = jvm.org.apache.hadoop.fs.Path(path)
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark, True).close()


def remove_new_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has made itself under a new name."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def written_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """The path of a finished write below ``folder``. ``write`` makes one in a new place if there is none.

    A write that was cut short has no ``_SUCCESS`` file and is passed over.
    """
    done = [f"{folder}/{name}" for name in list_dir(spark, folder) if path_exists(spark, f"{folder}/{name}/_SUCCESS")]
    if not done:
        done = [f"{folder}/{uuid.uuid4().hex}"]
        write(done[0])
    return min(done)


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make a pure-Python package importable by the session's Python workers.

    This is what ``spark-submit --py-files`` does: the package is zipped on
    the driver and distributed with ``addPyFile``. Needed where a job sends
    library functions to executors (Python UDFs and Arrow functions) and
    the library is not installed on the cluster's Python.
    """
    import os
    import zipfile

    key = (id(spark.sparkContext), package.__name__)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(package.__file__))
    parent = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="pyfiles-"), f"{package.__name__}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
