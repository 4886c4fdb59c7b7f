"""Where jobs keep staged data, checkpoints and streaming state.

On a cluster this must be shared storage: the folder named by the session's
``spark.checkpoint.dir``.  Each job takes a fresh sub-folder so concurrent
jobs never share files.  Only a local session without that setting gets a
new temporary folder, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staging, set up if needed."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return os.path.dirname(current.rstrip("/"))
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
            )
        root = tempfile.mkdtemp(prefix="carepulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one job run under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "carepulse", f"{label}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; other errors are raised."""
    sc = spark.sparkContext
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(sc._jsc.hadoopConfiguration()).exists(found)


def write_shared(spark: SparkSession, label: str, name: str, data: bytes) -> str:
    """Write ``data`` as file ``name`` in a new job folder and return its path.

    The file goes through Hadoop's FileSystem API, so the shared folder may
    be in any storage that Spark can write.
    """
    sc = spark.sparkContext
    target = os.path.join(job_dir(spark, label), name)
    path = sc._jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    return target


_SHIPPED: set = set()
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs with a Python step call this once per Spark application: the
    package is zipped in memory, written to a shared folder and added with
    ``addPyFile``.  Deployments that already ship it with ``--py-files``
    pay only for one small zip.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    archive = write_shared(spark, "pyfiles", "carepulse.zip", buffer.getvalue())
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package, and send them texts in small batches.

    Spark's own limit of 64 MB a batch is held several times over, by the
    executor and by each worker.  A limit that the session sets is kept.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(8 << 20))
