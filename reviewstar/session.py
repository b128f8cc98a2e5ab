"""Session helpers: settings every job relies on and shared folders.

Jobs never pick machine-local scratch space. Lineage is cut in the folder the
cluster names in ``spark.checkpoint.dir``; outputs go under the warehouse
folder unless a caller names another root.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.reviewstar.output.dir"


def build_session(master: str | None = None, app_name: str = "reviewstar", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    UTC session time, adaptive execution with skew-join handling, and no web UI.
    Extra ``conf`` entries are passed through unchanged.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write: the configured output folder or the warehouse."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if not root:
        root = _strip_slash(spark.conf.get("spark.sql.warehouse.dir")) + "/reviewstar"
    return _strip_slash(root)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set from the session's settings when not yet active.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise a folder
    under the output root, which lives on the same shared storage as the tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a storage failure raises instead of reading as absence."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and continue from the files.

    Cuts the lineage in a single job (``DataFrame.checkpoint`` computes the
    plan twice unless it is cached) and lets later branches of a plan reuse
    the rows instead of recomputing them. Survives executor loss, unlike a
    local checkpoint. The files are deleted when the application ends, since
    returned DataFrames may still read them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/reviewstar-{uuid.uuid4().hex}"
    df.write.parquet(path)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.parquet(path)


def scratch_folder(spark: SparkSession) -> str:
    """A new folder under the shared checkpoint folder for files that tasks write; deleted when the application ends."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/files-{uuid.uuid4().hex}"
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    storage = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    storage.mkdirs(jvm_path)
    storage.deleteOnExit(jvm_path)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per application).

    Jobs that run Python on executors (``mapInPandas``, pandas UDFs) pickle
    references to this package's functions. On a cluster the package is
    usually installed on every node or passed with ``--py-files``; when it is
    not, the package is zipped under the output root and added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(package_dir.rglob("*")):
            if f.is_file() and "__pycache__" not in f.parts:
                zf.write(f, f"{package_dir.name}/{f.relative_to(package_dir).as_posix()}")
    from pyarrow import fs

    target = f"{output_root(spark)}/_packages/{package_dir.name}-{uuid.uuid4().hex}.zip"
    uri = "file://" + target[len("file:"):] if target.startswith("file:") and not target.startswith("file://") else target
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(path, compression=None) as sink:
        sink.write(buf.getvalue())
    sc.addPyFile(path if uri.startswith("file://") else target)
    _SHIPPED.add(app)
