"""Session helpers: a shared work folder for written stage outputs and lineage cuts."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tomelab") -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    On a cluster, pass the cluster master and a shuffle partition count sized so a
    partition holds roughly 128-256 MB; AQE then coalesces small ones at runtime.
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in _DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, configuring one only when the session has none.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting always wins.
    Only a session without it (a laptop or a test) gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="tomelab-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


STAGE_DIR_KEY = "tomelab.stage.dir"


def work_dir(spark: SparkSession) -> str:
    """Folder where jobs write their stage tables: ``tomelab.stage.dir`` when set, else a
    ``tomelab`` folder under the shared checkpoint folder."""
    chosen = spark.conf.get(STAGE_DIR_KEY, None)
    if chosen:
        return chosen.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/tomelab"


def _code_digest() -> str:
    """Digest of this package's source, so output written by other code is never reused."""
    h = hashlib.sha1()
    root = os.path.dirname(os.path.abspath(__file__))
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as f:
                    h.update(name.encode() + b"\0" + f.read())
    return h.hexdigest()[:12]


CODE_DIGEST = _code_digest()


def stage_path(spark: SparkSession, job: str, *key_parts: object) -> str:
    """A stable output folder for one job run, keyed by its inputs, parameters and code.

    The same inputs, parameters and library code map to the same folder, so a job
    that finds its output already written can skip the stage safely.  A key part that is
    the path of a folder stands for what the folder holds now.
    """
    state = [folder_state(spark, part) if isinstance(part, str) and "/" in part else "" for part in key_parts]
    digest = hashlib.sha1("|".join(map(str, (CODE_DIGEST, *key_parts, *state))).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/{job}/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark writes to (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(conf)
    return bool(fs.exists(jpath))


def folder_state(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of a folder's tables, so that a table changed in place is noticed; empty for no folder."""
    if not path_exists(spark, path):
        return ""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = []
    for status in fs.listStatus(jpath):
        size = fs.getContentSummary(status.getPath()).getLength()
        entries.append(f"{status.getPath().getName()}:{size}:{status.getModificationTime()}")
    return ",".join(sorted(entries))


def table_done(spark: SparkSession, path: str) -> bool:
    """A written table counts as done once Spark has committed it (``_SUCCESS`` marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can read a folder Spark wrote locally."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
