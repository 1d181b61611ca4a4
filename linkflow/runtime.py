"""Session-level helpers: where jobs keep their intermediate tables and how they cut lineage.

Jobs never hold whole datasets on the driver. Iterative jobs write every step to a folder under
the shared checkpoint location named by ``spark.checkpoint.dir``, so that a lost executor or a
stopped job costs at most one step, and the query plan of step ``k`` does not grow with ``k``.
"""

from __future__ import annotations

import hashlib
import pathlib
import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Version of the layout of kept tables and stream progress.
STREAM_STATE = 2


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used wherever a job picks a partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``, else from the context's checkpoint folder. Only a local
    session without either gets a fresh temporary folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkflow-"))
    return sc.getCheckpointDir().rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage (reliable checkpoint)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` as a URI with the scheme and host that Spark would use for it."""
    fs, hpath = _jvm_path(spark, path)
    return fs.makeQualified(hpath).toUri().toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def is_committed(spark: SparkSession, table_dir: str) -> bool:
    """True when a Spark write into ``table_dir`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{table_dir}/_SUCCESS")


def input_fingerprint(spark: SparkSession, *dfs: DataFrame) -> str:
    """A digest of the files behind ``dfs`` (path, length, modification time).

    Spark's tasks report their files, so nothing is listed on the driver. Used to key a job's folder so a rerun over unchanged inputs resumes, and changed inputs start over.
    """
    digest = hashlib.sha1()
    for df in dfs:
        files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        total = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
        digest.update(str(tuple(total)).encode())
    return digest.hexdigest()[:16]


@lru_cache(maxsize=1)
def code_digest() -> str:
    """A digest of this library's source, so results written by other code are never resumed."""
    digest = hashlib.sha1()
    for path in sorted(pathlib.Path(__file__).parent.rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()[:10]


def job_dir(spark: SparkSession, job: str, key: str) -> str:
    """The folder of one job run, stable across restarts for the same job, key and library code."""
    return f"{work_root(spark)}/linkflow-jobs/{job}-{key}-{code_digest()}"


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a stream's tables and progress. It stays the same when the library changes; raise
    ``STREAM_STATE`` when a change makes older progress unreadable."""
    return f"{work_root(spark)}/linkflow-streams/{job}-{hashlib.sha1(source.encode()).hexdigest()[:16]}-{STREAM_STATE}"


def table_dir(spark: SparkSession, table: str, source: str) -> str:
    """The folder of a table that jobs keep up to date from the tables in ``source``."""
    return f"{work_root(spark)}/linkflow-tables/{table}-{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:16]}-{STREAM_STATE}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the work root."""
    return f"{work_root(spark)}/linkflow-jobs/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet into a new folder; never overwrites an existing one."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def new_attempt_dir(base: str, name: str) -> str:
    """A unique folder name for one attempt at writing ``name`` under ``base``."""
    return f"{base}/{name}.{uuid.uuid4().hex[:8]}"


def latest_committed(spark: SparkSession, base: str, prefix: str) -> tuple[int, str] | None:
    """The committed attempt folder ``{prefix}{n}.{id}`` under ``base`` with the greatest ``n``."""
    best: tuple[int, str] | None = None
    for name in list_dirs(spark, base):
        if not name.startswith(prefix):
            continue
        number = name[len(prefix):].split(".", 1)[0]
        if not number.isdigit():
            continue
        n = int(number)
        path = f"{base}/{name}"
        if (best is None or n > best[0]) and is_committed(spark, path):
            best = (n, path)
    return best
