"""Session helpers: building a session and locating the shared folders a job writes to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ZONE_ROOT_CONF = "tessera.zone.root"

#: Rows that one task takes in a fit that passes over its rows many times: cores stay idle before tasks get fewer than
#: the first number, and tasks get more numerous than the cores before one takes more than the second.
PASS_ROWS = (2_000, 500_000)

#: Set where the deployment leaves them open.
SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, UTC times and Arrow transfer on.

    Only arguments that are given are set, so a submitted job keeps the master, the shuffle
    partitions and all other settings of its deployment. With a master of its own, the session
    has no web UI.
    """
    chosen = {"spark.master": master, "spark.app.name": app_name, "spark.sql.shuffle.partitions": shuffle_partitions}
    if master:
        chosen |= {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    chosen = {k: str(v) for k, v in chosen.items() if v is not None} | (extra or {})
    spark = SparkSession.builder.config(map=chosen).getOrCreate()
    deployed = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not deployed.contains(key):
            spark.conf.set(key, value)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def for_many_passes(df: DataFrame, n_rows: int) -> DataFrame:
    """``df`` in about as many even partitions as there are cores.

    A kept table has as many partitions as the shuffle before it, mostly far more than it needs. An iterative fit
    starts a task for each in every pass, and sums its statistics once per task, so that most of its time goes there.
    """
    least, most = PASS_ROWS
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, min(cores, n_rows // least), -(-n_rows // most)))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut long lineages with ``DataFrame.checkpoint()`` there. The folder must
    be set by the deployment; a missing setting is an error rather than a silent
    fallback to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def zone_root(spark: SparkSession) -> str:
    """Root folder of the zones (raw, interim, features, registry, reports).

    ``tessera.zone.root``, or else a folder beside the checkpoints, which all executors share.
    """
    root = spark.conf.get(ZONE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return shared.rstrip("/") + "/tessera"


def zone_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([zone_root(spark), *[p.strip("/") for p in parts]])


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and the file system that the session uses for it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
