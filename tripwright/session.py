"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tripwright", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    Wall-clock timestamps are read as ``timestamp_ntz`` so no session time zone
    ever shifts them; AQE stays on so shuffles are coalesced and skewed joins
    split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.parquet.inferTimestampNTZ.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables and reliable checkpoints go there. When the setting is
    unset on a local session (tests, a laptop), a fresh folder is made and
    registered; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="tripwright-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tripwright/{label}-{uuid.uuid4().hex[:12]}"


# Compressed bytes of a file that a task folds repeated rows of: about 700,000 trips.
FOLDED_BYTES = 16 * 1024 * 1024


def narrow_file_splits(spark: SparkSession):
    """Read files in small pieces, whatever their size, unless the session reads smaller ones already.

    Tasks that fold repeated rows before a shuffle hold the different rows of their
    piece in memory, so the size of a piece is their memory.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    as_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return session_conf(spark, {setting: str(min(FOLDED_BYTES, as_bytes(spark.conf.get(setting))))})


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Temporarily set session settings, restoring the earlier values."""
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
