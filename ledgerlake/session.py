"""Spark session settings the jobs rely on, and the shared folder for written state."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC dates and times, ANSI arithmetic, adaptive execution.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "ledgerlake",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume; extra settings pass through ``conf``.

    Partitions and memory are the cluster's to set, unless given here.
    """
    b = SparkSession.builder.master(master).appName(app)
    settings = dict(REQUIRED_CONF)
    settings.update({
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Staged tables go once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Skip capturing a Python call site for every Column call while plans are built.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    })
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only when it is unset (local runs and
    tests) is a fresh private folder made and registered. The folder is also
    registered as the context's checkpoint directory so ``checkpoint()`` works.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        d = tempfile.mkdtemp(prefix="ledgerlake-")
        spark.conf.set("spark.checkpoint.dir", d)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run's written state."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Limit the batches that Python workers get to 2 MB, unless the session has a limit of its own.

    Spark counts only their rows otherwise: 10,000 long payloads at once, in every
    worker. Workers hold one batch at a time, so their memory doesn't grow with the input.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(2 << 20))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark application.

    Jobs that run Python on executors (``mapInArrow``) pickle functions by
    module reference, so workers must import ``ledgerlake``. When the package
    already came with ``--py-files`` nothing is done; otherwise it is zipped
    on the driver and added with ``addPyFile``, which serves it to every
    executor, including ones that join later.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if "ledgerlake" not in (sc.getConf().get("spark.submit.pyFiles", "") or ""):
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="ledgerlake-pkg-")
        archive = shutil.make_archive(os.path.join(out_dir, "ledgerlake"), "zip",
                                      root_dir=os.path.dirname(pkg_dir), base_dir="ledgerlake")
        sc.addPyFile(archive)
    _SHIPPED.add(app)
