"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "feedwright",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session configured for the jobs of this library.

    The session zone is pinned to UTC, adaptive execution is on (partition
    coalescing, skew-join splitting, runtime broadcast decisions) and the web
    UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs write their staging tables and new table versions below it, so the
    folder must be visible to every executor.  When it is unset and the master
    is local, a fresh folder under the local temporary directory is set as the
    checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_value = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf_value:
        sc.setCheckpointDir(conf_value)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for feedwright jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedwright-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job_name: str) -> str:
    """A new, unique folder for one run of a job, below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job_name}-{uuid.uuid4().hex}"


_SHIPPED: set[tuple[str, str]] = set()


def ship_packages(spark: SparkSession, *modules) -> None:
    """Make the packages of ``modules`` importable by Python workers (``SparkContext.addPyFile``).

    Code that runs Python on executors (``mapInPandas``) refers to library
    functions by module.  Where the library is not installed on the
    executors, each package is zipped once per session into the checkpoint
    folder and distributed by Spark.  When the checkpoint folder is not a
    plain file-system path (a cluster store), nothing is shipped: install
    the library on the executors there.
    """
    import importlib
    import logging
    import shutil
    from pathlib import Path

    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        logging.getLogger(__name__).info("not shipping %s: install it on the executors", modules)
        return
    local_root = Path(root[len("file:"):] if root.startswith("file:") else root)
    for module in modules:
        top = module.__name__.split(".")[0]
        key = (spark.sparkContext.applicationId, top)
        if key in _SHIPPED:
            continue
        package_dir = Path(importlib.import_module(top).__file__).resolve().parent
        staging = local_root / f"code-{uuid.uuid4().hex}"
        staging.mkdir(parents=True)
        archive = shutil.make_archive(str(staging / top), "zip", root_dir=package_dir.parent, base_dir=top)
        spark.sparkContext.addPyFile(archive)
        _SHIPPED.add(key)
