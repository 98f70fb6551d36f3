"""Where the library keeps what it writes.

Jobs that store tables or checkpoints put them under the shared folder that
the cluster names in ``spark.checkpoint.dir``.  Only when that setting is
absent and Spark runs locally (a laptop or a test) does the library make a
temporary folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_RUN_FOLDERS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing.

    ``spark.checkpoint.dir`` is fixed when the session starts; when it is
    absent and no checkpoint directory has been registered, a temporary folder
    is registered with the SparkContext instead; on a cluster that is an error,
    as executors would not see each other's files.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not context._jsc.sc().getCheckpointDir().isDefined():
            context.setCheckpointDir(root)
        return root.rstrip("/")
    current = context._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if context.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="stratum-checkpoints-"))
    return context._jsc.sc().getCheckpointDir().get().rstrip("/")


def run_folder(spark: SparkSession) -> str:
    """A folder of this application, under the shared checkpoint folder."""
    app = spark.sparkContext.applicationId
    if app not in _RUN_FOLDERS:
        _RUN_FOLDERS[app] = f"{checkpoint_root(spark)}/stratum-{app}-{uuid.uuid4().hex[:8]}"
    return _RUN_FOLDERS[app]


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused path for a table or a streaming checkpoint called ``name``."""
    return f"{run_folder(spark)}/{name}-{uuid.uuid4().hex[:8]}"
