"""Where stored tables go when the session names no shared checkpoint folder."""

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, sys.argv[1])
    from pyspark.sql import SparkSession
    from stratum.session import checkpoint_root, new_location
    spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
    assert not spark.conf.get("spark.checkpoint.dir", None)
    root = checkpoint_root(spark)
    assert checkpoint_root(spark) == root
    assert new_location(spark, "t").startswith(root + "/")
    assert spark.range(5).checkpoint(eager=True).count() == 5
    print("ok", root)
    """
)


def test_temporary_checkpoint_folder_when_unset():
    empty_conf = tempfile.mkdtemp(prefix="spark-conf-")
    env = dict(os.environ, SPARK_CONF_DIR=empty_conf)
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT, REPO], env=env, capture_output=True, text=True, timeout=300
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.startswith("ok ")
