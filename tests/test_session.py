"""Intermediate tables in sessions with and without a configured shared folder."""

import os
import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession
from panelforge.session import shared_dir, stored
spark = (SparkSession.builder.master("{master}").config("spark.ui.enabled", "false")
         .config("spark.driver.host", "127.0.0.1").getOrCreate())
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert shared_dir(spark) == shared_dir(spark)
assert stored(spark.range(5)).count() == 5
"""


def test_a_plain_local_session_can_store_tables(tmp_path):
    clean = {k: v for k, v in os.environ.items() if k not in ("SPARK_CONF_DIR", "PYSPARK_SUBMIT_ARGS")}
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(master="local")], cwd=os.getcwd(),
                          env=clean | {"SPARK_CONF_DIR": str(tmp_path)}, capture_output=True,
                          text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
