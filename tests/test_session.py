"""Jobs in a session that names no checkpoint folder."""

from __future__ import annotations

import os
import subprocess
import sys

PLAIN = """
import sys
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.sql.warehouse.dir", sys.argv[2] + "/warehouse").getOrCreate())
assert spark.conf.get("spark.checkpoint.dir", None) is None
from riskloom import jobs
rows = jobs.rank_deciles(spark, sys.argv[1]).collect()
assert {r["decile"] for r in rows} == set(range(1, 11))
"""


def test_ranking_needs_no_checkpoint_folder(small_tables, scratch):
    # An empty configuration folder keeps the machine's own Spark settings out.
    env = os.environ | {"SPARK_CONF_DIR": scratch, "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", PLAIN, small_tables, scratch], env=env, check=True, timeout=300)
