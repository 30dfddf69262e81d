"""Jobs in a fresh session that has no checkpoint folder set."""

import os
import subprocess
import sys
import tempfile
import textwrap

from conftest import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_jobs_run_without_a_checkpoint_folder():
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {ROOT!r})
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .getOrCreate())
        assert not spark.sparkContext.getCheckpointDir()
        from carbonlake.queries import analytics, core, landing
        n = core.country_report(spark, {data_dir("sf0.001")!r}).count()
        m = analytics.co2e_percentiles(spark, {data_dir("sf0.001")!r}).count()
        k = landing.estimate_batches(spark, {data_dir("sf0.001")!r}).count()
        print("rows", n, m, k)
    """)
    # An empty configuration folder, so no site defaults set a checkpoint folder.
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="no-spark-defaults-"))
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True,
                         timeout=600, env=env)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "rows" in out.stdout
