"""Working folders of sessions that name none."""

import os
import subprocess
import sys

SCRIPT = """
from thermoflow.session import build_session, new_work_dir
from thermoflow.sources.store import stored
spark = build_session("local[1]")
assert stored(spark.range(3), "first").count() == stored(spark.range(3), "second").count() == 3
assert new_work_dir(spark, "a").rsplit("/", 1)[0] == new_work_dir(spark, "b").rsplit("/", 1)[0]
"""


def test_a_local_session_without_a_checkpoint_folder_gets_one(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    path = os.pathsep.join(filter(None, [root, os.environ.get("PYTHONPATH")]))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": path, "TMPDIR": str(tmp_path)}
    subprocess.run([sys.executable, "-c", SCRIPT], env=env, check=True, timeout=120)
