"""Test that serialised task code runs on executors that do not have the package installed."""

import subprocess
import sys

import numpy as np
from pyspark import cloudpickle

from viewmill.operators.kd_cells import CellSearch
from viewmill.sources.host_api import HostApi, RateLimitedClient

EXECUTOR_SCRIPT = """
import pickle, sys
sys.modules["viewmill"] = None
print(pickle.loads(sys.stdin.buffer.read())())
"""


def test_task_code_is_pickled_by_value(tmp_path):
    api = HostApi("https://host.invalid", transport=lambda url, *_: (200, url))

    def run_task():
        points = np.arange(600.0).reshape(-1, 2)
        return CellSearch(points, 1).nearest(points[7:8], np.ones(1))[
            1
        ].tolist(), RateLimitedClient(api).stats(7)

    command = [sys.executable, "-c", EXECUTOR_SCRIPT]
    result = subprocess.run(
        command,
        input=cloudpickle.dumps(run_task),
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert (
        result.stdout.decode().strip()
        == "([7], (200, 'https://host.invalid/stats/medias/7.json'))"
    )
