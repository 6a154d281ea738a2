"""The library stands alone: importing all of it pulls in neither the entry
module nor anything outside the package."""

import os
import subprocess
import sys

CHECK = """
import importlib, pkgutil, sys
import kilnmart
for info in pkgutil.walk_packages(kilnmart.__path__, "kilnmart."):
    importlib.import_module(info.name)
bad = [m for m in sys.modules if m.startswith("_checks") or m == "__spark_entry__" or m.startswith("tests")]
assert not bad, bad
print("ok")
"""


def test_library_imports_alone(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    out = subprocess.run(
        [sys.executable, "-c", CHECK], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.strip().endswith("ok")
