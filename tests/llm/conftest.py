import os
from pathlib import Path

ROOT = str(Path(__file__).resolve().parents[2])
#: Python workers find the package by this, wherever the tests are started.
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")
