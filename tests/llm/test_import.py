"""The corpus modules can be imported before there is a Spark session."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def test_import_needs_no_session():
    subprocess.run([sys.executable, "-c", "import corpus_pipeline"], cwd=ROOT, check=True)
