"""Helpers for making this package importable on Python workers."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this checkout to ``PYTHONPATH`` so local workers can import it without installation.

    Remote workers need the package installed or distributed with ``--py-files``.
    """
    worker_env = spark.sparkContext.environment
    repo_root = str(Path(__file__).parents[2])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if repo_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, repo_root])
