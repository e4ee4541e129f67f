"""Where streaming jobs keep their state: a folder on the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from reachlens.session import shared_root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` (its checkpoint, state and outputs)."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"
