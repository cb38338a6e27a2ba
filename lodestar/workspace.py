"""Where jobs keep durable intermediate state.

Jobs that cut lineage, keep streaming checkpoints or write versioned tables
put them under the shared folder the cluster names in ``spark.checkpoint.dir``,
or under the SQL warehouse folder where that setting is missing. Both are the
same folder for the driver and all executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if need be."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(
            sc.getConf().get("spark.checkpoint.dir") or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
        )
    return sc.getCheckpointDir().rstrip("/")


def read_or_empty(spark: SparkSession, read: Callable[[], DataFrame], schema: T.StructType | str) -> DataFrame:
    """What ``read`` returns, or no rows where its path doesn't exist yet. Any other error stays one."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/lodestar/{job}/{uuid.uuid4().hex}"
