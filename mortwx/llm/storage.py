"""Intermediate tables in the folder that the session's executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; where none is set, one under its warehouse folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    This cuts the lineage, so a lost executor costs the tasks at hand and not the steps
    before. The files stay until the checkpoint folder is emptied, since the returned
    frame reads them.
    """
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
