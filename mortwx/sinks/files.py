"""File and database sinks for reports and tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# CSV written byte-faithfully: no trimming, embedded quotes doubled, NULL as an
# empty field and the empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


def write_report_csv(df: DataFrame, path: str, sort_by: list[str] | None = None) -> int:
    """Write a report as the CSV file ``path`` with a header, replacing an older
    one; returns the number of data lines written.

    The report is shuffled into a single partition for the write, so the work
    before it keeps its parallelism. The row count is observed during the write
    itself rather than by a second pass. Spark writes a folder, so the file is
    made in a folder of its own beside ``path`` and then moved to its name.
    """
    observed = Observation("report")
    single = df.repartition(1)
    if sort_by:
        single = single.sortWithinPartitions(*sort_by)
    single = single.observe(observed, F.count(F.lit(1)).alias("rows"))
    made = f"{path}-{uuid.uuid4().hex}"
    single.write.options(**CSV_OPTIONS).csv(made)
    hadoop, conf = df.sparkSession._jvm.org.apache.hadoop.fs, df.sparkSession._jsc.hadoopConfiguration()
    system = hadoop.Path(path).getFileSystem(conf)
    part = system.globStatus(hadoop.Path(f"{made}/part-*"))[0].getPath()
    hadoop.FileUtil.copy(system, part, system, hadoop.Path(path), True, True, conf)
    system.delete(hadoop.Path(made), True)
    return int(observed.get["rows"])


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "append",
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Write rows to a database table over JDBC, in batches from parallel tasks.

    ``num_partitions`` caps the number of concurrent connections.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    if num_partitions is not None:
        props.setdefault("numPartitions", str(num_partitions))
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_jdbc_query(spark, url: str, query: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Run a query in the database and return its rows as a DataFrame."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
