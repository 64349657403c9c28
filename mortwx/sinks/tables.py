"""Stored tables: Parquet folders under a warehouse root.

Each table lives in ``<root>/<prefix><name>``. ``mortality`` is partitioned by
``year`` and sorted within files by ``week, nuts`` so that time-range and
region reads prune partitions and row groups; the other tables are small
dimensions or monthly facts and are stored unpartitioned.

Writers always select the table's columns by name in stored order, so a
partition column moving last, or a caller's column order, never shifts values
between columns.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mortwx.schemas import SCHEMAS

# How each stored table is laid out: partition columns and in-file sort order.
LAYOUTS = {
    "mortality": (("year",), ("year", "week", "nuts")),
    "weather": ((), ("year", "month", "nuts")),
    "nuts": ((), ("nuts_code",)),
    "dates": ((), ("date",)),
}


# Declared lengths of text columns in the stored tables' DDL; inserts through
# the catalog reject longer values. A region code is at most 5 characters, a
# sex 1 and an age band 6.
TEXT_LENGTHS = {
    "mortality": {"nuts": 5, "sex": 1, "age": 6},
    "weather": {"nuts": 5},
    "nuts": {"nuts_code": 5},
}


class Warehouse:
    """A folder of stored tables, addressed by table name."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.catalog: dict[str, str] = {}  # tables that create_tables put in the catalog

    def path(self, name: str) -> str:
        return f"{self.root}/{self.prefix}{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException:
            return False
        return True

    def read(self, name: str) -> DataFrame:
        """Read a stored table with its declared column order and types."""
        schema = SCHEMAS.get(name)
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        df = self.spark.read.schema(schema).parquet(self.path(name))  # a table may have no file yet
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def _prepare(self, name: str, df: DataFrame) -> tuple[DataFrame, Sequence[str]]:
        schema = SCHEMAS.get(name)
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        partition_by, sort_by = LAYOUTS.get(name, ((), ()))
        if partition_by:
            # Without this, every task writes one file per partition value it
            # holds: tasks times years small files. The rebalance groups rows by
            # year into tasks that adaptive execution sizes evenly, splitting a
            # large year over several tasks, so each writes few, full files.
            df = df.hint("rebalance", *partition_by)
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        return df, partition_by

    def _refresh(self, name: str) -> None:
        """Let the catalog see what was written to a table's folder."""
        if name in self.catalog:
            self.spark.catalog.refreshTable(self.catalog[name])
            if LAYOUTS.get(name, ((), ()))[0]:
                self.spark.sql(f"MSCK REPAIR TABLE {self.catalog[name]} SYNC PARTITIONS")

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the whole table with ``df``."""
        df, partition_by = self._prepare(name, df)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self._refresh(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Add the rows of ``df`` to the table (creating it when absent)."""
        df, partition_by = self._prepare(name, df)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self._refresh(name)

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Replace only the partitions that ``df`` has rows for."""
        df, partition_by = self._prepare(name, df)
        if not partition_by:
            raise ValueError(f"table {name} is not partitioned")
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )
        self._refresh(name)

    def empty_partition(self, name: str, column: str, value: int, schema: StructType | None = None) -> None:
        """Remove every row of one partition of a partitioned table. ``schema`` is needed for
        tables other than the four loaded ones.

        The table is attached to the session catalog as an external table for
        the statement and detached again; detaching leaves its files alone.
        """
        schema = schema or SCHEMAS[name]
        data_cols = [f for f in schema.fields if f.name != column]
        part = next(f for f in schema.fields if f.name == column)
        ident = f"mortwx_{name}_{uuid.uuid4().hex[:12]}"
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*data_cols, part])
        self.spark.sql(
            f"CREATE TABLE {ident} ({ddl}) USING parquet PARTITIONED BY (`{column}`) "
            f"LOCATION '{self.path(name)}'"
        )
        try:
            select = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
            self.spark.sql(f"INSERT OVERWRITE {ident} PARTITION (`{column}` = {int(value)}) SELECT {select} WHERE false")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {ident}")

    def create_tables(self, database: str | None = None) -> list[str]:
        """Create the four typed catalog tables over this warehouse's folders if
        they are absent, each named prefix + table name; returns their names.

        Text columns are declared ``VARCHAR(n)``, so an over-long code inserted
        through the catalog (``INSERT INTO``, ``insertInto``) is rejected.
        Mortality is partitioned by year, which the catalog lists last: insert
        by column name, never by position.
        """
        created = []
        for name, schema in SCHEMAS.items():
            lengths = TEXT_LENGTHS.get(name, {})
            cols = []
            for f in schema.fields:
                kind = f"VARCHAR({lengths[f.name]})" if f.name in lengths else f.dataType.simpleString()
                cols.append(f"`{f.name}` {kind}")
            partition_by, _ = LAYOUTS.get(name, ((), ()))
            ident = f"`{database}`.`{self.prefix}{name}`" if database else f"`{self.prefix}{name}`"
            partitioned = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
            if not self.exists(name):
                self.append(name, self.spark.createDataFrame([], schema))  # the folder must be there to look for partitions
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {ident} ({', '.join(cols)}) USING parquet{partitioned} "
                f"LOCATION '{self.path(name)}'"
            )
            created.append(ident)
            self.catalog[name] = ident
            self._refresh(name)
        return created

    def reset_tables(self, database: str | None = None) -> list[str]:
        """Create the four catalog tables anew, without rows; returns their names."""
        self.drop_tables(database)
        for name, schema in SCHEMAS.items():
            self.replace(name, self.spark.createDataFrame([], schema))
        return self.create_tables(database)

    def drop_tables(self, database: str | None = None) -> None:
        """Drop the four catalog tables if present. They are external, so their
        folders stay; :meth:`reset_tables` clears the rows."""
        for name in SCHEMAS:
            ident = f"`{database}`.`{self.prefix}{name}`" if database else f"`{self.prefix}{name}`"
            self.spark.sql(f"DROP TABLE IF EXISTS {ident}")
        self.catalog.clear()

    def register(self, name: str, view: str | None = None) -> str:
        """Expose a stored table to SQL as a temporary view; returns the view name."""
        view = view or f"{self.prefix}{name}"
        self.read(name).createOrReplaceTempView(view)
        return view


def session_folder(spark: SparkSession, setting: str) -> str:
    """A folder named by a session setting (such as the warehouse or checkpoint dir)."""
    value = spark.conf.get(setting, None)
    if not value:
        raise ValueError(f"session setting {setting} is not set")
    return value.rstrip("/")


def inputs_label(inputs_dir: str) -> str:
    """A short, stable folder name for a landing area: its base name and a path hash."""
    clean = inputs_dir.rstrip("/")
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{os.path.basename(clean) or 'inputs'}-{digest}"


def job_warehouse(spark: SparkSession, inputs_dir: str, job: str) -> Warehouse:
    """The warehouse a named job writes for one landing area.

    It lies under the session's ``spark.sql.warehouse.dir`` (a shared folder on
    a cluster), one sub-folder per landing area and job, so jobs over different
    inputs never overwrite each other's tables.
    """
    root = session_folder(spark, "spark.sql.warehouse.dir")
    return Warehouse(spark, f"{root}/mortwx/{inputs_label(inputs_dir)}/{job}")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's checkpoint folder; ``fallback`` is set only when none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(configured or fallback)
    return spark.sparkContext.getCheckpointDir()


def job_state_folder(spark: SparkSession, inputs_dir: str, job: str) -> str:
    """Folder for a job's progress (stream checkpoints), under ``spark.checkpoint.dir``
    when the session names one, else under the warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or session_folder(spark, "spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/mortwx/{inputs_label(inputs_dir)}/{job}"
