"""A directory of Parquet tables, registered in the session catalog.

The directory is the only state: a new session rediscovers the tables, with or without a metastore.
Rows are added and removed only through table statements. A partition is committed by renaming its
directory, so the commit is atomic on file systems with atomic renames, such as HDFS.
Each table supports one writer at a time.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from heliofeed.functions.text import sql_text
from heliofeed.schemas import Schema, to_cast_exprs, to_ddl, drop_fields
from heliofeed.session import LISTING_PARALLELISM_KEY, session_defaults

ROWS_PER_FILE = 5_000_000
# The partition name Spark uses for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Only the DataSource V2 Parquet reader supports aggregate pushdown to footer statistics.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "",
}


class Warehouse:
    """The tables under one directory, registered as ``database`` or a name derived from the path."""

    def __init__(
        self, spark: SparkSession, root_dir: str, database: str | None = None
    ) -> None:
        self.spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(root_dir)
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(path)
        self.folder = self._root.toString()
        path_hash = hashlib.sha256(self.folder.encode()).hexdigest()[:16]
        self.database = database or f"heliofeed_{path_hash}"
        location = sql_text(self.path("_catalog"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {location}"
        )

    def qualified(self, name: str) -> str:
        """Return the fully qualified SQL name of a table or view in the warehouse."""
        return f"`{self.database}`.`{name}`"

    def path(self, name: str) -> str:
        """Return the path of a table or streaming checkpoint."""
        return f"{self.folder}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether the path ``name`` exists in the warehouse."""
        return self._files.exists(self._root.suffix(f"/{name}"))

    def entries(self, name: str) -> set[str]:
        """List the names of the files and directories directly under ``name``."""
        file_statuses = (
            self._files.listStatus(self._root.suffix(f"/{name}"))
            if self.holds(name)
            else []
        )
        return {status.getPath().getName() for status in file_statuses}

    def mark(self, name: str, marker: str) -> None:
        """Create a persistent marker directory under ``name``, listed by :meth:`entries`."""
        if not self._files.mkdirs(self._root.suffix(f"/{name}/{marker}")):
            raise OSError(f"cannot create {self.path(name)}/{marker}")

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table with ``rows`` and read it back."""
        table = Table(self, name, dict(rows.dtypes))
        table.insert(rows, overwrite=True)
        return table.read()


class Table:
    """A Parquet table that is created if it does not exist. Existing rows are preserved.

    The table is managed, so dropping a partition or the table deletes its files. Any ``added``
    columns missing from an existing table are added to its schema and are null in existing rows.

    Partition directories nest in ``partitioned_by`` order, unless the existing directories use
    another. Dropping a partition leaves its parent directory, so a column with short-lived values
    should come last.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        layout: Schema,
        partitioned_by: Sequence[str] = (),
        added: Sequence[str] = (),
    ) -> None:
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._location = warehouse.path(name)
        self.name = name
        self.layout = layout
        self.qualified_name = warehouse.qualified(name)
        self.added = added
        self._partitioned_by = partitioned_by
        top_level_entries = warehouse.entries(name) if len(partitioned_by) > 1 else ()
        top_level_columns = {entry.partition("=")[0] for entry in top_level_entries}
        partition_order = sorted(
            partitioned_by, key=lambda column: column not in top_level_columns
        )
        self._partitions = {column: layout[column] for column in partition_order}
        self._payload = drop_fields(layout, *partitioned_by)

        if self.spark.catalog.tableExists(self.qualified_name):
            self._check_definition(added)
        else:
            self._create()
        self._sync_partitions()

    def refresh(self) -> None:
        """Refresh catalog metadata to pick up changes from other sessions or interrupted writes."""
        self.spark.catalog.refreshTable(self.qualified_name)
        self._sync_partitions()

    def read(self) -> DataFrame:
        """Return all rows."""
        return self.spark.table(self.qualified_name).select(*self.layout)

    def insert(self, rows: DataFrame, overwrite: bool) -> None:
        """Insert rows. With ``overwrite``, replace only the partitions they belong to."""
        conformed_df = rows.selectExpr(
            *to_cast_exprs(self._payload), *to_cast_exprs(self._partitions)
        )
        # An append commits all completed task files of its attempt ID, which defaults to 0. Use a
        # random ID to avoid committing orphaned files left by a killed append.
        attempt_conf = {
            "mapreduce.job.application.attempt.id": str(uuid.uuid4().int >> 97)
        }
        with session_defaults(rows.sparkSession, {} if overwrite else attempt_conf):
            conformed_df.write.insertInto(self.qualified_name, overwrite=overwrite)
        if rows.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.qualified_name)

    def partitions(self) -> list[tuple[str, ...]]:
        """Return the partition column values of each partition, as strings."""
        specs = (dict(re.findall("([^/=]*)=([^/]*)", spec)) for spec in self._specs())
        return [
            tuple(unquote(spec[name]) for name in self._partitioned_by)
            for spec in specs
        ]

    def clear(self, partitions: Sequence[tuple[str, ...]]) -> None:
        """Drop the partitions and their data in a single statement, without running a Spark job."""
        template = (
            "PARTITION (" + ", ".join(f"{c} = {{}}" for c in self._partitioned_by) + ")"
        )
        partition_specs = ", ".join(
            template.format(*map(sql_text, values)) for values in partitions
        )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {self.qualified_name} DROP IF EXISTS {partition_specs}"
            )

    def maximum(self, column: str) -> int | None:
        """Return the maximum of an integer column from Parquet footers, without scanning rows."""
        if not self._warehouse.holds(self.name):
            return None
        listing_parallelism = str(self.spark.sparkContext.defaultParallelism)
        escaped_path = re.sub(r"[][{}*?]", r"\\\g<0>", self._location)
        with session_defaults(
            self.spark,
            {**_AGGREGATE_PUSHDOWN_CONF, LISTING_PARALLELISM_KEY: listing_parallelism},
        ):
            df = self.spark.read.schema(to_ddl(self.layout)).parquet(escaped_path)
            return df.selectExpr(f"max({column})").collect()[0][0]

    def _specs(self) -> list[str]:
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.qualified_name}")
        return [spec for (spec,) in partitions_df.collect()]

    def _sync_partitions(self) -> None:
        if self._partitions and self._has_moved_on():
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified_name} SYNC PARTITIONS")

    def _has_moved_on(self) -> bool:
        """Return whether the catalog's partitions are stale, e.g. after another session's write."""
        if not self._warehouse.holds(self.name):
            return False
        directories = [self.name]
        for _ in self._partitions:
            listings = (
                (parent, self._warehouse.entries(parent)) for parent in directories
            )
            directories = [
                f"{parent}/{name}"
                for parent, names in listings
                for name in names
                if "=" in name
            ]
        return set(directories) != {f"{self.name}/{spec}" for spec in self._specs()}

    def _create(self) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self._partitions)})"
            if self._partitions
            else ""
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.qualified_name} ({to_ddl(self.layout)}) USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic', maxRecordsPerFile '{ROWS_PER_FILE}')
            {partition_clause}"""
        )
        # A table created with a location is external and would keep the files of dropped partitions.
        self.spark.sql(
            f"ALTER TABLE {self.qualified_name} SET LOCATION {sql_text(self._location)}"
        )

    def _check_definition(self, added: Sequence[str]) -> None:
        """Validate the existing table's definition and add any missing ``added`` columns.

        In particular, reject a table that an overwrite would truncate.
        """
        description_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified_name} AS JSON"
        )
        metadata = json.loads(description_df.collect()[0][0])
        columns = [column["name"] for column in metadata["columns"]]
        missing_fields = {
            name: self.layout[name] for name in added if name not in columns
        }
        if columns != [*drop_fields(self._payload, *missing_fields), *self._partitions]:
            raise ValueError(f"{self.qualified_name} exists with other columns")
        if self._location not in (
            metadata.get("location"),
            unquote(metadata.get("location", "")),
        ):
            raise ValueError(f"{self.qualified_name} exists in another folder")
        if (
            metadata.get("storage_properties", {}).get("partitionOverwriteMode")
            != "dynamic"
        ):
            raise ValueError(
                f"{self.qualified_name} lacks partitionOverwriteMode=dynamic"
            )
        if metadata.get("type") != "MANAGED":
            raise ValueError(
                f"{self.qualified_name} is external: drop it, which keeps its files"
            )
        if missing_fields:
            self.spark.sql(
                f"ALTER TABLE {self.qualified_name} ADD COLUMNS ({to_ddl(missing_fields)})"
            )
