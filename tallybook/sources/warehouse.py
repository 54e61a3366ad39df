"""Output tables, stored as Parquet in a Spark catalog database.

Rows are only removed through Spark table commands; this module never deletes or moves paths directly.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.expressions import is_in, literal, quoted
from tallybook.session import shared_folder
from tallybook.sources.schemas import Schema, to_ddl

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
OWNER_MARKER = "_tallybook"

# Write options for partitioned tables. The Parquet writer allocates a page-sized buffer for every page of every column.
# At the default page size of 1 MB, that allocation dominates the cost of writing a small partition.
PARTITIONED_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "parquet.page.size": str(128 * 1024),
}

log = logging.getLogger(__name__)


class Warehouse:
    """A catalog database for a job's output tables and files, created if it doesn't exist.

    Without a metastore, table metadata is lost when the session ends. Tables are re-registered on first use, but only
    if the directory was empty when a warehouse first opened it, so unrelated files are never registered as a table.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        location_clause = f" LOCATION {literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{location_clause}")
        database_info = dict(
            spark.sql(f"DESCRIBE DATABASE {quoted(database)}").collect()
        )
        self.location = database_info["Location"].rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._owns_folder = self._claim_folder()

    @classmethod
    def trial(cls, spark: SparkSession) -> Warehouse:
        """Create an empty database in the shared scratch directory to isolate a run from published tables."""
        database = f"trial_{uuid.uuid4().hex}"
        log.info("Writing to the trial database %s", database)
        return cls(spark, database, f"{shared_folder(spark)}/{database}")

    def table(
        self, name: str, partition_by: str | None = None, cluster_by: Sequence[str] = ()
    ) -> Table:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(
                f"{name!r} isn't a table name: use a letter, then letters, digits and underscores."
            )
        return Table(self, name.lower(), partition_by, tuple(cluster_by))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the unpartitioned table ``name`` with ``df`` and read it back."""
        return self.table(name).replace(df)

    def folder(self, name: str) -> str:
        """Return a path under the warehouse location for exports, models and streaming checkpoints."""
        return f"{self.location}/_files/{name}"

    def has_own_folder(self, name: str) -> bool:
        """Return whether table ``name`` has a warehouse-owned directory, from this session or an earlier one."""
        return self._owns_folder and self._files.exists(self._path(self.location, name))

    def _claim_folder(self) -> bool:
        root = self._path(self.location)
        marker = self._path(self.location, OWNER_MARKER)
        if self._files.exists(marker):
            return True
        is_empty = (
            not self._files.exists(root) or len(self._files.listStatus(root)) == 0
        )
        return is_empty and self._files.mkdirs(marker)


@dataclass(frozen=True)
class Table:
    """A warehouse table, optionally partitioned by one low-cardinality column such as a date."""

    warehouse: Warehouse
    name: str
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def identifier(self) -> str:
        return f"{quoted(self.warehouse.database)}.{quoted(self.name)}"

    @property
    def location(self) -> str:
        return f"{self.warehouse.location}/{self.name}"

    def is_stored(self) -> bool:
        """Return whether the table is registered in the catalog or has a directory from an earlier session."""
        return self._is_registered() or self._has_folder()

    def exists(self) -> bool:
        """Return whether the table is readable, registering data files from an earlier session as a side effect."""
        if self._is_registered():
            return True
        if not self._has_folder():
            return False
        try:
            inferred_schema = dict(self.spark.read.parquet(self.location).dtypes)
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return False
            raise
        self.create(inferred_schema)
        return True

    def create(self, schema: Schema) -> Table:
        """Create the table if it isn't registered, reusing any data files from an earlier session."""
        if not self._is_registered():
            directory_exists = self._has_folder()
            statement = (
                f"CREATE TABLE {self.identifier} ({to_ddl(schema)}) USING parquet"
            )
            if self.partition_by:
                options = ", ".join(
                    f"{literal(key)} = {literal(value)}"
                    for key, value in PARTITIONED_WRITE_OPTIONS.items()
                )
                statement += (
                    f" OPTIONS ({options}) PARTITIONED BY ({quoted(self.partition_by)})"
                )
            if directory_exists:
                statement += f" LOCATION {literal(self.location)}"
            self.spark.sql(statement)
            if directory_exists and self.partition_by:
                self.spark.catalog.recoverPartitions(self.identifier)
        return self

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        self.exists()
        df = self.spark.table(self.identifier)
        return (
            df
            if partitions is None
            else df.filter(is_in(self.partition_by, partitions))
        )

    def partitions(self) -> list[str | None]:
        """Return the partition values registered in the catalog as strings, without reading data files."""
        specs = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        return [_parse_partition_value(spec[0]) for spec in specs]

    def signatures(self) -> dict[str | None, str]:
        """Hash each partition's file names without reading the files. Any write to a partition changes its hash."""
        partition_files = defaultdict(list)
        for file_path in sorted(self.read().inputFiles()):
            *_, partition_dir, file_name = file_path.split("/")
            partition_files[_parse_partition_value(unquote(partition_dir))].append(
                file_name
            )
        return {
            part: hashlib.sha256("/".join(files).encode()).hexdigest()[:16]
            for part, files in partition_files.items()
        }

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table's data and schema with ``df`` and read it back."""
        schema = dict(df.dtypes)
        if self._is_registered() and self.read().dtypes != df.dtypes:
            self.drop()
        df.write.insertInto(self.create(schema).identifier, overwrite=True)
        return self.spark.table(self.identifier)

    def append(self, df: DataFrame) -> None:
        self._in_table_order(df).write.insertInto(self.identifier, overwrite=False)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not self._overwrites_by_partition():
            raise ValueError(
                f"Overwriting would empty all of {self.identifier}: "
                "set spark.sql.sources.partitionOverwriteMode to dynamic for tables made elsewhere."
            )
        self._in_table_order(df).write.insertInto(self.identifier, overwrite=True)

    def drop_partitions(self, partitions: Collection) -> None:
        if not partitions:
            return
        string_values = [None if value is None else str(value) for value in partitions]
        specs = [
            f"PARTITION ({quoted(self.partition_by)} = {literal(value)})"
            for value in string_values
        ]
        if self._keeps_files():
            empty_df = self._no_rows().drop(self.partition_by)
            for spec in specs:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.identifier} {spec} SELECT * FROM {{nothing}}",
                    nothing=empty_df,
                )
        self.spark.sql(
            f"ALTER TABLE {self.identifier} DROP IF EXISTS {', '.join(specs)}"
        )

    def drop(self) -> None:
        if not self.exists():
            return
        if self._keeps_files() and self.partition_by:
            self.drop_partitions(self.partitions())
        elif self._keeps_files():
            self.replace(self._no_rows())
        self.spark.sql(f"DROP TABLE {self.identifier}")

    def analyze(self) -> None:
        """Scan the table to compute table and column statistics for the query optimizer."""
        self.spark.sql(
            f"ANALYZE TABLE {self.identifier} COMPUTE STATISTICS FOR ALL COLUMNS"
        )

    def set_statistics(
        self, row_count: int, size_bytes: int, column_stats: Mapping[str, Mapping]
    ) -> None:
        """Write precomputed statistics to the catalog without scanning the table. Spark has no SQL command for this.

        Each value in ``column_stats`` has the fields of Spark's ``CatalogColumnStat``.
        """
        jvm = self.spark._jvm
        session_state = self.spark._jsparkSession.sessionState()
        jackson = jvm.com.fasterxml.jackson
        mapper = jackson.databind.ObjectMapper().registerModule(
            jackson.module.scala.DefaultScalaModule()
        )
        mapper.enable(jackson.databind.DeserializationFeature.USE_LONG_FOR_INTS)
        stats_json = json.dumps(
            {"sizeInBytes": size_bytes, "rowCount": row_count, "colStats": column_stats}
        )
        stats_class = (
            jvm.org.apache.spark.sql.catalyst.catalog.CatalogStatistics._java_lang_class
        )
        table_id = session_state.sqlParser().parseTableIdentifier(self.identifier)
        session_state.catalog().alterTableStats(
            table_id, jvm.scala.Some(mapper.readValue(stats_json, stats_class))
        )

    def statistics(self) -> tuple[int | None, dict[str, dict[str, str | None]]]:
        """Return the row count and per-column statistics (as strings) from the catalog."""
        column_stats = {}
        for name in self.read().columns:
            column_info = self.spark.sql(
                f"DESCRIBE EXTENDED {self.identifier} {quoted(name)}"
            ).collect()
            column_stats[name] = {
                key: None if value == "NULL" else value for key, value in column_info
            }
        return self._described().get("statistics", {}).get("num_rows"), column_stats

    def _described(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.identifier} AS JSON").collect()[0][
                0
            ]
        )

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*map(quoted, self.read().columns))

    def _no_rows(self) -> DataFrame:
        columns = [
            f"CAST(NULL AS {dtype}) AS {quoted(name)}"
            for name, dtype in self.read().dtypes
        ]
        return self.spark.range(0).selectExpr(*columns)

    def _overwrites_by_partition(self) -> bool:
        """Return whether dynamic partition overwrite is enabled. The table option overrides the session config."""
        options = {
            key.lower(): value
            for key, value in self._described().get("storage_properties", {}).items()
        }
        mode = options.get("partitionoverwritemode") or self.spark.conf.get(
            "spark.sql.sources.partitionOverwriteMode"
        )
        return mode.lower() == "dynamic"

    def _keeps_files(self) -> bool:
        """Return whether the table is external. DROP leaves external files in place, so they must be overwritten."""
        return self.spark.catalog.getTable(self.identifier).tableType == "EXTERNAL"

    def _is_registered(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def _has_folder(self) -> bool:
        return self.warehouse.has_own_folder(self.name)


def _parse_partition_value(spec: str) -> str | None:
    value = unquote(spec.partition("=")[2])
    return None if value == NULL_PARTITION else value
