"""Publish runs to a table in the session catalog so that SQL users can query it by name.

A table's runs and columns come from catalog metadata, so a load reads no files from earlier loads
and its cost does not grow with the table's history.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import StructType

from feedlake.functions.paths import partition_value
from feedlake.operators.joins import join_dimension
from feedlake.sources.filesystem import FileSystem
from feedlake.sources.schemas import get_added_columns

log = logging.getLogger(__name__)

# Holds each schema version next to the table's partitions. Spark's readers skip this folder.
_SCHEMA_HISTORY_DIR = "_columns"


def append_runs(
    df: DataFrame, table: str, location: str | None = None, rebalance: bool = True
) -> None:
    """Append all rows of the runs that are not yet in the table, without deduplicating by key.

    Columns are matched by name. New columns are added to the table and are null for earlier runs;
    columns missing from `df` are filled with null. An incompatible type change fails the load.

    `table` may include a namespace. A missing table is created, partitioned by `batch_tag`, at
    `location` or the catalog's default location. Partitions that an earlier session wrote to
    `location` are recovered, since Spark's default catalog does not persist table metadata.

    If `df` is already partitioned by run, disable `rebalance` to avoid a shuffle.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        _create_table(spark, table, location, df.schema.toNullable())
    if added_fields := get_added_columns(spark.table(table).schema, df.schema):
        columns_ddl = StructType(added_fields).toDDL()
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({columns_ddl})",
            {"table": table},
        )
        log.info("added to %s: %s", table, columns_ddl)
    schema = spark.table(table).schema
    if location:
        _record_schema(FileSystem(spark, location), location, schema)
    new_df = join_dimension(
        df, get_stored_runs(spark, table), "batch_tag", "left_anti"
    ).to(schema)
    (new_df.hint("rebalance", "batch_tag") if rebalance else new_df).write.insertInto(
        table
    )


def get_stored_runs(spark: SparkSession, table: str) -> DataFrame:
    """Return the table's `batch_tag` values, from catalog metadata if it is a partition column."""
    partition_cols = [
        col.name for col in spark.catalog.listColumns(table) if col.isPartition
    ]
    if "batch_tag" not in partition_cols:
        return spark.table(table).select("batch_tag").distinct()
    partitions = spark.sql("SHOW PARTITIONS IDENTIFIER(:table)", {"table": table})
    path = concat(lit("/"), "partition")
    return partitions.select(partition_value(path, "batch_tag").alias("batch_tag"))


def _create_table(
    spark: SparkSession, table: str, location: str | None, schema: StructType
) -> None:
    existing_ddl = location and _read_schema_ddl(spark, location)
    spark.sql(
        f"""CREATE TABLE IDENTIFIER(:table) ({existing_ddl or schema.toDDL()})
            USING parquet PARTITIONED BY (batch_tag) {"LOCATION :location" if location else ""}""",
        {"table": table, "location": location},
    )
    if existing_ddl:
        spark.catalog.recoverPartitions(table)


def _read_schema_ddl(spark: SparkSession, location: str) -> str | None:
    """Return the latest schema DDL recorded at `location`, or infer it from the data files."""
    fs = FileSystem(spark, location)
    if latest := max(fs.names_in(f"{location}/{_SCHEMA_HISTORY_DIR}"), default=None):
        return fs.read_text(f"{location}/{_SCHEMA_HISTORY_DIR}/{latest}")
    if not any(name.startswith("batch_tag=") for name in fs.names_in(location)):
        return None
    file_schema = spark.read.parquet(
        location, mergeSchema=True, recursiveFileLookup=True
    ).schema
    return f"{file_schema.toDDL()}, batch_tag string"


def _record_schema(fs: FileSystem, location: str, schema: StructType) -> None:
    # Columns are only ever added, so the column count serves as the schema version.
    if not fs.exists(path := f"{location}/{_SCHEMA_HISTORY_DIR}/{len(schema):06d}.ddl"):
        fs.publish_text(
            path, schema.toDDL(), draft=f"{location}/_draft-{uuid.uuid4().hex}"
        )
