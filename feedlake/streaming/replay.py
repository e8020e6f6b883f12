"""Replay historical data through a streaming job to rebuild its tables or test a change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from feedlake.functions.clock import (
    EPOCH,
    hours_since_epoch,
    parse_hour_tag,
    timestamp_literal,
    seconds_between,
)
from feedlake.sources.batch_files import FORMAT_OPTIONS
from feedlake.sources.filesystem import FileSystem
from feedlake.sources.scratch import scratch_folder
from feedlake.sources.warehouse import Warehouse
from feedlake.streaming.inbox import WORKER_FILES, Inbox


class Replay:
    """Replays warehouse tables, unchanged, into a scratch inbox in roughly equal chunks."""

    def __init__(self, warehouse: Warehouse, instalments: int = 3):
        root = scratch_folder(warehouse.spark, "replay")
        self._warehouse = warehouse
        self._instalments = instalments
        self._waiting = f"{root}/waiting"
        self._inbox = Inbox(warehouse.spark, f"{root}/inbox")
        self._files = FileSystem(warehouse.spark, root)
        self._tables: list[str] = []

    def stream(self, table: str) -> DataFrame:
        """Stage the table in chunks and return the stream that will receive them."""
        chunked_df = self._with_instalment(self._warehouse.raw(table))
        staging_path = f"{self._waiting}/{table}"
        if table == WORKER_FILES:
            partition_cols = ("instalment", "batch_tag")
            writer = chunked_df.hint("rebalance", *partition_cols).write.partitionBy(
                *partition_cols
            )
            writer.options(**FORMAT_OPTIONS["csv"]).csv(staging_path)
        else:
            chunked_df.write.partitionBy("instalment").parquet(staging_path)
        self._tables.append(table)
        return self._inbox.stream(table)

    def deliver(self, table: str, number: int) -> None:
        staging_path = f"{self._waiting}/{table}/instalment={number}"
        if self._files.exists(staging_path):
            self._files.rename(staging_path, f"{self._inbox.folder(table)}/{number}")

    def play(self, job: DataStreamWriter) -> None:
        """Replay all chunks. The job stops after each one and resumes from its checkpoint."""
        for number in range(self._instalments):
            for table in self._tables:
                self.deliver(table, number)
            catch_up(job)

    def _with_instalment(self, df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("_order", _arrival_order(df.columns))
        probabilities = [n / self._instalments for n in range(1, self._instalments)]
        boundaries = (
            keyed_df.approxQuantile("_order", probabilities, 0.01)
            if probabilities
            else []
        )
        chunk_index = sum(
            ((col("_order") > boundary).cast("int") for boundary in boundaries), lit(0)
        )
        return keyed_df.withColumn("instalment", chunk_index).drop("_order")


def catch_up(job: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    job.trigger(availableNow=True).start().awaitTermination()


def _arrival_order(columns: list[str]) -> Column:
    """Return a sort key from `received_at`, falling back to `batch_tag`, then arbitrary order."""
    if "received_at" in columns:
        return seconds_between(timestamp_literal(EPOCH), "received_at")
    if "batch_tag" in columns:
        return hours_since_epoch(parse_hour_tag("batch_tag"))
    return F.hash("hash")
