"""The input tables and their schemas."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from feedlake.functions.cells import restore_nulls
from feedlake.sources.filesystem import FileSystem

SCHEMAS = {
    "casts": """hash string, ts timestamp_ntz, fid bigint, text string, parent_hash string,
        parent_url string, root_parent_url string, received_at timestamp_ntz""",
    "reactions": """reaction_id bigint, target_hash string, kind string, fid bigint,
        ts timestamp_ntz, received_at timestamp_ntz""",
    "feed_responses": """response_id bigint, provider string, batch_tag string,
        fetched_at timestamp_ntz, body string""",
    "trending_casts": """hash string, ts timestamp_ntz, fid bigint, username string, text string,
        parent_hash string, parent_url string, root_parent_url string, profile_country string,
        follower_count bigint, following_count bigint, likes_count bigint, recasts_count bigint,
        replies_count bigint""",
    "feature_rows": """row_id bigint, batch_tag string, hash string, fid string, lang string,
        category string, topic string""",
    "cast_embeddings": "hash string, embedding array<float>",
    "scheduled_actions": """id bigint, count_channel string, count_category bigint,
        count_casts bigint""",
    "bot_casts": """id bigint, fid bigint, cast_hash string, num_replies bigint, num_likes bigint,
        num_recasts bigint""",
    "profiles": "fid bigint, username string, follower_count bigint, updated_at timestamp_ntz",
    "channels": "id string, url string",
    "model_vectors": "name string, kind string, code bigint, bias double, weights array<float>",
    "job_runs": """run_id bigint, logical_date timestamp_ntz, started_at timestamp_ntz,
        run_type string, attempt bigint""",
}

# Columns in which the warehouse encodes nulls with a marker value.
_NULL_MARKER_COLUMNS = {
    "casts": ["text", "parent_hash", "parent_url", "root_parent_url"],
    "reactions": ["target_hash"],
}
_DAY_PARTITION_COLUMN = "day"

# A time range bound, as a datetime or string; None means unbounded.
TimeBound = datetime | str | None


def replace_null_markers(df: DataFrame, name: str) -> DataFrame:
    """Replace null markers with nulls in a batch or streaming DataFrame of the named table."""
    return restore_nulls(df, _NULL_MARKER_COLUMNS.get(name, []))


@dataclass(frozen=True)
class Warehouse:
    """A folder with one Parquet file or dataset, `<name>.parquet`, per input table.

    `casts`, `reactions` and `cast_embeddings` may contain duplicates. These are preserved on read
    so that each job can deduplicate after filtering to the rows it needs.

    A table with a `ts` column may be partitioned by date as `day=yyyy-MM-dd`. Large tables should
    be, since Spark does not push `timestamp_ntz` predicates down to Parquet.
    """

    spark: SparkSession
    root: str

    def raw(self, name: str) -> DataFrame:
        """Read the table as stored, without replacing null markers."""
        return self._scan(name, self._folder(name)).drop(_DAY_PARTITION_COLUMN)

    def table(self, name: str) -> DataFrame:
        """Read the table and replace null markers with nulls."""
        return replace_null_markers(self.raw(name), name)

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def days_of(self, name: str, timestamps: Iterable[datetime]) -> DataFrame:
        """Like `table`, but read only the day partitions that cover `timestamps`.

        Other partitions are not listed. An unpartitioned table is returned in full.
        """
        fs = FileSystem(self.spark, self.root)
        folder = self._folder(name)
        partition_paths = sorted(
            {f"{folder}/{_DAY_PARTITION_COLUMN}={ts.date()}" for ts in timestamps}
        )
        existing_paths = (
            list(filter(fs.exists, partition_paths)) if fs.is_folder(folder) else []
        )
        # The partition column only appears in a full scan, which means no partition matched.
        df = self._scan(name, *existing_paths or [folder])
        return replace_null_markers(
            (
                df.drop(_DAY_PARTITION_COLUMN).limit(0)
                if _DAY_PARTITION_COLUMN in df.columns
                else df
            ),
            name,
        )

    def days_between(self, name: str, start: TimeBound, end: TimeBound) -> DataFrame:
        """Like `days_of`, for long or unbounded ranges. Other partitions are listed, not read."""
        df = self._scan(name, self._folder(name))
        for bound, compare in ((start, operator.ge), (end, operator.le)):
            if bound and _DAY_PARTITION_COLUMN in df.columns:
                day = to_date(lit(str(bound)).cast("timestamp_ntz"))
                df = df.filter(compare(to_date(_DAY_PARTITION_COLUMN), day))
        return replace_null_markers(df.drop(_DAY_PARTITION_COLUMN), name)

    def append_by_day(self, name: str, df: DataFrame) -> None:
        """Append to a new or day-partitioned table, sorting each file by `ts`."""
        dated_df = df.withColumn(_DAY_PARTITION_COLUMN, to_date("ts")).hint(
            "rebalance", _DAY_PARTITION_COLUMN
        )
        writer = dated_df.sortWithinPartitions(
            _DAY_PARTITION_COLUMN, "ts"
        ).write.partitionBy(_DAY_PARTITION_COLUMN)
        writer.parquet(self._folder(name), mode="append")

    def _folder(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _scan(self, name: str, *folders: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(*folders)
