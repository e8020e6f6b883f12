"""Size checks for data that is collected to the driver or broadcast to executors."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct

BROADCAST_LIMIT_SETTING = "spark.feedlake.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
_FIELD_OVERHEAD_BYTES = 16
# Three times Snappy's maximum compression ratio on a column of distinct keys.
_MAX_EXPANSION = 64


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a calendar or a model. Raise if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame is within the broadcast limit.

    This runs a Spark job to measure the data, unless the schema is flat and the data comes from
    files or a cache whose known size is a tiny fraction of the limit.
    """
    limit = broadcast_limit(df.sparkSession)
    stored_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if stored_bytes * _MAX_EXPANSION <= limit and not any(
        "<" in dtype for _, dtype in df.dtypes
    ):
        return True
    row_bytes = octet_length(struct(*df.columns).cast("string"))
    total_bytes = df.agg(
        F.sum(row_bytes + _FIELD_OVERHEAD_BYTES * len(df.columns))
    ).first()[0]
    return (total_bytes or 0) <= limit
