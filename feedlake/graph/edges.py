"""Edge lists for the user engagement graph used by all other graph jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, struct

from feedlake.operators.engagement import with_target


def build_engagement_edges(events: DataFrame, casts: DataFrame) -> DataFrame:
    """Build `user` to `author` edges with the engagement count as `weight`, excluding self-loops."""
    engagements = events.select("event_id", "hash", col("fid").alias("user"))
    with_author = with_target(engagements, casts, col("fid").alias("author"))
    non_self_engagements = with_author.filter(col("user") != col("author"))
    return non_self_engagements.groupBy("user", "author").agg(
        count("*").alias("weight")
    )


def symmetrise_edges(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    """Return every edge in both directions, as `fid` and `neighbour`."""
    directions = (
        struct(col(src).alias("fid"), col(dst).alias("neighbour"))
        for src, dst in ((src_col, dst_col), (dst_col, src_col))
    )
    return edges.select(inline(array(*directions)), *extra_cols)
