"""Graph queries over reply threads and the user engagement network."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.graph.communities import communities
from feedlake.graph.connectivity import shortest_hops_from, find_mutual_groups
from feedlake.graph.edges import build_engagement_edges
from feedlake.graph.influence import influence
from feedlake.graph.threads import compute_subtree_engagement, find_thread_roots
from feedlake.operators.engagement import all_events, reaction_events
from feedlake.sources.warehouse import Warehouse


def reply_thread_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Find the root of each cast's reply thread."""
    return find_thread_roots(Warehouse(spark, folder).table("casts"))


def reply_subtree_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate replies and reactions over each cast's reply subtree."""
    return compute_subtree_engagement(
        *Warehouse(spark, folder).tables("casts", "reactions")
    )


def author_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score user influence, giving more weight to engagement from influential users."""
    return influence(_load_edges(Warehouse(spark, folder)))


def mutual_engagement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of users who react to each other's casts."""
    casts, reactions = Warehouse(spark, folder).tables("casts", "reactions")
    return find_mutual_groups(build_engagement_edges(reaction_events(reactions), casts))


def bot_reach_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's shortest-path distance from the bot in the engagement graph."""
    warehouse = Warehouse(spark, folder)
    return shortest_hops_from(warehouse.table("bot_casts"), _load_edges(warehouse))


def author_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of users who engage mostly with each other."""
    return communities(_load_edges(Warehouse(spark, folder)))


def _load_edges(warehouse: Warehouse) -> DataFrame:
    casts, reactions = warehouse.tables("casts", "reactions")
    return build_engagement_edges(all_events(casts, reactions), casts)
