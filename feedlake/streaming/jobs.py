"""Streaming job definitions, wired to their source streams and static lookup tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedlake.operators.vector_stages import FeatureModel
from feedlake.plans.progress import sync_source_changes
from feedlake.plans.tables import SCHEDULED_ACTIONS
from feedlake.plans.trending import seed_trending
from feedlake.sources.store import Store
from feedlake.sources.warehouse import Warehouse
from feedlake.streaming import categories, engagement, ingest, windows


@dataclass(frozen=True)
class StreamJobs:
    """Jobs that write under the store's root. `arriving` maps an input table name to its stream."""

    warehouse: Warehouse
    arriving: Callable[[str], DataFrame]
    store: Store

    def casts_landing(self) -> DataStreamWriter:
        """Write deduplicated casts partitioned by window, flagging late arrivals."""
        return ingest.land_casts(self.arriving("casts"), self.store.root)

    def trending_ingest(self) -> DataStreamWriter:
        """Ingest and deduplicate trending casts from incoming feed responses."""
        seed_trending(self.store, self.warehouse.table("trending_casts"))
        return ingest.ingest_feeds(self.arriving("feed_responses"), self.store)

    def features_publish(self) -> DataStreamWriter:
        """Validate and publish the worker's feature files as they arrive."""
        return ingest.publish_features(self.arriving("feature_rows"), self.store)

    def running_counters(self) -> DataStreamWriter:
        """Increment the scheduled action counters exactly once per cast."""
        sync_source_changes(
            self.store,
            SCHEDULED_ACTIONS,
            self.warehouse.table("scheduled_actions"),
            "id",
        )
        channels, feature_rows = self.warehouse.tables("channels", "feature_rows")
        return ingest.count_casts(
            self.arriving("casts"), channels, feature_rows, self.store
        )

    def channel_window_counts(self) -> DataStreamWriter:
        """Count on-time casts per channel URL and window."""
        return windows.count_channel_windows(self.arriving("casts"), self.store.root)

    def sliding_hot_casts(self) -> DataStreamWriter:
        """Track the top ten casts by reactions in a one-hour window sliding every 15 minutes."""
        return windows.write_hot_casts(self.arriving("reactions"), self.store.root)

    def cast_categories(self) -> DataStreamWriter:
        """Count casts per window and category once their embeddings arrive."""
        model = FeatureModel.load(self.warehouse.table("model_vectors"))
        casts = self.arriving("casts")
        embeddings = self.arriving("cast_embeddings")
        return categories.count_categories(casts, embeddings, model, self.store)

    def cast_engagement(self) -> DataStreamWriter:
        """Count each cast's likes and recasts in its first 72 hours."""
        casts = self.arriving("casts")
        reactions = self.arriving("reactions")
        return engagement.count_engagement(casts, reactions, self.store)


STREAM_JOBS = {
    name: job for name, job in vars(StreamJobs).items() if not name.startswith("_")
}
