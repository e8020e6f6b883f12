"""Two-hourly casts job: extract, enrich, publish, count, refresh bot engagement and label."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    lit,
    raise_error,
    when,
)

from feedlake.functions.clock import (
    WINDOW,
    timestamp_literal,
    format_hour_tag,
    floor_to_window,
)
from feedlake.operators.channels import channel_activity
from feedlake.operators.engagement import MEASUREMENT_LAG
from feedlake.operators.feature_files import category_activity
from feedlake.operators.joins import bloom_prefilter
from feedlake.operators.labels import label_casts
from feedlake.operators.runs import (
    Run,
    assign_runs,
    covered_hours,
    create_runs_df,
    collect_tags,
    get_run_tags,
    filter_by_tags,
)
from feedlake.operators.text_stages import Stage, with_language
from feedlake.operators.vector_stages import (
    FeatureModel,
    with_features_from_embedding,
    with_vector_features,
)
from feedlake.plans import landing
from feedlake.plans.bot_engagement import refresh_bot_engagement
from feedlake.plans.counters import apply_counts
from feedlake.plans.embedding_index import lookup_embeddings, index_embeddings
from feedlake.plans.event_index import index_events
from feedlake.plans.features import enriched_files, label_files
from feedlake.plans.progress import sync_source_changes, pending_runs
from feedlake.plans.tables import (
    BOT_CASTS,
    BOT_ENGAGEMENT,
    CATEGORY_COUNTS,
    CHANNEL_COUNTS,
    LANDED_CASTS,
    SCHEDULED_ACTIONS,
    WINDOW_SIZES,
)
from feedlake.sources.batch_files import BatchFiles
from feedlake.sources.catalog import append_runs
from feedlake.sources.saved_queries import run_saved_query
from feedlake.sources.store import Store
from feedlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Casts per enrichment task. Tasks shrink toward the minimum when cores would otherwise be idle.
_MIN_TASK_CASTS, _MAX_TASK_CASTS = 5_000, 100_000


@dataclass(frozen=True)
class CastsJob:
    """Batch job that reads the warehouse and writes all tables and files under the store's root.

    Every step records its completed runs, so rerunning the job is idempotent. A run's casts are
    extracted once, and all downstream steps use that landed data.

    `embedder`, `text_stages` and `label_rules` are extension points for custom models and labels.
    The embedder adds the `embedding` used for scores, category and topic; if omitted, the
    warehouse's embeddings are used. Any dimension is allowed as long as it matches `model`, which
    defaults to the warehouse's model. `scorer` overrides that model's linear scores.

    If `feature_table` is set, each run is also appended to that catalog table, whose schema evolves
    to include columns from new stages. `event_index` maintains a sorted copy of all engagement
    events in the store, so runs can look up the bot's engagement without a full scan.
    `embedding_index` maintains a file index of the warehouse's embeddings, so runs read only the
    files they need. The first run builds both indexes.
    """

    warehouse: Warehouse
    store: Store
    min_rows: int = landing.MIN_ROWS
    text_stages: Sequence[Stage] = (with_language,)
    label_rules: Mapping[str, Column] | None = None
    embedder: Stage | None = None
    feature_table: str | None = None
    model: FeatureModel | None = None
    scorer: Stage | None = None
    event_index: bool = False
    embedding_index: bool = False

    def __post_init__(self) -> None:
        if self.min_rows < 1:
            raise ValueError("min_rows must be at least 1")

    def run(self, logical_date: datetime) -> bool:
        """Process two hours from the hour of `logical_date`; return False if below `min_rows`."""
        return bool(self.process([Run.at(logical_date, _utc_now())]))

    def backfill(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> list[Run]:
        """Process every non-empty window that starts in [start, end), unbounded by default."""
        casts = self.warehouse.days_between("casts", start, end and end + WINDOW)
        ts, window = col("ts"), floor_to_window("ts")
        # The `ts` filters are implied by the window filters, but enable predicate pushdown.
        if start:
            casts = casts.filter(
                (ts >= timestamp_literal(start)) & (window >= timestamp_literal(start))
            )
        if end:
            casts = casts.filter(
                (ts < timestamp_literal(end + WINDOW))
                & (window < timestamp_literal(end))
            )
        windows = casts.select(window.alias("window")).distinct()
        tags = collect_tags(
            windows.select(format_hour_tag("window").alias("batch_tag"))
        )
        started_at = _utc_now()
        return self.process([Run(tag, started_at) for tag in tags])

    def process(self, runs: list[Run]) -> list[Run]:
        """Execute each step for all `runs` as one batch, and return those that met `min_rows`."""
        sync_source_changes(
            self.store,
            SCHEDULED_ACTIONS,
            self.warehouse.table("scheduled_actions"),
            "id",
        )
        sync_source_changes(
            self.store, BOT_CASTS, self.warehouse.table("bot_casts"), "id"
        )
        if runs := self.land(runs):
            self.publish(runs)
            apply_counts(
                self.store, runs, channel=self._by_channel, category=self.by_category
            )
            self._refresh_engagement(runs)
            self._once("labels", runs, self._label)
        return runs

    def land(self, runs: list[Run], as_of_start: bool = False) -> list[Run]:
        """Extract, count and land each run's casts, and return the runs that meet `min_rows`.

        Runs that already passed keep their landed data; failed runs are checked again.
        `as_of_start` excludes casts that had not been received when their run started.
        """
        if pending := pending_runs(self.store, LANDED_CASTS.name, runs):
            casts = assign_runs(
                self.warehouse.days_of("casts", covered_hours(pending)), pending
            )
            if as_of_start:
                start_times = broadcast(create_runs_df(self.store.spark, pending))
                casts = casts.join(start_times, "batch_tag").filter(
                    "received_at < started_at"
                )
            self._land(casts, get_run_tags(pending))
        failed_tags = set(self.store.pending(LANDED_CASTS.name, get_run_tags(runs)))
        return [run for run in runs if run.tag not in failed_tags]

    def publish(self, landed_runs: list[Run]) -> None:
        """Enrich and publish exactly the casts landed by these runs."""
        self._once("features", landed_runs, self._enrich)
        if self.feature_table:
            self._once(f"append to {self.feature_table}", landed_runs, self._append)

    def by_category(self, published_runs: list[Run]) -> DataFrame:
        """Count casts per run and category, using the feature table if one is configured."""
        if not self.feature_table:
            return category_activity(self.features().read(get_run_tags(published_runs)))
        hours = [run.hour for run in published_runs]
        bounds = {"ts_from": str(min(hours)), "ts_to": str(max(hours) + WINDOW)}
        parameters = {**bounds, "feature_table": self.feature_table}
        counts = run_saved_query(self.warehouse, "category_activity", parameters)
        return filter_by_tags(counts, get_run_tags(published_runs))

    def features(self) -> BatchFiles:
        """Return the published casts with all enrichment columns, partitioned by run."""
        return enriched_files(self.store.spark, self.store.root)

    def report(self) -> DataFrame:
        """Summarize each window's output from stored tables only, with zeros for failed windows."""
        categorised_count = when(col("category").isNotNull(), col("num_casts"))
        aggregations = {
            CATEGORY_COUNTS: [
                F.sum("num_casts").alias("num_published"),
                F.sum(categorised_count).alias("num_categorised"),
            ],
            CHANNEL_COUNTS: [F.sum("num_casts").alias("channel_total")],
            BOT_ENGAGEMENT: [
                count("*").alias("num_bot_casts"),
                F.sum("num_likes").alias("bot_likes"),
            ],
        }
        report = self.store.read(WINDOW_SIZES)
        for table, agg_exprs in aggregations.items():
            window_totals = self.store.read(table).groupBy("batch_tag").agg(*agg_exprs)
            report = report.join(window_totals, "batch_tag", "left")
        return report.fillna(0)

    def _land(self, casts: DataFrame, tags: list[str]) -> None:
        spark = self.store.spark
        with self.store.transaction() as txn:
            landed_casts = txn.append(LANDED_CASTS, casts)
            row_counts = dict.fromkeys(tags, 0) | dict(
                landed_casts.groupBy("batch_tag").count().collect()
            )
            passed_by_tag = {
                tag: num_rows >= self.min_rows for tag, num_rows in row_counts.items()
            }
            if failed_tags := [tag for tag in tags if not passed_by_tag[tag]]:
                log.warning(
                    "%d runs have too few rows, the first is %s",
                    len(failed_tags),
                    failed_tags[0],
                )
                txn.drop_tags(LANDED_CASTS, failed_tags)
            if passed_tags := [tag for tag in tags if passed_by_tag[tag]]:
                files = landing.cast_files(spark, self.store.root)
                files.replace(
                    filter_by_tags(landed_casts, passed_tags), rebalance=False
                )
                txn.finish(LANDED_CASTS.name, passed_tags)
            existing_sizes = self.store.read(WINDOW_SIZES).filter(
                ~col("batch_tag").isin(tags)
            )
            new_sizes = pa.table(
                [tags, [*row_counts.values()], [*passed_by_tag.values()]],
                existing_sizes.columns,
            )
            all_sizes = existing_sizes.union(spark.createDataFrame(new_sizes))
            txn.replace(WINDOW_SIZES, all_sizes.coalesce(1))

    def _once(
        self, step: str, runs: list[Run], write: Callable[[list[Run]], None]
    ) -> None:
        """Write pending runs and mark them complete. `write` must overwrite, so retries are safe."""
        if runs := pending_runs(self.store, step, runs):
            write(runs)
            with self.store.transaction() as txn:
                txn.finish(step, get_run_tags(runs))

    def _enrich(self, runs: list[Run]) -> None:
        landed_casts = self.store.read(LANDED_CASTS, get_run_tags(runs))
        model = self.model or FeatureModel.load(self.warehouse.table("model_vectors"))
        # Without joins, casts range-partitioned by time can be written with no further shuffle.
        has_joins = not self.embedder or bool(model.tables)
        keys, input_df = (
            (["hash"], landed_casts)
            if has_joins
            else (["hash", "ts"], _repartition_by_time(landed_casts))
        )
        # Deduplicate so that a cast landed by overlapping runs is enriched only once.
        agg_exprs = (
            first(name).alias(name)
            for name in landed_casts.drop(*keys, "batch_tag").columns
        )
        casts = input_df.groupBy(*keys).agg(
            *agg_exprs, collect_set("batch_tag").alias("batch_tag")
        )
        for stage in filter(None, [self.embedder, *self.text_stages]):
            casts = stage(casts)
        if self.embedder:
            enriched = with_features_from_embedding(casts, model)
        else:
            enriched = with_vector_features(
                casts, self._embeddings(runs, landed_casts), model
            )
        if self.scorer:
            enriched = self.scorer(enriched)
        missing_fid_error = raise_error(concat(lit("no fid in cast "), "hash"))
        validated = enriched.withColumn("fid", coalesce("fid", missing_fid_error))
        features_by_run = validated.withColumn("batch_tag", explode("batch_tag"))
        self.features().replace(features_by_run, rebalance=has_joins)

    def _embeddings(self, runs: list[Run], landed_casts: DataFrame) -> DataFrame:
        if self.embedding_index:
            index_embeddings(self.store, self.warehouse, runs)
        return bloom_prefilter(
            lookup_embeddings(self.store, self.warehouse, landed_casts),
            landed_casts,
            "hash",
        )

    def _append(self, runs: list[Run]) -> None:
        location = f"{self.store.root}/tables/{self.feature_table}"
        features = self.features().read(get_run_tags(runs))
        append_runs(features, self.feature_table, location, rebalance=False)

    def _by_channel(self, runs: list[Run]) -> DataFrame:
        landed_casts = self.store.read(LANDED_CASTS, get_run_tags(runs))
        return channel_activity(
            landed_casts, self.warehouse.table("channels"), "batch_tag"
        )

    def _refresh_engagement(self, runs: list[Run]) -> None:
        casts, reactions = self.warehouse.tables("casts", "reactions")
        if self.event_index:
            index_events(self.store, casts, reactions)
        lagged_casts = self.warehouse.days_of(
            "casts", covered_hours(runs, MEASUREMENT_LAG)
        )
        refresh_bot_engagement(self.store, casts, reactions, runs, lagged_casts)

    def _label(self, runs: list[Run]) -> None:
        features = self.features().read(get_run_tags(runs))
        labels = label_casts(
            features, self.warehouse.table("channels"), self.label_rules
        )
        label_files(self.store.spark, self.store.root).replace(
            labels, get_run_tags(runs)
        )


def _repartition_by_time(casts: DataFrame) -> DataFrame:
    """Range-partition casts by time, so each task spans few runs and large runs get many tasks."""
    num_rows = casts.count()
    num_cores = casts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_rows // _MAX_TASK_CASTS + 1, min(num_rows // _MIN_TASK_CASTS, num_cores)
    )
    return casts.repartitionByRange(num_partitions, "ts", "hash")


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
