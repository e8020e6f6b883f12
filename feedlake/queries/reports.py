"""Job audits and reports on channels, topics, engagement and authors."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators.engagement import matured_engagement
from feedlake.operators.runs import get_runs_from_rows, get_scheduled_runs
from feedlake.reports import audits, channels, engagement, sketches, topics
from feedlake.sources.store import Store
from feedlake.sources.warehouse import Warehouse


def late_casts_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the casts in each window that arrived too late for its run."""
    return audits.audit_late_casts(Warehouse(spark, folder).table("casts"))


def run_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report hourly counts of casts missed or reprocessed by scheduled run attempts."""
    return audits.audit_run_coverage(
        *Warehouse(spark, folder).tables("casts", "job_runs")
    )


def feature_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, unexpected, duplicate and conflicting casts in each run's feature file."""
    warehouse = Warehouse(spark, folder)
    casts, feature_rows, job_runs = warehouse.tables(
        "casts", "feature_rows", "job_runs"
    )
    scheduled_runs = get_scheduled_runs(job_runs)
    runs = {*scheduled_runs, *get_runs_from_rows(feature_rows, scheduled_runs)}
    return audits.reconcile_features(casts, feature_rows, list(runs))


def unresolved_channel_urls(spark: SparkSession, folder: str) -> DataFrame:
    """List channel URLs dropped by the counter job, with their volume and a likely match."""
    return audits.find_unresolved_urls(
        *Warehouse(spark, folder).tables("casts", "channels")
    )


def channel_activity_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Flag windows with at least three times the channel's trailing 24-hour mean cast count."""
    return channels.detect_activity_spikes(
        *Warehouse(spark, folder).tables("casts", "channels")
    )


def action_threshold_crossings(
    spark: SparkSession, folder: str, threshold: int = 100
) -> DataFrame:
    """Find the first window in which each scheduled action's counter reaches the threshold."""
    table_names = ("scheduled_actions", "casts", "channels", "feature_rows")
    return channels.find_threshold_crossings(
        *Warehouse(spark, folder).tables(*table_names), threshold
    )


def channel_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each channel's casts by category, with shares and ranks."""
    table_names = ("casts", "channels", "feature_rows")
    return channels.category_mix(*Warehouse(spark, folder).tables(*table_names))


def channel_author_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's five most similar channels by author overlap."""
    return channels.author_overlap(
        *Warehouse(spark, folder).tables("casts", "channels")
    )


def category_topic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up daily cast and author counts by topic, by category and in total."""
    return topics.daily_rollup(
        *Warehouse(spark, folder).tables("casts", "feature_rows")
    )


def topic_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten keywords for each topic."""
    return topics.extract_keywords(
        *Warehouse(spark, folder).tables("casts", "feature_rows")
    )


def hourly_top_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Build a trending feed of each hour's top ten casts from raw engagement events."""
    return engagement.hourly_top(*Warehouse(spark, folder).tables("casts", "reactions"))


def cast_engagement_matured(spark: SparkSession, folder: str) -> DataFrame:
    """Count each cast's replies, likes and recasts after three days, matching the bot's metric."""
    return matured_engagement(*Warehouse(spark, folder).tables("casts", "reactions"))


def bot_channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare mean reactions to the bot's casts and to all other casts per channel."""
    table_names = ("casts", "reactions", "channels", "bot_casts")
    return engagement.bot_performance(*Warehouse(spark, folder).tables(*table_names))


def engagement_maturity_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Count likes, recasts and replies by cast age to validate the three-day engagement window."""
    return engagement.maturity_curve(
        *Warehouse(spark, folder).tables("casts", "reactions")
    )


def author_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return profile activity metrics for each author."""
    table_names = ("casts", "reactions", "channels", "profiles")
    return engagement.author_summary(*Warehouse(spark, folder).tables(*table_names))


def approx_channel_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Store author sketches per channel and window, then estimate distinct authors per period."""
    store = Store.scratch(spark)
    author_sketches = sketches.build_author_sketches(
        *Warehouse(spark, folder).tables("casts", "channels")
    )
    store.seed(sketches.AUTHOR_SKETCHES, author_sketches)
    return sketches.estimate_distinct_authors(store.read(sketches.AUTHOR_SKETCHES))


def approx_author_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users who engage with each author."""
    return sketches.estimate_author_audiences(
        *Warehouse(spark, folder).tables("casts", "reactions")
    )


def approx_reaction_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate reaction delay quantiles per channel and reaction kind."""
    table_names = ("casts", "reactions", "channels")
    return sketches.estimate_reaction_delay_quantiles(
        *Warehouse(spark, folder).tables(*table_names)
    )


def approx_heavy_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Find each day's heavy-hitter casts and estimate their reactions with bounded error."""
    return sketches.find_heavy_hitter_casts(Warehouse(spark, folder).table("reactions"))
