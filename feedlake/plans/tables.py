"""Definitions of the tables that the batch jobs maintain in a store."""

from feedlake.sources.store import Table
from feedlake.sources.warehouse import SCHEMAS

# Hourly job tables. `batch_tag` is the run that inserted a cast, or null for seed rows.
TRENDING_CASTS = Table(
    "trending_casts", SCHEMAS["trending_casts"] + ", batch_tag string"
)
FEED_QUARANTINE = Table(
    "feed_quarantine",
    """response_id bigint, pos int, provider string, batch_tag string, reason string,
    detail string, raw string""",
)
FEED_DELIVERIES = Table(
    "feed_deliveries",
    """batch_tag string, provider string, num_responses bigint, num_bad bigint, num_empty bigint,
    num_records bigint, num_well_formed bigint, num_distinct bigint, num_kept bigint""",
)
FEED_SCHEMAS = Table(
    "feed_schemas",
    """provider string, path string, json_type string, num_values bigint, num_files bigint,
    first_tag string, last_tag string""",
)
INVALID_RESPONSES = Table(
    "invalid_responses", "provider string, batch_tag string, response_id bigint"
)
PROFILES = Table("profiles", SCHEMAS["profiles"])
PROFILE_CHOICES = Table(
    "profile_choices", "batch_tag string, rank int, fid bigint, num_casts bigint"
)
AUTHOR_TOTALS = Table(
    "author_totals", "fid bigint, num_casts bigint, last_ts timestamp_ntz"
)

# Two of the tables above with merge metadata: the last commit to merge into each row's bucket, and
# the change it made to the row.
_MERGE_COLUMNS = "change string, merged_in bigint"
MERGED_TRENDING_CASTS = Table(
    TRENDING_CASTS.name, f"{TRENDING_CASTS.schema}, {_MERGE_COLUMNS}"
)
MERGED_PROFILES = Table(PROFILES.name, f"{PROFILES.schema}, {_MERGE_COLUMNS}")

# Two-hourly job tables.
WINDOW_SIZES = Table(
    "window_sizes", "batch_tag string, num_rows bigint, passed boolean"
)
# Stage input: the same rows as the landed CSV, but with empty strings and nulls kept distinct.
LANDED_CASTS = Table(
    "landed_casts", SCHEMAS["casts"] + ", batch_tag string", by_tag=True
)
SCHEDULED_ACTIONS = Table("scheduled_actions", SCHEMAS["scheduled_actions"])
CHANNEL_COUNTS = Table(
    "channel_counts",
    "batch_tag string, channel string, counted_at timestamp_ntz, num_casts bigint",
)
CATEGORY_COUNTS = Table(
    "category_counts",
    "batch_tag string, category bigint, counted_at timestamp_ntz, num_casts bigint",
)
BOT_CASTS = Table("bot_casts", SCHEMAS["bot_casts"])
BOT_ENGAGEMENT = Table(
    "bot_engagement",
    "batch_tag string, hash string, num_replies bigint, num_likes bigint, num_recasts bigint",
)
ENGAGEMENT_EVENTS = Table(
    "engagement_events",
    "event_id string, hash string, kind string, fid bigint, ts timestamp_ntz",
)
EMBEDDING_FILES = Table("embedding_files", "file bigint, key bigint")
CHANNEL_ARRIVALS = Table(
    "channel_arrivals",
    "batch_tag string, channel string, num_on_time bigint, num_late bigint",
    by_tag=True,
)

# Tables populated from the worker's feature files.
PUBLISHED_FEATURES = Table(
    "casts_features",
    """row_id bigint, batch_tag string, hash string, fid bigint, lang string, category bigint,
    topic bigint""",
    evolving=True,
)
FEATURE_FILE_REPORTS = Table(
    "feature_file_reports",
    """batch_tag string, num_rows bigint, bad_fid bigint, cut_fid bigint, bad_category bigint,
    bad_topic bigint, first_bad_row_id bigint, valid boolean, bad_records bigint, refused string,
    detail string""",
)
REJECTED_FEATURE_ROWS = Table(
    "refused_feature_rows", SCHEMAS["feature_rows"] + ", path string, raw string"
)

# Output of the latest embedding model migration. The `old_*` columns hold the pre-migration labels.
_OLD_LABEL_COLUMNS = "old_category bigint, old_topic bigint"
CAST_EMBEDDINGS = Table(
    "cast_embeddings", f"{SCHEMAS['cast_embeddings']}, {_OLD_LABEL_COLUMNS}"
)
MODEL_CENTROIDS = Table(
    "model_centres", "kind string, code bigint, weights array<double>"
)
CAST_ASSIGNMENTS = Table(
    "cast_assignments",
    f"""hash string, {_OLD_LABEL_COLUMNS}, category bigint, category_similarity double, topic bigint,
    topic_similarity double""",
)

# The store's copy of the casts, tagged by the date of `ts` in yyyy-MM-dd format.
DAILY_CASTS = Table("casts", SCHEMAS["casts"], by_tag=True)
