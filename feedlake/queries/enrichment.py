"""Entry points that run each enrichment stage over all casts."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, lit

from feedlake.functions.clock import format_window_tag
from feedlake.functions.text import code_points
from feedlake.operators.feature_files import latest_features
from feedlake.operators.labels import (
    content_rules,
    context_rules,
    join_stage_outputs,
    label_casts,
)
from feedlake.operators.tensor_stages import TensorModel, embedding_stage
from feedlake.operators.text_stages import (
    Model,
    Stage,
    model_stage,
    with_language,
    with_token_vector,
)
from feedlake.operators.vector_stages import (
    FeatureModel,
    get_valid_embeddings,
    with_scores,
)
from feedlake.plans.features import build_features, label_files, run_stage
from feedlake.plans.migration import migrate_embeddings
from feedlake.plans.tables import CAST_ASSIGNMENTS
from feedlake.sources.scratch import scratch_folder
from feedlake.sources.store import Store
from feedlake.sources.warehouse import Warehouse


def embed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each cast's text as hashed token counts, store the result by window, and return it."""
    return _run_stage(spark, folder, "embeddings", with_token_vector).drop("batch_tag")


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each cast's language by stop-word count, store the result by window, and return it."""
    languages = _run_stage(spark, folder, "languages", with_language, small_output=True)
    return languages.drop("batch_tag")


def user_model_enrichment(
    spark: SparkSession, folder: str, name: str = "style", stage: Stage | None = None
) -> DataFrame:
    """Run a custom stage over all casts, store its output by window under `name`, and return it.

    The default stage is an example of plugging in a model; it scores how promotional a text is.
    """
    stage = stage or model_stage(_load_style_model, _STYLE_COLUMNS)
    return _run_stage(spark, folder, name, stage).withColumn("stage", lit(name))


def score_features(
    spark: SparkSession,
    folder: str,
    scorer: Stage | None = None,
    width: int | None = None,
) -> DataFrame:
    """Return all scores for each valid embedding, using the linear scorers or a custom `scorer`.

    A custom scorer receives the embeddings of dimension `width`, or of every dimension if `width`
    is omitted, and fails on any that it does not support.
    """
    embeddings, vectors = Warehouse(spark, folder).tables(
        "cast_embeddings", "model_vectors"
    )
    model = FeatureModel.load(vectors)
    valid_embeddings = get_valid_embeddings(
        embeddings, width if scorer else model.width
    )
    scored = (
        scorer(valid_embeddings) if scorer else with_scores(valid_embeddings, model)
    )
    # A plain explode makes Spark add a filter that would compute every score a second time.
    return scored.select(
        "hash", explode_outer("scores").alias("score_name", "score")
    ).dropna()


def feature_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return one wide row per cast with its channel, embedding and the worker's labels."""
    table_names = ("casts", "cast_embeddings", "feature_rows", "channels")
    return join_stage_outputs(*Warehouse(spark, folder).tables(*table_names))


def casts_feature_build(spark: SparkSession, folder: str) -> DataFrame:
    """Score every cast, assign its category and topic, and return the feature table."""
    warehouse = Warehouse(spark, folder)
    casts, embeddings, vectors = warehouse.tables(
        "casts", "cast_embeddings", "model_vectors"
    )
    root = scratch_folder(spark, "features")
    return build_features(casts, embeddings, FeatureModel.load(vectors), root).read()


def embedding_model_migration(
    spark: SparkSession, folder: str, embedder: Stage | None = None
) -> DataFrame:
    """Migrate the worker's categories and topics to a new model and return old and new labels.

    The default `embedder` hashes character bigram counts into 384 dimensions.
    """
    casts, feature_rows = Warehouse(spark, folder).tables("casts", "feature_rows")
    store = Store.scratch(spark)
    store.seed(CAST_ASSIGNMENTS, latest_features(feature_rows, "category", "topic"))
    migrate_embeddings(
        store, casts, "new model", embedder or embedding_stage(_load_bigram_model)
    )
    return store.read(CAST_ASSIGNMENTS)


def cast_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the labelling rules to each cast, store the labels by window, and return them."""
    warehouse = Warehouse(spark, folder)
    casts, channels, feature_rows = warehouse.tables(
        "casts", "channels", "feature_rows"
    )
    # Evaluate the content rules during the scan to avoid shuffling the text.
    flagged = casts.withColumns(
        {**content_rules(), "batch_tag": format_window_tag("ts")}
    )
    deduplicated = flagged.select(
        "hash", "root_parent_url", "batch_tag", *content_rules()
    ).distinct()
    categorised = deduplicated.join(
        latest_features(feature_rows, "category"), "hash", "left"
    )
    rules = {label: col(label) for label in content_rules()} | context_rules()
    files = label_files(spark, scratch_folder(spark, "labels"))
    files.replace(label_casts(categorised, channels, rules))
    return files.read()


def _run_stage(
    spark: SparkSession,
    folder: str,
    name: str,
    stage: Stage,
    small_output: bool = False,
) -> DataFrame:
    casts = Warehouse(spark, folder).table("casts")
    return run_stage(
        casts, name, stage, scratch_folder(spark, "stages"), small_output
    ).read()


def _load_bigram_model(width: int = 384) -> TensorModel:
    def embed(texts: np.ndarray) -> np.ndarray:
        char_codes, row_ids = code_points(texts)
        flat_indices = (
            row_ids[1:] * width + (31 * char_codes[:-1] + char_codes[1:]) % width
        )[row_ids[1:] == row_ids[:-1]]
        return np.bincount(flat_indices, minlength=len(texts) * width).reshape(
            -1, width
        )

    return embed


_STYLE_COLUMNS = "num_links int, num_mentions int, num_shouts int, promotion double"


def _load_style_model() -> Model:
    patterns = {
        "num_links": r"https?://",
        "num_mentions": r"@\w",
        "num_shouts": r"!|[A-Z]{4,}",
    }
    weights = {"num_links": 0.9, "num_mentions": 0.3, "num_shouts": 0.4}

    def predict(casts: pd.DataFrame) -> pd.DataFrame:
        text = casts["text"].fillna("")
        counts = pd.DataFrame(
            {name: text.str.count(pattern) for name, pattern in patterns.items()}
        )
        raw_score = counts @ pd.Series(weights)
        return counts.assign(promotion=raw_score / (1 + raw_score))

    return predict
