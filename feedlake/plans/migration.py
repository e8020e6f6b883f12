"""Migrate cast categories and topics to a new embedding model.

The old model's centroids are not valid in the new embedding space, but the labels still apply. Each
label's centroid is therefore recomputed as the mean of the new embeddings of the casts with that
label, and all casts are reassigned. Embeddings, centroids and assignments are committed atomically:
readers never see a mix of both models, and a failed migration changes nothing.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    expr,
    posexplode,
    sort_array,
    struct,
)

from feedlake.functions.vectors import from_matrix, is_finite, to_matrix
from feedlake.operators.ranking import deduplicate
from feedlake.operators.text_stages import Stage
from feedlake.operators.vector_stages import (
    CENTRE_KINDS,
    MIN_SIMILARITY,
    FeatureModel,
    with_centres_from_embedding,
)
from feedlake.plans.tables import CAST_ASSIGNMENTS, CAST_EMBEDDINGS, MODEL_CENTROIDS
from feedlake.sources.store import Store

_STEP = "migration"


def migrate_embeddings(
    store: Store,
    casts: DataFrame,
    model_name: str,
    embedder: Stage,
    min_similarity: float = MIN_SIMILARITY,
) -> None:
    """Embed every distinct cast with `embedder` and migrate the stored label assignments.

    Idempotent per `model_name`. Casts without a stored assignment do not contribute to any
    centroid, but are still assigned. The migration fails if embedding dimensions are inconsistent.
    """
    if not store.pending(_STEP, [model_name]):
        return
    old_labels = (col(kind).alias(f"old_{kind}") for kind in CENTRE_KINDS)
    old_assignments = store.read(CAST_ASSIGNMENTS).select("hash", *old_labels)
    with store.transaction() as txn:
        # Join the labels before embedding and store them with the vectors. The texts are much
        # smaller than their vectors, and this avoids ever shuffling the vectors.
        labelled = deduplicate(casts, "hash", "text").join(
            old_assignments, "hash", "left"
        )
        embeddings = txn.replace(CAST_EMBEDDINGS, embedder(labelled))
        centroids = txn.replace(
            MODEL_CENTROIDS,
            _compute_label_centroids(embeddings, _common_dimension(embeddings)),
        )
        model = FeatureModel.load(centroids, min_similarity)
        txn.replace(CAST_ASSIGNMENTS, with_centres_from_embedding(embeddings, model))
        txn.finish(_STEP, [model_name])


def migrated_model(
    store: Store, min_similarity: float = MIN_SIMILARITY
) -> FeatureModel:
    """Load the latest migration's centroids as a model that `CastsJob` can use to label new casts."""
    return FeatureModel.load(store.read(MODEL_CENTROIDS), min_similarity)


def _common_dimension(embeddings: DataFrame) -> int:
    min_dim, max_dim = embeddings.selectExpr(
        "min(array_size(embedding))", "max(size(embedding))"
    ).first()
    if min_dim is not None and min_dim != max_dim:
        raise ValueError(
            f"the model gave embeddings that differ in width: {min_dim} and {max_dim}"
        )
    return min_dim or 0


def _compute_label_centroids(embeddings: DataFrame, dim: int) -> DataFrame:
    """Return `kind`, `code` and the mean of the finite embeddings (`weights`) for each old label.

    All-zero centroids are dropped. Batches are pre-aggregated map-side, so a label shared by most
    casts does not cause data skew.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind in CENTRE_KINDS:
                labelled = (
                    batch.select([f"old_{kind}", "embedding"])
                    .drop_null()
                    .sort_by(f"old_{kind}")
                )
                codes, offsets, _, counts = np.unique_all(labelled[0].to_numpy())
                sums = from_matrix(
                    np.add.reduceat(to_matrix(labelled[1], dim), offsets)
                )
                columns = [pa.repeat(kind, len(codes)), codes, counts, sums]
                yield pa.record_batch(columns, ["kind", "code", "count", "sums"])

    schema = "kind string, code long, count long, sums array<double>"
    partial_sums = embeddings.filter(is_finite("embedding", dim)).mapInArrow(
        sum_batches, schema
    )
    exploded = partial_sums.select(
        "kind", "code", "count", posexplode("sums").alias("place", "sum")
    )
    means = exploded.groupBy("kind", "code", "place").agg(
        expr("sum(sum) / sum(count) AS mean")
    )
    weights = sort_array(collect_list(struct("place", "mean")))["mean"].alias("weights")
    centroids = means.groupBy("kind", "code").agg(weights)
    return centroids.filter(exists("weights", lambda weight: weight != 0))
