"""Stages that derive scores, a category and a topic from a cast's embedding."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    get,
    lit,
    map_from_arrays,
    size,
    when,
)

from feedlake.functions.vectors import (
    EMBEDDING_DIM,
    is_finite,
    is_valid_vector,
    linear_scores,
    nearest_by_cosine,
    assert_dimension,
)
from feedlake.operators.bounds import collect_at_most
from feedlake.operators.centre_join import CentreTable
from feedlake.operators.ranking import deduplicate

# Minimum cosine similarity to a centre for a cast to be assigned a category or topic.
MIN_SIMILARITY = 0.5
CENTRE_KINDS = ("category", "topic")
MAX_PLAN_VECTORS = 5_000


@dataclass(frozen=True)
class FeatureModel:
    """Linear scorers and cluster centres of dimension `width`, which is None for an empty model.

    `vectors` are sorted by code, so ties resolve to the lowest code. They are inlined in the query
    plan as constants, which avoids a join. If there are too many, the centres are kept in `tables`.
    """

    vectors: tuple[Row, ...]
    width: int | None
    min_similarity: float = MIN_SIMILARITY
    tables: Mapping[str, CentreTable] = field(default_factory=dict)

    @classmethod
    def load(
        cls,
        vectors: DataFrame,
        min_similarity: float = MIN_SIMILARITY,
        max_plan_vectors: int = MAX_PLAN_VECTORS,
    ) -> "FeatureModel":
        """Load rows with the `model_vectors` schema. The limit affects the plan, not the results."""
        rows, tables = vectors.take(max_plan_vectors + 1), {}
        width = len(rows[0].weights) if rows else None
        fits_in_plan = len(rows) <= max_plan_vectors
        widths_match = all(len(row.weights) == width for row in rows)
        if not widths_match or not (
            fits_in_plan or vectors.filter(size("weights") != width).isEmpty()
        ):
            raise ValueError("the model's vectors differ in width")
        if not fits_in_plan:
            rows = collect_at_most(
                vectors.filter("kind = 'score'"), MAX_PLAN_VECTORS, "scorers"
            )
            for kind in CENTRE_KINDS:
                if not (centres := vectors.filter(col("kind") == kind)).isEmpty():
                    tables[kind] = CentreTable.build(centres, width)
        return cls(
            tuple(sorted(rows, key=lambda row: row.code)), width, min_similarity, tables
        )

    def of_kind(self, kind: str, *columns: str) -> list[np.ndarray]:
        """Return one array per requested column for the `vectors` of the given kind."""
        rows = [row for row in self.vectors if row.kind == kind]
        return [np.array([row[name] for row in rows]) for name in columns]


def get_valid_embeddings(
    cast_embeddings: DataFrame, width: int | None = EMBEDDING_DIM
) -> DataFrame:
    """Return the valid embeddings of dimension `width`, deduplicated by hash."""
    return deduplicate(
        cast_embeddings.filter(is_valid_vector("embedding", width)), "hash", "embedding"
    )


def with_scores(df: DataFrame, model: FeatureModel) -> DataFrame:
    """Add `scores`, a map from each linear scorer's name to its score, and the `top_score` name.

    `embedding` must be valid or null. Both columns are null for a null embedding.
    """
    names, weights, biases = model.of_kind("score", "name", "weights", "bias")
    return with_named_scores(
        df, names.tolist(), linear_scores("embedding", weights, biases)
    )


def with_named_scores(
    df: DataFrame, score_names: Sequence[str], scores: Column
) -> DataFrame:
    """Add a score array as the `scores` map, and the first highest-scoring name as `top_score`."""
    keys = lit(list(score_names)).cast("array<string>")
    top_index = array_position("scores", array_max("scores")) - 1
    return df.withColumn("scores", scores).withColumns(
        {"scores": map_from_arrays(keys, "scores"), "top_score": get(keys, top_index)}
    )


def with_nearest(df: DataFrame, model: FeatureModel, *kinds: str) -> DataFrame:
    """For each kind, add the nearest centre's code (`<kind>`) and similarity (`<kind>_similarity`).

    The code is null if the similarity is below the model's `min_similarity`.
    """
    matches, new_columns = {}, {}
    for kind in kinds:
        if kind in model.tables:
            df = model.tables[kind].with_nearest(df, f"_{kind}")
        else:
            centres = model.of_kind(kind, "code", "weights")
            matches[f"_{kind}"] = nearest_by_cosine("embedding", *centres)
        similarity = col(f"_{kind}.similarity")
        new_columns[kind] = when(
            similarity >= model.min_similarity, col(f"_{kind}.code")
        )
        new_columns[f"{kind}_similarity"] = similarity
    return (
        df.withColumns(matches)
        .withColumns(new_columns)
        .drop(*(f"_{kind}" for kind in kinds))
    )


def with_vector_features(
    casts: DataFrame, cast_embeddings: DataFrame, model: FeatureModel
) -> DataFrame:
    """Add each cast's `embedding`, scores, category and topic; all null without a valid embedding."""
    valid_embeddings = get_valid_embeddings(
        cast_embeddings, model.width or EMBEDDING_DIM
    )
    embedded_casts = casts.join(valid_embeddings, "hash", "left")
    return with_scores(with_nearest(embedded_casts, model, *CENTRE_KINDS), model)


def with_centres_from_embedding(df: DataFrame, model: FeatureModel) -> DataFrame:
    """Add category and topic from the existing `embedding` column, which is left unchanged.

    Both are null for a null, non-finite or all-zero embedding. A dimension mismatch fails the job.
    """
    masked = _mask_embedding_unless(
        df, is_valid_vector(assert_dimension("embedding", model.width), model.width)
    )
    return _restore_embedding(with_nearest(masked, model, *CENTRE_KINDS))


def with_features_from_embedding(df: DataFrame, model: FeatureModel) -> DataFrame:
    """Apply `with_centres_from_embedding` and score all finite embeddings, including zero vectors."""
    masked = _mask_embedding_unless(
        with_centres_from_embedding(df, model), is_finite("embedding", model.width)
    )
    return _restore_embedding(with_scores(masked, model))


def _mask_embedding_unless(df: DataFrame, condition: Column) -> DataFrame:
    original = col("embedding")
    return df.withColumns({"_given": original, "embedding": when(condition, original)})


def _restore_embedding(df: DataFrame) -> DataFrame:
    return df.withColumn("embedding", col("_given")).drop("_given")
