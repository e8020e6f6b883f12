"""Stages that extract features from cast text, using offline defaults or a custom model.

A stage is any DataFrame-to-DataFrame function that adds columns and preserves the rows.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    element_at,
    lit,
    pandas_udf,
    pmod,
    size,
    struct,
    transform,
)

from feedlake.functions.text import tokens
from feedlake.functions.vectors import histogram

Stage = Callable[[DataFrame], DataFrame]
Model = Callable[[pd.DataFrame], pd.DataFrame]

UNDETERMINED = "und"
# Five common stop words for each language that the default stage detects.
STOP_WORDS = {
    "de": ("der", "die", "und", "ist", "das"),
    "en": ("the", "and", "is", "of", "to"),
    "es": ("el", "los", "que", "y", "es"),
    "fr": ("le", "les", "et", "est", "une"),
}


def with_token_vector(casts: DataFrame, width: int = 64) -> DataFrame:
    """Add `num_tokens` and `embedding`, the text's token counts hashed into `width` buckets."""
    bucket_indices = transform(
        tokens("text"), lambda token: pmod(F.hash(token), lit(width))
    )
    new_columns = {
        "num_tokens": size("_positions"),
        "embedding": histogram("_positions", width),
    }
    return (
        casts.withColumn("_positions", bucket_indices)
        .withColumns(new_columns)
        .drop("_positions")
    )


def with_language(
    casts: DataFrame, stop_words: Mapping[str, Sequence[str]] = STOP_WORDS
) -> DataFrame:
    """Add `lang`, the language with the most stop word matches, and `hits`, its match count.

    Ties are broken alphabetically by language code. With no matches, the language is 'und'.
    """

    def filter_tokens(words: Sequence[str], candidates: Column | str) -> Column:
        return F.filter(
            candidates, lambda token: token.isin([word.lower() for word in words])
        )

    codes = sorted(stop_words)
    matched_tokens = filter_tokens(
        [word for code in codes for word in stop_words[code]], tokens("text")
    )
    hit_counts = array(
        lit(0), *(size(filter_tokens(stop_words[code], "_found")) for code in codes)
    )
    top_position = array_position("_hits", array_max("_hits")).cast("int")
    new_columns = {
        "lang": element_at(lit([UNDETERMINED, *codes]), top_position),
        "hits": array_max("_hits"),
    }
    with_hits = casts.withColumn("_found", matched_tokens).withColumn(
        "_hits", hit_counts
    )
    return with_hits.withColumns(new_columns).drop("_found", "_hits")


def model_stage(
    load_model: Callable[[], Model],
    output_schema: str,
    inputs: Sequence[str] = ("text",),
) -> Stage:
    """Wrap a custom model in a stage that adds the columns of `output_schema`.

    `load_model` runs once per task on the executor, so weights are never serialised with the plan.
    The model receives a batch of the `inputs` columns and must return one row per cast, in order.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model()
        yield from map(model, batches)

    def stage(casts: DataFrame) -> DataFrame:
        output = pandas_udf(predict, output_schema)(struct(*inputs))
        return casts.withColumn("_output", output).select(*casts.columns, "_output.*")

    return stage
