"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a language or a text. Each text is assigned
the language whose profile has the smallest out-of-place distance from its own.
"""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    length,
    lit,
    median,
    octet_length,
    regexp_replace,
    sqrt,
    struct,
    xxhash64,
)

from feedlake.functions.text import has_letter
from feedlake.llm.frames import left_join_lookup
from feedlake.llm.kernels import (
    map_batches,
    cache_per_worker,
    to_python_values,
    sanitised_text,
    with_kernel,
)
from feedlake.operators.joins import join_dimension
from feedlake.operators.ranking import top_k
from feedlake.sources.scratch import materialize

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1_000
TEXT_PROFILE_SIZE = 400
MIN_SCORE = 0.2

# A text in a known language scores closer to that language's median than to 0.
_MIN_MEDIAN_RATIO = 0.5
# Takes 40 MB as arrays and fits 2,000 languages at the default profile size.
_MAX_PROFILE_ENTRIES = 2_000_000
# Bits per code point, so an n-gram of up to three code points packs losslessly into one integer.
_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")


def learn_profiles(
    training_df: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> DataFrame:
    """Return each language's `size` most frequent n-grams as `lang`, `gram` and 1-based `rank`.

    N-grams are counted over the full `text` of every row with a non-null `lang`, including
    duplicate rows. Ties are broken by n-gram.
    """

    def count_batch_ngrams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        groups = pa.table(batch).group_by("lang", use_threads=False)
        by_lang = groups.aggregate([("text", "list")])
        for lang, texts in zip(by_lang["lang"], by_lang["text_list"]):
            per_text_counts = [
                _count_ngrams(text, get_alphabet())
                for text in to_python_values(texts.values)
            ]
            ngrams, counts = map(np.concatenate, zip(*per_text_counts))
            counts_table = pa.table({"gram": ngrams, "count": counts})
            by_ngram = counts_table.group_by("gram", use_threads=False)
            totals = by_ngram.aggregate([("count", "sum")])
            yield from totals.append_column(
                "lang", pa.repeat(lang, len(totals))
            ).to_batches()

    get_alphabet = cache_per_worker(training_df.sparkSession, _alphabet)
    labelled_df = training_df.filter(col("lang").isNotNull())
    texts_df = labelled_df.select(
        col("lang").cast("string"), sanitised_text().alias("text")
    )
    counts_df = map_batches(
        texts_df, count_batch_ngrams, "gram long, count_sum long, lang string"
    )
    totals_df = counts_df.groupBy("lang", "gram").agg(F.sum("count_sum").alias("count"))
    ranked_df = top_k(totals_df, ["lang"], [desc("count"), "gram"], size)
    return materialize(ranked_df.drop("count"), "language-profiles")


def identify_language(
    docs_df: DataFrame, profiles_df: DataFrame, size: int = TEXT_PROFILE_SIZE
) -> DataFrame:
    """Add `lang_pred` and `score`, using only the `size` most frequent n-grams of the full `text`.

    `score` is 1 minus the normalised out-of-place distance: 1 if the ranking matches the language
    profile, 0 if they share no n-grams. Ties are broken by language name. The result is `und` with
    score 0 if the text is null or has no letters, or if there are no profiles. Rows are scored
    independently, so duplicates are preserved.
    """
    entries = (
        profiles_df.select("lang", "gram", "rank")
        .limit(_MAX_PROFILE_ENTRIES + 1)
        .toArrow()
    )
    if len(entries) > _MAX_PROFILE_ENTRIES:
        raise ValueError(
            f"the profiles have more than {_MAX_PROFILE_ENTRIES:,} entries"
        )
    get_index = cache_per_worker(docs_df.sparkSession, _ProfileIndex, entries)

    def predict_batch(texts: pa.Array) -> list:
        return list(
            zip(*(get_index().nearest(text, size) for text in to_python_values(texts)))
        )

    return with_kernel(
        docs_df, predict_batch, "lang_pred string, score double", sanitised_text()
    )


def keep_known_languages(
    docs_df: DataFrame, profiles_df: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows whose text matches a language profile, leaving their values unchanged.

    Languages in the same script share many n-grams, so `min_score` alone only rejects other
    scripts. A text must also reach half the median score of the rows whose `lang` equals its
    predicted language, if any exist. Scores are noisier for short texts, so this ratio is reduced
    by 1/sqrt(n) for a text with n letters.

    With no profiles, no language can be rejected, so every text containing a letter is kept. Null
    texts are dropped, duplicate rows are kept or dropped together, and empty input gives empty
    output. Each text is scored once.
    """
    if profiles_df.isEmpty():
        return docs_df.filter(has_letter("text"))
    join_key = struct(
        xxhash64("text").alias("hash"), octet_length("text").alias("size")
    )
    lang = col("lang") if "lang" in map(str.lower, docs_df.columns) else lit(None)
    texts_df = docs_df.select(
        join_key.alias("key"), lang.cast("string").alias("lang"), "text"
    )
    scores_df = materialize(
        identify_language(texts_df, profiles_df).drop("text"), "language-scores"
    )
    shortfall = (_MIN_MEDIAN_RATIO * col("median") - col("score")).alias("shortfall")
    is_unknown = (
        (col("lang_pred") == UNDETERMINED) | (col("score") < min_score)
    ).alias("unknown")
    with_medians_df = join_dimension(
        scores_df, _median_scores(scores_df), "lang_pred", "left"
    )
    low_score_df = with_medians_df.select(
        "key", "median", shortfall, is_unknown
    ).filter("unknown OR shortfall > 0")
    joined_df = left_join_lookup(
        docs_df,
        join_key,
        materialize(low_score_df.dropDuplicates(["key"]), "language-doubts"),
    )
    num_letters = length(regexp_replace("row.text", r"\P{L}+", ""))
    within_tolerance = ~col("unknown") & (
        col("shortfall") * sqrt(num_letters) <= col("median")
    )
    return joined_df.filter(isnull("unknown") | within_tolerance).select("row.*")


def _median_scores(scores_df: DataFrame) -> DataFrame:
    """Return the `median` score per label (aliased `lang_pred`), ignoring texts without letters."""
    labelled_df = scores_df.filter(
        col("lang").isNotNull() & (col("lang_pred") != UNDETERMINED)
    )
    by_lang = labelled_df.groupBy(col("lang").alias("lang_pred"))
    # The median aggregate buffers a count per distinct value; rounding caps that at 1,001 entries.
    return materialize(
        by_lang.agg(median(F.round("score", 3)).alias("median")), "median-scores"
    )


class _ProfileIndex:
    """Inverted index of language profiles by n-gram, so scoring reads only matching entries."""

    def __init__(self, entries: pa.Table):
        by_ngram = entries.sort_by("gram")
        self._alphabet = _alphabet()
        self._grams = by_ngram["gram"].to_numpy()
        self._ranks = by_ngram["rank"].to_numpy()
        self._langs, self._lang_of = np.unique(
            by_ngram["lang"].to_numpy(), return_inverse=True
        )
        self._depth = int(self._ranks.max(initial=0))

    def nearest(self, text: str, size: int) -> tuple[str, float]:
        if not self._depth or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(text, self._alphabet)
        profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
        starts, ends = (
            np.searchsorted(self._grams, profile, side) for side in ("left", "right")
        )
        match_counts = ends - starts
        text_ranks = np.repeat(np.arange(1, len(profile) + 1), match_counts)
        match_indices = np.repeat(
            ends - match_counts.cumsum(), match_counts
        ) + np.arange(len(text_ranks))
        # An n-gram missing from a language profile incurs the maximum out-of-place penalty.
        max_penalty = max(self._depth, size)
        match_scores = max_penalty - np.abs(self._ranks[match_indices] - text_ranks)
        lang_scores = np.bincount(
            self._lang_of[match_indices], match_scores, len(self._langs)
        )
        return self._langs[lang_scores.argmax()], lang_scores.max() / (
            max_penalty * len(profile)
        )


def _alphabet() -> np.ndarray:
    """Build a code point lookup table that maps all but letters and combining marks to a space."""
    code_points = range(0x110000)
    is_word_char = [
        unicodedata.category(chr(code_point))[0] in "LM" for code_point in code_points
    ]
    return np.where(is_word_char, code_points, _SPACE_CODE_POINT)


def _count_ngrams(text: str, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 1-, 2- and 3-grams of the lowercased, space-padded words, with counts."""
    code_points = alphabet[
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    ]
    in_word = code_points != _SPACE_CODE_POINT
    bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
    ngrams = [
        code_points[in_word],
        bigrams[in_word[:-1] | in_word[1:]],
        trigrams[in_word[1:-1]],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)
