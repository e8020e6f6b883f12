"""Tests that word vectors are broadcast and that results do not depend on the broadcast limit."""

import numpy as np
import pytest

from feedlake.learning.word_bags import WordBags
from feedlake.operators.bounds import BROADCAST_LIMIT_SETTING
from tests.building import collect_sorted, session_settings
from tests.measuring import count_shuffled_rows


def create_word_vectors_df(spark, vectors):
    return spark.createDataFrame(
        enumerate(vectors.tolist()), "word bigint, vector array<double>"
    )


@pytest.mark.parametrize("limit", ["-1", "320", "1000000"])
def test_products_match_brute_force_with_no_some_or_all_words_broadcast(spark, limit):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 3))
    doc_term_matrix = rng.random((200, 41)) < 1 / np.arange(2, 43)
    doc_term_matrix[0], doc_term_matrix[1] = False, True
    rows = [
        (bag_id, np.flatnonzero(word_mask).tolist())
        for bag_id, word_mask in enumerate(doc_term_matrix)
    ]
    in_vocab_matrix = doc_term_matrix[:, :40]
    vectors_df = create_word_vectors_df(spark, vectors)
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        bags = WordBags(
            spark.createDataFrame(rows, "bag bigint, words array<bigint>"), 40, 3
        )
        _, in_vocab_counts, sums = zip(*collect_sorted(bags.sums(vectors_df)))
        _, summed_means = zip(*collect_sorted(bags.summed_means(vectors_df)))
    assert list(in_vocab_counts) == in_vocab_matrix.sum(
        axis=1
    ).tolist() and np.allclose(sums, in_vocab_matrix @ vectors)
    means = (
        in_vocab_matrix @ vectors / doc_term_matrix.sum(axis=1, keepdims=True).clip(1)
    )
    assert np.allclose(summed_means, doc_term_matrix.T @ means)


def test_summed_means_shuffles_one_row_per_task_and_word_not_per_document(spark):
    bags_df = spark.range(0, 50_000, 1, 2).selectExpr(
        "id AS bag", "array(id % 9, 9) AS words"
    )
    summed_means_df = WordBags(bags_df, 10, 3).summed_means(
        create_word_vectors_df(spark, np.ones((10, 3)))
    )
    assert count_shuffled_rows(summed_means_df) == 2 * 10
