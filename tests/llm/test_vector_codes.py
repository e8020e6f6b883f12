import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm.vector_codes import (
    Codebooks,
    nearest_entries,
    train_codebooks,
    with_codes,
    with_decoded,
    with_label_error,
)
from tests.building import make_df, collect_sorted
from tests.llm.corpus import (
    assert_preserves_columns,
    sort_rows,
    with_conflicting_columns,
)

NAN, INFINITY = float("nan"), float("inf")


def make_vectors_df(spark, rows):
    return make_df(
        spark, "vec_id bigint, embedding array<float>, label bigint", rows
    ).repartition(3)


def pairwise_squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


@pytest.mark.parametrize(
    ("spread", "size"), [(2, 1), (2, 4), (5, 2), (100, 4), (2**20, 8)]
)
@pytest.mark.parametrize("num_entries", [1, 64])
def test_search_returns_nearest_centroid_with_lowest_index(spread, size, num_entries):
    rng = np.random.default_rng(spread)
    points, centroids = (
        rng.integers(-spread, spread, (n, size)) for n in (2_000, num_entries)
    )
    indices, distances, _ = nearest_entries(points, centroids)
    assert np.array_equal(
        indices, pairwise_squared_distances(points, centroids).argmin(axis=1)
    )
    assert np.array_equal(
        distances, pairwise_squared_distances(points, centroids).min(axis=1)
    )


def test_search_continues_when_lower_bound_equals_best_distance():
    centroids = np.array([[1, 1], [1, -1], [2, 1]])
    indices, distances, num_evaluated = nearest_entries(np.array([[0, 0]]), centroids)
    assert (indices[0], distances[0], num_evaluated) == (0, 2, 2)


def test_search_prunes_most_centroids():
    points = np.random.default_rng(0).normal(0, 32, (2_064, 4)).astype(np.int64)
    assert nearest_entries(points[64:], points[:64])[2] < 0.5 * 2_000 * 64


def test_edge_case_quantization_matches_hand_computed_values(spark):
    rows = [
        (2, [4.0, 9.0], 7),
        (1, [-0.5, 9.0], None),
        (3, [-4.0, 0.0], 7),
        (3, [-4.0, 0.0], 7),
        (None, [-1.0, 9.5], None),
        (0, [1.0], 7),
        (0, [], 8),
        *(
            (-1, invalid, 7)
            for invalid in (None, [None, 1.0], [NAN, 1.0], [1.0, -INFINITY])
        ),
    ]
    vectors = make_vectors_df(spark, rows)
    codebooks = train_codebooks(vectors, num_parts=2, num_entries=2, rounds=1, scale=1)
    # The mean of -1, -4, -4 and -1 is floored to -3. The initial centroids 9 and 9 tie, so the
    # second is assigned no points.
    assert codebooks.entries.tolist() == [[[-3], [4]], [[5], [9]]]
    result = with_decoded(with_label_error(with_codes(vectors, codebooks)), codebooks)
    assert collect_sorted(
        result, "vec_id", "code", "error", "label_error", "decoded"
    ) == sort_rows(
        [
            (2, b"\1\1", 0, 52, [4, 9]),
            (1, b"\0\1", 4, 8, [-3, 9]),
            *[(3, b"\0\0", 26, 52, [-3, 5])] * 2,
            (None, b"\0\1", 4, 8, [-3, 9]),
            (0, None, None, 52, None),
            (0, None, None, None, None),
        ]
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_high_dimensional_codebooks_and_reconstruction_errors_match_brute_force(spark):
    matrix = np.random.default_rng(1).normal(0, 0.2, (300, 1_024)).astype(np.float32)
    input_df = with_conflicting_columns(
        make_vectors_df(spark, [(n, vec, n % 3) for n, vec in enumerate(matrix)])
    )
    codebooks = train_codebooks(input_df)
    fixed_point = np.floor(256 * matrix.astype(np.float64)).astype(np.int64)
    for subvectors, trained in zip(np.hsplit(fixed_point, 16), codebooks.entries):
        centroids = subvectors[:64].copy()
        for _ in range(2):
            nearest = pairwise_squared_distances(subvectors, centroids).argmin(axis=1)
            for cluster in set(nearest):
                centroids[cluster] = (
                    subvectors[nearest == cluster].sum(axis=0)
                    // (nearest == cluster).sum()
                )
        assert np.array_equal(trained, centroids)

    result = with_decoded(with_label_error(with_codes(input_df, codebooks)), codebooks)
    _, decoded, errors, label_errors = zip(
        *collect_sorted(result, "vec_id", "decoded", "error", "label_error")
    )
    assert (
        list(errors)
        == ((256 * np.array(decoded) - fixed_point) ** 2).sum(axis=1).tolist()
    )
    assert list(label_errors) == [sum(errors[n % 3 :: 3]) for n in range(300)]
    assert_preserves_columns(
        input_df, result, ["code", "error", "label_error", "decoded"]
    )


def test_codebook_training_handles_empty_and_small_inputs(spark):
    for rows in ([], [(1, None, 1)]):
        vectors = make_vectors_df(spark, rows)
        assert (
            collect_sorted(
                with_label_error(with_codes(vectors, train_codebooks(vectors)))
            )
            == []
        )
    empty_vector_df = make_vectors_df(spark, [(1, [], 1)])
    assert collect_sorted(
        with_codes(empty_vector_df, train_codebooks(empty_vector_df)), "code"
    ) == [(None,)]
    assert train_codebooks(
        make_vectors_df(spark, [(1, [0.5] * 32, 1)])
    ).entries.shape == (16, 1, 2)


def test_rejects_indivisible_dimensions_and_overflowing_values(spark):
    with pytest.raises(ValueError, match="equal parts"):
        train_codebooks(make_vectors_df(spark, [(1, [0.5] * 20, 1)]))
    with pytest.raises(OverflowError):
        Codebooks(np.zeros((1, 1, 2), np.int64)).parts_of(pa.array([[1e30, 0.0]]))
