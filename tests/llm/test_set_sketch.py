import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from feedlake.llm.set_sketch import (
    JointLikelihood,
    Sketcher,
    estimated_jaccard,
    estimated_sizes,
    merge_sketches,
    with_set_sketch,
)
from tests.building import collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SKETCHER = Sketcher(shingle_words=2)


def compute_registers(sets):
    return np.array(list(SKETCHER.registers(list(sets))), np.uint16)


def random_sets(count, size, seed=0):
    return np.random.default_rng(seed).integers(0, 2**64, (count, size), np.uint64)


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shingle_hashing_preserves_set_and_intersection_sizes(size):
    texts = [text or "" for _, text in make_edge_case_rows()] + [
        "a b",
        "A\tB ",
        "b a",
        "a b a b a",
        "ab",
    ]
    hashed_sets = [
        set(hashes.tolist()) for hashes in Sketcher(size).shingle_sets(pa.array(texts))
    ]
    reference_sets = [brute_force.shingle_set(text, size) for text in texts]
    assert [[len(a & b) for a in hashed_sets] for b in hashed_sets] == [
        [len(a & b) for a in reference_sets] for b in reference_sets
    ]


def test_set_registers_equal_max_of_element_registers():
    (elements,) = random_sets(1, 3_000)
    set_registers, empty_registers = compute_registers([elements, elements[:0]])
    assert np.array_equal(
        set_registers, compute_registers(elements[:, None]).max(axis=0)
    )
    assert not empty_registers.any()


@pytest.mark.parametrize("size", [1, 30, 20_000])
def test_estimates_cardinality_from_registers(size):
    estimates = estimated_sizes(compute_registers(random_sets(40, size)))
    assert estimates.mean() == pytest.approx(size, rel=0.03)


def test_joint_estimate_maximizes_likelihood_with_lower_variance_than_match_rate():
    elements = random_sets(300, 500)
    left = compute_registers(elements[:, :490])
    right = compute_registers(elements[:, 90:])
    likelihood = JointLikelihood(left, right, np.full(300, 490), np.full(300, 410))
    joint_mle = likelihood.likeliest()
    match_rate = (left == right).mean(axis=1)
    grid = np.linspace(0.5, 410 / 490, 400)
    assert joint_mle == pytest.approx(
        grid[np.argmax(list(map(likelihood.log_at, grid)), 0)], abs=2e-3
    )
    assert [joint_mle.mean(), match_rate.mean()] == pytest.approx([0.8, 0.8], abs=0.005)
    assert joint_mle.std() < 0.8 * match_rate.std()


def test_merged_sketches_match_union_and_estimate_jaccard(spark):
    texts = [generate_text(300, seed) for seed in range(3)]
    unigram_sketcher = Sketcher(shingle_words=1)
    rows = [
        (1, texts[0]),
        (1, texts[1]),
        (1, None),
        (2, texts[1]),
        (2, texts[2]),
        (None, ""),
    ]
    merged_df = merge_sketches(
        with_set_sketch(make_documents_df(spark, rows), unigram_sketcher), "doc_id"
    )
    union_rows = [(1, " ".join(texts[:2])), (2, " ".join(texts[1:])), (None, "")]
    union_df = with_set_sketch(make_documents_df(spark, union_rows), unigram_sketcher)
    assert collect_sorted(merged_df) == (
        expected := collect_sorted(union_df, "doc_id", "registers")
    )

    similarity = estimated_jaccard("registers", lit(expected[1][1]))
    left, right = (brute_force.shingle_set(text, 1) for _, text in union_rows[:2])
    estimates = [
        value for _, value in collect_sorted(union_df.select("doc_id", similarity))
    ]
    assert estimates == pytest.approx(
        [0, 1, len(left & right) / len(left | right)], abs=0.07
    )


def test_preserves_input_columns(spark):
    input_df = with_conflicting_columns(make_documents_df(spark, [(1, "a b c")]))
    assert_preserves_columns(
        input_df, with_set_sketch(input_df), ["n_shingles", "set_digest", "registers"]
    )
