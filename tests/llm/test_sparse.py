import numpy as np
import pytest

from feedlake.llm.sparse import Csr


def to_csr(matrix):
    rows, columns = np.nonzero(matrix)
    indptr = np.searchsorted(rows, np.arange(len(matrix) + 1))
    return Csr(indptr, columns, matrix[rows, columns], matrix.shape[1])


def to_dense(matrix):
    dense = np.zeros((matrix.height, matrix.width), np.int64)
    dense[matrix.rows(), matrix.columns] = matrix.values
    return dense


@pytest.mark.parametrize(
    "shape", [(7, 9, 5), (30, 4, 30), (1, 1, 1), (0, 3, 2), (3, 0, 2)]
)
@pytest.mark.parametrize("density", [0, 0.2, 1])
def test_matmul_and_transpose_match_dense_results(shape, density):
    rng = np.random.default_rng(0)
    left, right = (
        rng.integers(1, 9, dims) * (rng.random(dims) < density)
        for dims in (shape[:2], shape[1:])
    )
    assert np.array_equal(to_dense(to_csr(left).transposed()), left.T)
    assert np.array_equal(to_dense(to_csr(left) @ to_csr(right)), left @ right)
    blockwise_product = np.zeros_like(left @ right)
    for start_row, block in to_csr(left).products_by_block(to_csr(right), max_terms=10):
        blockwise_product[start_row : start_row + block.height] += to_dense(block)
    assert np.array_equal(blockwise_product, left @ right)


def test_product_of_range_matrices_counts_overlapping_positions():
    left = Csr.of_ranges(np.array([0, 3, 4, 6]))
    right = Csr.of_ranges(np.array([0, 1, 6]))
    assert to_dense(left @ right.transposed()).tolist() == [[1, 2], [0, 1], [0, 2]]
