"""The NumPy and Arrow helpers that run inside tasks."""

import sys

import numpy as np
import pyarrow as pa
import pytest

from corpuslens.operators import arrays
from corpuslens.operators.sparse import SparseRows, sum_rows_by_group
from tests import brute_force
from tests.corpus import EDGE_CASE_TEXTS


@pytest.mark.parametrize("scale", [1, 2**40, -3, 0.25])
def test_sparse_rows_multiply_like_the_dense_matrix(scale):
    rng = np.random.default_rng(0)
    filled = rng.random((60, 3000)) < np.append(rng.random(57) ** 6, [1, 0, 0])[:, None]
    dense = filled * rng.integers(1, 200, filled.shape) * scale
    factor = rng.random((3000, 3))
    rows, columns = rng.permutation(np.nonzero(dense), axis=1)
    built = SparseRows.from_cells(rows, columns, dense[rows, columns], height=60)
    sparse = SparseRows.from_bytes(built.to_bytes())
    np.testing.assert_allclose(sparse.times(factor), dense @ factor)
    np.testing.assert_allclose(sparse.row_sums(), dense.sum(axis=1))
    assert sum(slab.values.size for slab in sparse.slabs) < 1.25 * len(rows)


def test_rows_are_summed_by_group():
    summed = sum_rows_by_group(np.arange(8.0).reshape(4, 2), np.array([2, 0, 2, 2]))
    assert summed.tolist() == [[2, 3], [0, 0], [10, 13]]


def test_tasks_split_words_like_the_default_tokenizer():
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    texts = [*EDGE_CASE_TEXTS, "x".join(characters)]
    rows, words = arrays.split_words(pa.chunked_array([texts[:4], texts[4:]]))
    expected = [
        (row, word)
        for row, text in enumerate(texts)
        for word in brute_force.words(text)
    ]
    assert list(zip(rows, words.to_pylist())) == expected


def test_null_keys_form_groups_of_their_own():
    keys = pa.array([1, 1, None, 1, None]), pa.array(["a", None, "a", "a", "a"])
    numbers, examples = arrays.factorize_keys(*keys)
    assert numbers.tolist() == [0, 1, 2, 0, 2] and numbers[examples].tolist() == [
        0,
        1,
        2,
    ]


def test_runs_of_rows_survive_as_binary_values():
    matrix = np.arange(12.0).reshape(3, 4).T
    binaries = arrays.to_binaries(matrix, np.array([1, 3]))
    assert arrays.from_binaries(binaries[1:]).tolist() == matrix[1:].ravel().tolist()
