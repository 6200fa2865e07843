import numpy as np
import pytest

from cardsentry.llm.queries import whitened_embeddings
from cardsentry.llm.whitening import orthogonal_columns, pivoted_cholesky

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("size, rank", [(6, 6), (7, 4), (5, 0), (1, 1)])
def test_factor_gives_eigenvalues(size, rank):
    rng = np.random.default_rng(size)
    rows = rng.normal(size=(50, rank)) @ rng.normal(size=(rank, size))
    factor = pivoted_cholesky(rows.T @ rows)
    turned = orthogonal_columns(factor)
    assert factor.shape[1] == rank
    assert np.allclose(turned @ turned.T, rows.T @ rows)
    norms = np.sort((turned * turned).sum(0))[::-1]
    assert np.allclose(norms, np.linalg.eigvalsh(rows.T @ rows)[::-1][:rank])


def _write(spark, scratch, vectors):
    rows = [(i, v, 1, "x") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, place int, whitened string").repartition(3).write.parquet(
        f"{scratch}/embeddings.parquet")
    return whitened_embeddings(spark, scratch).toPandas()


def test_embeddings_against_a_plain_decomposition(spark, scratch):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(200, 10)) @ rng.normal(size=(10, 10)) + 5).astype(np.float32)
    good[7] = good[8]
    odd = [None, [None] * 10, [NAN] * 10, [INF] + [0.0] * 9, []]
    found = _write(spark, scratch, [*good.tolist(), *odd])
    x = np.floor(good.astype(float) * 1024).astype(int) + 100000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == n * 8 and set(found.n) == {n} and found.identity_error.max() < 1e-9
    deviations = ((n * x - sums) ** 2).sum(1)
    assert (found.deviation == deviations[found.vec_id]).all()
    for k in range(8):
        part = found[found.component == k + 1].sort_values("vec_id")
        want = centred @ vectors[:, k] / np.sqrt(values[k])
        assert min(np.abs(part.whitened - want).max(), np.abs(part.whitened + want).max()) < 1e-8
        assert np.allclose(part.explained, values[k] / values.sum())


def test_no_vectors_and_no_variance(spark, scratch):
    assert _write(spark, scratch + "/a", [None, []]).empty
    assert _write(spark, scratch + "/b", [[1.0, 2.0]] * 3).empty
