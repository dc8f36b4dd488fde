"""Whitening against a dense eigendecomposition, on made-up vectors."""

import numpy as np
import pytest

from valuecast.llm.whitening import whiten, whitened_embeddings


def _expected(vectors, components):
    x = np.floor(1024 * np.array(vectors, dtype=float)).astype(np.int64) + 100_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    apart = (len(x) * x - x.sum(0)).astype(object)
    return (apart**2).sum(1), centred @ axes / np.sqrt(values), values / np.square(centred).sum() * len(x)


@pytest.mark.parametrize("width, stretch", [(50, 30.0), (70, 1.0), (3, 1.0)])
def test_components_equal_a_dense_solution(spark, width, stretch):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(700, width)).astype(np.float32)
    vectors[:, 0] *= stretch
    vectors[300:400] = vectors[7]
    odd = [(1, None), (2, [1.0] * (width - 1) + [None]), (3, [float("nan")] * width), (4, [float("inf")] * width), (5, [])]
    rows = [(i if i else None, [float(x) for x in v]) for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], "vec_id long, embedding array<float>, component long")
    found = whiten(frame.repartition(6)).toPandas()
    deviation, white, explained = _expected(vectors, 8)
    assert len(found) == len(vectors) * min(8, width) and (found.n == len(vectors)).all()
    assert found.identity_error.max() < 1e-9
    found["vec_id"] = found.vec_id.fillna(0)
    for component, part in found.sort_values("vec_id").groupby("component"):
        assert (part.deviation.to_numpy() == deviation.astype(np.int64)).all()
        assert np.allclose(part.explained, explained[component - 1], rtol=1e-9)
        sign = np.sign(part.whitened.to_numpy() @ white[:, component - 1])
        assert np.abs(part.whitened.to_numpy() * sign - white[:, component - 1]).max() < 1e-7


def test_equal_variances(spark):
    rows = [(i, [float(i % 60 == k) for k in range(60)]) for i in range(600)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.count() == 4800 and found.first().identity_error < 1e-9


def test_tables_without_variance(spark, tmp_path):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    spark.createDataFrame([(1, [1.0, 2.0, 0.0]), (2, [1.0, 3.0, 0.0]), (3, [1.0, 3.0])], schema).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).collect()
    assert [(row.component, abs(round(row.whitened, 9)), row.deviation, round(row.explained, 9)) for row in found] == [(1, 1.0, 1024**2, 1.0)] * 2
