"""Tests that saved models round-trip exactly and transform rows the same way as the fitted models."""

from dataclasses import asdict

import numpy as np
import pytest

from tests.llm.corpus import table
from tickerloom.llm.crf import ChainModel
from tickerloom.llm.saved import load_model, save_model
from tickerloom.llm.whitening import Moments, Whitening, apply_whitening, whiten

MODELS = {
    "chain": ChainModel(np.array([1 / 3, -1e-300]), np.array([[0.1, 0.2], [0.3, 0.4]])),
    "exact sums": Whitening.of(
        Moments(10**9, np.array([2**60 + 1, -7]), np.diag([3.0, 0.7])), 1
    ),
    "no vectors": Whitening.of(Moments(0, np.zeros(0), np.zeros((0, 0))), 1),
}


@pytest.mark.parametrize("name", MODELS)
def test_round_trip_is_exact_and_rejects_overwrite_or_wrong_model_type(
    spark, tmp_path, name
):
    model = MODELS[name]
    path = str(tmp_path / "model.json")
    save_model(spark, model, path)
    np.testing.assert_equal(asdict(load_model(spark, type(model), path)), asdict(model))
    with pytest.raises(FileExistsError):
        save_model(spark, model, path)
    with pytest.raises(ValueError, match="holds no"):
        load_model(spark, Whitening if name == "chain" else ChainModel, path)


def test_loaded_whitening_reproduces_fitted_projection(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(9, 3)).tolist()
    path = str(tmp_path / "model.json")
    embeddings_df = table(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    ).coalesce(1)
    expected_df, whitening = whiten(embeddings_df, 2)
    save_model(spark, whitening, path)
    actual_df = apply_whitening(embeddings_df, load_model(spark, Whitening, path))
    np.testing.assert_allclose(
        *(
            [row.whitened for row in sorted(df.collect())]
            for df in (expected_df, actual_df)
        )
    )
