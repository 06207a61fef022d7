"""Test the neural network against reference implementations of backpropagation and Adam."""

import numpy as np
import pytest
from pyspark.sql import Row
from hearthcast.model import network
from hearthcast.model.checkpoints import Checkpoint, save_model
from hearthcast.sources.schemas import SchemaError
from tests.awkward import awkward_sources
from tests.builders import NAN


def unpack_weights(weights):
    w1, b1, w2, b2, w3, b3 = np.split(weights, np.cumsum([512, 64, 2048, 32, 32]))
    return w1.reshape(64, 8), b1, w2.reshape(32, 64), b2, w3, b3


def loss_and_gradient(weights, x, y):
    w1, b1, w2, b2, w3, b3 = unpack_weights(weights)
    h1 = np.maximum(x @ w1.T + b1, 0)
    h2 = np.maximum(h1 @ w2.T + b2, 0)
    errors = h2 @ w3 + b3 - y
    d_out = 2 * errors / len(y)
    d_h2 = np.outer(d_out, w3) * (h2 > 0)
    d_h1 = d_h2 @ w2 * (h1 > 0)
    gradients = (
        d_h1.T @ x,
        d_h1.sum(0),
        d_h2.T @ h1,
        d_h2.sum(0),
        d_out @ h2,
        d_out.sum(),
    )
    return np.mean(errors**2), np.concatenate(gradients, axis=None)


def reference_adam(weights, batches):
    """Run one Adam step per batch and return the final weights and the loss before each step."""
    m, v, losses = 0, 0, []
    for t, (x, y) in enumerate(batches, start=1):
        loss, gradient = loss_and_gradient(weights, x, y)
        losses.append(loss)
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        weights = weights - 0.001 * (m / (1 - 0.9**t)) / (
            np.sqrt(v / (1 - 0.999**t)) + 1e-8
        )
    return weights, losses


@pytest.fixture
def rows() -> np.ndarray:
    return np.random.default_rng(0).normal(size=(97, 9))


def run_epoch(weights, shards, seed, **hyperparams):
    """Return per-shard updated weights and the squared error. Shards use consecutive seeds."""
    rngs = [
        np.random.default_rng(seed + shard_index) for shard_index in range(len(shards))
    ]
    initial_state = network.init_adam_state(weights)
    states, squared_error = network.run_epoch(
        initial_state, 0, shards, rngs, batch_size=32, **hyperparams
    )
    return states[0], squared_error


def test_reference_gradient_matches_finite_differences(rows):
    weights = network.init_weights(1)
    x = rows[:, :8]
    y = rows[:, 8]
    assert len(weights) == 2689
    for delta in np.random.default_rng(2).normal(0, 1e-7, (5, len(weights))):
        loss_plus, loss_minus = (
            loss_and_gradient(weights + step, x, y)[0] for step in (delta, -delta)
        )
        gradient = loss_and_gradient(weights, x, y)[1]
        assert loss_plus - loss_minus == pytest.approx(2 * delta @ gradient, rel=1e-5)


def test_epoch_matches_reference_adam_including_partial_final_batch(rows):
    weights = network.init_weights(1)
    (trained_weights,), squared_error = run_epoch(
        weights, [rows], seed=5, rate=0.001, dropout=0
    )
    batches = np.split(np.random.default_rng(5).permutation(rows), [32, 64, 96])
    expected, losses = reference_adam(
        weights, [(batch[:, :8], batch[:, 8]) for batch in batches]
    )
    assert trained_weights == pytest.approx(expected, abs=1e-5)
    assert squared_error == pytest.approx(np.dot(losses, [32, 32, 32, 1]), rel=1e-5)


def test_stacked_training_matches_training_each_shard_separately(rows):
    weights = network.init_weights(1)
    shards = [rows[:70], rows[:33], rows]
    stacked_weights, _ = run_epoch(weights, shards, seed=5, rate=0.001, dropout=0.2)
    for shard_index, shard in enumerate(shards):
        (shard_weights,), _ = run_epoch(
            weights, [shard], seed=5 + shard_index, rate=0.001, dropout=0.2
        )
        assert stacked_weights[shard_index] == pytest.approx(shard_weights, abs=1e-6)


@pytest.mark.parametrize(("n_rows", "n_lanes"), [(0, 1), (1, 1), (97, 2), (97, 7)])
def test_epoch_processes_each_row_once(rows, n_rows, n_lanes):
    weights = network.init_weights(1)
    rows = rows[:n_rows]
    _, squared_error = run_epoch(
        weights, np.array_split(rows, n_lanes), seed=5, rate=0, dropout=0
    )
    residuals = network.predict(weights, rows[:, :8]) - rows[:, 8]
    assert squared_error == pytest.approx(residuals @ residuals, rel=1e-5)


def test_dropout_masks_and_rescales_each_hidden_layer():
    # A single active path propagates 1 to the output. It survives dropout with probability 0.8 * 0.8.
    weights = np.zeros(network.N_PARAMETERS)
    _, b1, w2, _, w3, _ = unpack_weights(weights)
    b1[0] = w2[0, 0] = w3[0] = 1
    rows = np.ones((20_000, 9))
    _, squared_error = run_epoch(weights, [rows], seed=1, rate=0, dropout=0.2)
    assert squared_error / len(rows) == pytest.approx(1 / 0.64 - 1, rel=0.02)


def test_prediction_is_independent_of_other_rows_in_batch(rows):
    weights = network.init_weights(1)
    inputs = np.tile(rows[:, :8], (30, 1))
    batch_predictions = network.predict(weights, inputs)
    assert (batch_predictions.reshape(30, -1) == batch_predictions[:97]).all()
    assert network.predict(weights, inputs[5:6]) == batch_predictions[5]


def test_checkpoint_round_trip(spark, out_dir):
    row = awkward_sources()["model_checkpoints"][0]
    save_model(spark, Checkpoint.from_row(Row(**row)), out_dir)
    assert spark.read.parquet(out_dir).head().asDict() == row


@pytest.mark.parametrize(
    "fault",
    [{"w1": [0.0] * 511}, {"b3": None}, {"b2": [NAN] * 32}, {"spreads": [0.0] * 8}],
)
def test_malformed_checkpoint_raises_schema_error(fault):
    with pytest.raises(SchemaError, match=next(iter(fault))):
        Checkpoint.from_row(Row(**awkward_sources()["model_checkpoints"][0] | fault))
