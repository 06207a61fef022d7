"""NumPy implementation of the price-change neural network, run locally within each Spark task.

Spark ML has no neural network regressor, so this module implements the forward pass,
backpropagation and the Adam update. All weights and biases are stored layer by layer in one flat
vector, so results from multiple tasks can be aggregated by vector addition.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np

# Sizes of the input layer, the two hidden layers and the output layer.
LAYER_SIZES = (8, 64, 32, 1)

# Number of weights, then biases, for each layer, in flat-vector order.
PARAMETER_SIZES = [
    size for n_in, n_out in pairwise(LAYER_SIZES) for size in (n_out * n_in, n_out)
]
N_PARAMETERS = sum(PARAMETER_SIZES)

NO_DROPOUT = (1.0, 1.0)

# Adam's moment decay rates (beta1, beta2), and the epsilon that prevents division by zero.
_DECAY, _SQUARE_DECAY, _EPSILON = 0.9, 0.999, 1e-8

# Rows per block: large enough to amortise call overhead, small enough to fit in CPU cache.
BLOCK_ROWS = 1024
_MASK_BATCHES = 8

Layers = list[tuple[np.ndarray, np.ndarray]]


def split_layers(flat_params: np.ndarray) -> Layers:
    """Split a flat vector, or a stack of them, into per-layer (weight matrix, bias row) views."""
    parts = np.split(flat_params, np.cumsum(PARAMETER_SIZES)[:-1], axis=-1)
    pairs = zip(parts[::2], parts[1::2], strict=True)
    return [
        (matrix.reshape(*biases.shape, -1), biases[..., None, :])
        for matrix, biases in pairs
    ]


def init_weights(seed: int) -> np.ndarray:
    """Initialise each layer's weights and biases uniformly within ``+/- 1 / sqrt(fan_in)``."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(N_PARAMETERS)
    for matrix, biases in split_layers(weights):
        bound = matrix.shape[1] ** -0.5
        matrix[:] = rng.uniform(-bound, bound, matrix.shape)
        biases[:] = rng.uniform(-bound, bound, biases.shape)
    return weights


def predict(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return the prediction for each row, without dropout.

    Inputs are padded to fixed-size blocks, so a prediction does not depend on how rows are batched.
    """
    *hidden_layers, (out_weights, out_bias) = split_layers(weights)
    padded = np.pad(inputs, ((0, -len(inputs) % BLOCK_ROWS), (0, 0)))
    outputs = np.empty(len(padded))
    for start in range(0, len(padded), BLOCK_ROWS):
        activations = padded[start : start + BLOCK_ROWS]
        for matrix, biases in hidden_layers:
            activations = activations @ matrix.T
            activations += biases
            np.maximum(activations, 0, out=activations)
        outputs[start : start + BLOCK_ROWS] = np.einsum(
            "ij,j->i", activations, out_weights[0]
        )
    return outputs[: len(inputs)] + out_bias[0]


def backpropagate(
    layers: Layers,
    inputs: np.ndarray,
    targets: np.ndarray,
    masks: Sequence[np.ndarray | float],
    gradients: Layers,
) -> float:
    """Write the MSE gradient into ``gradients`` and return the sum of squared errors.

    ``targets`` is a column vector, and ``masks`` holds the dropout masks of the two hidden layers.
    For stacked networks, every argument is stacked and each network gets its own gradient.
    """
    (w1, b1), (w2, b2), (w3, b3) = layers

    # Combine ReLU and dropout in one mask, which is 0 for negative or dropped units.
    hidden1 = inputs @ w1.mT + b1
    hidden1_mask = (hidden1 > 0) * masks[0]
    hidden1 *= hidden1_mask
    hidden2 = hidden1 @ w2.mT + b2
    hidden2_mask = (hidden2 > 0) * masks[1]
    hidden2 *= hidden2_mask
    errors = hidden2 @ w3.mT + b3 - targets

    n_rows = inputs.shape[-2]
    delta3 = errors * (2 / n_rows)
    delta2 = delta3 * w3 * hidden2_mask
    delta1 = delta2 @ w2 * hidden1_mask
    ones = np.ones((1, n_rows), inputs.dtype)
    by_layer = zip([delta1, delta2, delta3], [inputs, hidden1, hidden2], gradients)
    for delta, layer_inputs, (weight_grad, bias_grad) in by_layer:
        np.matmul(delta.mT, layer_inputs, out=weight_grad)
        np.matmul(ones, delta, out=bias_grad)
    return float(np.vdot(errors, errors))


def init_adam_state(weights: np.ndarray) -> np.ndarray:
    """Return the initial Adam state.

    Its rows are the weights and the exponentially decayed sums of gradients and squared gradients.
    """
    return np.vstack([weights, np.zeros((2, len(weights)))])


def adam_step(state: np.ndarray, gradient: np.ndarray, step: int, rate: float) -> None:
    """Apply one Adam update to ``state`` in place. ``step`` is 1-based."""
    weights = state[0]
    grad_sum = state[1]
    sq_grad_sum = state[2]
    grad_sum *= _DECAY
    grad_sum += gradient
    sq_grad_sum *= _SQUARE_DECAY
    sq_grad_sum += gradient * gradient
    # Dividing a decayed sum by the sum of its decay factors gives the bias-corrected moment.
    correction1 = (1 - _DECAY**step) / (1 - _DECAY)
    correction2_sqrt = ((1 - _SQUARE_DECAY**step) / (1 - _SQUARE_DECAY)) ** 0.5
    direction = grad_sum / (np.sqrt(sq_grad_sum) + _EPSILON * correction2_sqrt)
    weights -= rate * correction2_sqrt / correction1 * direction


def _dropout_masks(
    rngs: Sequence[np.random.Generator], dropout: float, batch_size: int
) -> Iterator[Sequence[np.ndarray]]:
    """Yield dropout masks for both hidden layers, one pair per batch, using one RNG per shard."""
    n_levels = 2**16
    shapes = [(_MASK_BATCHES, batch_size, n_units) for n_units in LAYER_SIZES[1:-1]]
    threshold = round(dropout * n_levels)
    scale = np.float32(1 / (1 - dropout))
    while True:
        draws = [
            np.stack(
                [rng.integers(n_levels, size=shape, dtype=np.uint16) for rng in rngs],
                axis=1,
            )
            for shape in shapes
        ]
        yield from zip(*((draw >= threshold) * scale for draw in draws), strict=True)


def run_epoch(
    state: np.ndarray,
    completed_steps: int,
    shards: Sequence[np.ndarray],
    rngs: Sequence[np.random.Generator],
    *,
    rate: float,
    dropout: float,
    batch_size: int,
) -> tuple[np.ndarray, float]:
    """Run one epoch of float32 mini-batch Adam on shuffled rows whose last column is the target.

    Each shard trains its own model replica. A single batch is too small to saturate a core, so
    updates are vectorised across replicas; this does not affect any replica's result.
    Return the replica states, stacked on axis 1, and the sum of squared errors over all rows.
    """
    shards = [
        rngs[i].permutation(rows.astype(np.float32)) for i, rows in enumerate(shards)
    ]
    n_stacked = min(map(len, shards)) // batch_size * batch_size
    stacked = np.stack([rows[:n_stacked] for rows in shards])
    states = state[:, None].astype(np.float32).repeat(len(shards), axis=1)
    gradients = np.empty_like(states[0])

    @cache
    def get_layer_views(first: int, end: int) -> tuple[Layers, Layers]:
        return split_layers(states[0, first:end]), split_layers(gradients[first:end])

    def train_step(
        batch: np.ndarray, first: int, masks: Sequence[np.ndarray], step: int
    ) -> float:
        end = first + len(batch)
        layers, layer_grads = get_layer_views(first, end)
        masks = [mask[first:end, : batch.shape[1]] for mask in masks]
        error = backpropagate(
            layers, batch[..., :-1], batch[..., -1:], masks, layer_grads
        )
        adam_step(states[:, first:end], gradients[first:end], step, rate)
        return error

    mask_iter = _dropout_masks(rngs, dropout, batch_size)
    squared_error = 0.0
    for step, start in enumerate(
        range(0, max(map(len, shards)), batch_size), completed_steps + 1
    ):
        idx, masks = slice(start, start + batch_size), next(mask_iter)
        batches = (
            [stacked[:, idx]]
            if start < n_stacked
            else [rows[None, idx] for rows in shards]
        )
        for first, batch in enumerate(batches):
            if batch.size:
                squared_error += train_step(batch, first, masks, step)
    return states, squared_error
