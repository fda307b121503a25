"""A small neural network that predicts a masked token from the context window around it.

Tokens are passed as vocabulary slot IDs (`cells`). The context embeddings feed one tanh layer, and a two-level
hierarchical softmax selects a group and then one of the first `N_SLOTS` slots. Any number of extra slots can follow.
They form binary trees rooted at the last `N_ROOTS` base slots, so the cost per token is logarithmic in their number.
"""

from math import prod
from typing import NamedTuple

import numpy as np

from panelhouse.llm.arrays import is_run_start

CONTEXT_RADIUS = 2
EMBEDDING_SIZE = 12
# The last hidden unit is fixed at 1, so its weights act as the output biases.
HIDDEN_SIZE = 32
N_GROUPS = 32
GROUP_SIZE = 32
N_SLOTS = N_GROUPS * GROUP_SIZE
N_ROOTS = N_SLOTS // 2
FIRST_ROOT = N_SLOTS - N_ROOTS
# Each extra slot adds an embedding and the weights of one internal tree node.
EXTRA_TOKEN_WEIGHTS = EMBEDDING_SIZE + HIDDEN_SIZE
# Pads both ends of a sequence. It uses row 0 of `embeddings`, so slot `i` uses row `i + 1`.
PADDING_TOKEN = -1

BATCH_SIZE = 2048
# Tokens of the same slot traverse the tree in bundles of this size, which reduces node reads and updates.
# Must be a power of two.
BUNDLE_SIZE = 4
_DENSE_SHAPES = (
    (HIDDEN_SIZE, EMBEDDING_SIZE * 2 * CONTEXT_RADIUS),
    (HIDDEN_SIZE, 1),
    (N_GROUPS, HIDDEN_SIZE),
    (N_GROUPS, GROUP_SIZE, HIDDEN_SIZE),
)
_N_DENSE = sum(map(prod, _DENSE_SHAPES))
# Parameter count of a network with no extra slots.
N_WEIGHTS = _N_DENSE + (N_SLOTS + 1) * EMBEDDING_SIZE
_CONTEXT_OFFSETS = [
    offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset
]
_GROUP_STARTS = np.arange(0, N_SLOTS + 1, GROUP_SIZE, dtype=np.int16)
_RMSPROP_DECAY = 0.99
# Approximate RMS of the per-example gradient for an embedding and for a tree node.
_EMBEDDING_SLOPE, _FORK_SLOPE = 0.05, 0.3


class Layers(NamedTuple):
    """Per-layer views into a flat weight or gradient vector.

    `groups` and `cells` are the two softmax levels, and `forks` holds the internal tree nodes.
    """

    hidden: np.ndarray
    hidden_bias: np.ndarray
    groups: np.ndarray
    cells: np.ndarray
    embeddings: np.ndarray
    forks: np.ndarray


def unpack_layers(weights: np.ndarray) -> Layers:
    """Split a flat vector into per-layer views."""
    n_extra_slots = (len(weights) - N_WEIGHTS) // EXTRA_TOKEN_WEIGHTS
    shapes = [
        *_DENSE_SHAPES,
        (N_SLOTS + 1 + n_extra_slots, EMBEDDING_SIZE),
        (n_extra_slots, HIDDEN_SIZE),
    ]
    parts = np.split(weights, np.cumsum([prod(shape) for shape in shapes]))
    return Layers(*(part.reshape(shape) for part, shape in zip(parts, shapes)))


def initialize_weights(slot_counts: np.ndarray, seed: int) -> np.ndarray:
    """Return initial weights that ignore the context and predict the unigram distribution."""
    slots, slot_counts, n_extra_slots = (
        np.arange(len(slot_counts)),
        slot_counts + 1e-9,
        len(slot_counts) - N_SLOTS,
    )
    rng = np.random.default_rng(seed)
    weights = np.zeros(N_WEIGHTS + n_extra_slots * EXTRA_TOKEN_WEIGHTS, np.float32)
    layers = unpack_layers(weights)
    counts = np.bincount(_root_slots(slots), slot_counts).reshape(N_GROUPS, GROUP_SIZE)
    layers.embeddings[:] = rng.normal(0, 0.5, layers.embeddings.shape)
    layers.hidden[:] = rng.normal(
        0, layers.hidden.shape[1] ** -0.5, layers.hidden.shape
    )
    layers.groups[:, -1] = np.log(counts.sum(axis=1) / counts.sum())
    layers.cells[:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
    node_ids, signs = _tree_paths(slots[FIRST_ROOT:], n_extra_slots)
    branch_counts = (
        slot_counts[FIRST_ROOT:, None] * (signs == sign) for sign in (1, -1)
    )
    n_positive, n_negative = (
        np.bincount(node_ids.ravel(), path_counts.ravel())
        for path_counts in branch_counts
    )
    layers.forks[:, -1] = np.log(n_positive / n_negative)
    return weights


def log_probabilities(
    weights: np.ndarray, cells: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each token's log-probability given its context, for the sequences delimited by `offsets`."""
    layers, (padded, positions) = unpack_layers(weights), _pad_sequences(cells, offsets)
    # Slots that share a root differ by multiples of `N_ROOTS`, so this sorts by root and then by slot.
    order = _sort_by_key(
        _root_slots(cells) * np.int32(2**31 // N_SLOTS) + cells // N_ROOTS,
        np.arange(len(cells)),
    )
    log_probs = np.empty(len(cells))
    positions = positions.take(order)
    for start in range(0, len(cells), BATCH_SIZE):
        batch = slice(start, start + BATCH_SIZE)
        log_probs[order[batch]] = _ForwardPass(
            layers, padded, positions[batch]
        ).log_probabilities()
    return log_probs


def compute_gradient(
    weights: np.ndarray, cells: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the gradient of the mean negative log-likelihood of the sequences delimited by `offsets`."""
    grad_sum, (padded, positions) = np.zeros_like(weights), _pad_sequences(
        cells, offsets
    )
    grads = unpack_layers(grad_sum)
    forward = _ForwardPass(
        unpack_layers(weights), padded, positions[_argsort_by_root(cells)]
    )
    grad_sum[:_N_DENSE] = forward.backpropagate(
        grads, np.ones(len(grads.embeddings)), np.ones(len(grads.forks))
    )
    return grad_sum / len(cells)


def train(
    weights: np.ndarray,
    cells: np.ndarray,
    offsets: np.ndarray,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Train for one epoch over the shuffled tokens and return the updated weights.

    The dense layers use RMSProp. Embeddings and tree nodes get sparse updates, too infrequent to estimate their own
    mean squared gradient, so their step sizes are precomputed from the expected number of uses per batch.
    """
    weights, mean_sq_grad = weights.copy(), np.zeros(_N_DENSE, weights.dtype)
    layers, (padded, positions) = unpack_layers(weights), _pad_sequences(cells, offsets)
    token_freqs = np.bincount(
        padded - PADDING_TOKEN, minlength=len(layers.embeddings)
    ) * min(BATCH_SIZE / len(padded), 1)
    node_ids, signs = _tree_paths(
        np.arange(FIRST_ROOT, len(token_freqs) + PADDING_TOKEN), len(layers.forks)
    )
    node_freqs = np.bincount(
        node_ids.ravel(),
        (token_freqs[FIRST_ROOT - PADDING_TOKEN :, None] * (signs != 0)).ravel(),
    )
    step_sizes = [
        (-learning_rate / grad_rms / np.sqrt(np.maximum(freqs, 1))).astype(
            weights.dtype
        )
        for grad_rms, freqs in [
            (_EMBEDDING_SLOPE, token_freqs * len(_CONTEXT_OFFSETS)),
            (_FORK_SLOPE, node_freqs),
        ]
    ]
    positions = positions.take(_shuffle_in_bundles(cells, np.random.default_rng(seed)))
    for step, start in enumerate(range(0, len(cells), BATCH_SIZE), 1):
        batch = positions[start : start + BATCH_SIZE]
        grad = _ForwardPass(
            layers, padded, batch.take(_argsort_by_root(padded.take(batch)))
        ).backpropagate(layers, *step_sizes)
        grad /= len(batch)
        _rmsprop_step(
            weights[:_N_DENSE],
            mean_sq_grad,
            grad,
            learning_rate,
            max(1 - _RMSPROP_DECAY, 1 / step),
        )
    return weights


class _ForwardPass:
    """A forward pass over the tokens at `positions`, which must be sorted by root slot.

    Activations have one column per token. Embeddings and tree nodes are gathered as rows, for all levels at once.
    An instance supports only one method call, because the methods overwrite its buffers to stay in the CPU cache.
    """

    def __init__(
        self, layers: Layers, padded: np.ndarray, positions: np.ndarray
    ) -> None:
        self.layers = layers
        self.neighbours = _context_indices(padded, positions)
        self.inputs = layers.embeddings.take(self.neighbours, axis=0).reshape(
            len(positions), -1
        )
        self.hidden = layers.hidden @ self.inputs.T
        self.hidden += layers.hidden_bias
        np.tanh(self.hidden, out=self.hidden)[-1] = 1

        targets = padded.take(positions)
        self.roots = _root_slots(targets)
        bounds = self.roots.searchsorted(_GROUP_STARTS).tolist()
        self.runs = [
            (group, run)
            for group, run in enumerate(map(slice, bounds, bounds[1:]))
            if run.start < run.stop
        ]

        self.in_trees = slice(bounds[FIRST_ROOT // GROUP_SIZE], None)
        bundle_starts, self.slots = _split_into_bundles(targets[self.in_trees])
        self.forks, signs = _tree_paths(
            targets[self.in_trees][bundle_starts], len(layers.forks)
        )
        self.fork_weights = layers.forks.take(self.forks, axis=0)
        self.turns = signs[:, None].repeat(BUNDLE_SIZE, 1)
        # Partial bundles are zero-padded; the padding does not affect any weight.
        self.bundles = np.zeros(
            (len(self.forks), BUNDLE_SIZE, HIDDEN_SIZE), self.hidden.dtype
        )
        _view_rows_as_items(self.bundles).put(
            self.slots, _view_rows_as_items(self.hidden.T[self.in_trees].copy())
        )
        self.odds = self.bundles @ self.fork_weights.mT * self.turns

    def log_probabilities(self) -> np.ndarray:
        """Return each token's log-probability, summed over its root slot and the branches on its tree path."""
        branch_log_probs = np.minimum(self.odds, 0) - np.log(
            1 + np.exp(-np.abs(self.odds))
        )
        logits = self.layers.groups @ self.hidden
        log_probs = _log_softmax_at(logits, self.roots // GROUP_SIZE)
        log_probs += _log_softmax_at(
            self._cell_scores(out=logits), self.roots % GROUP_SIZE
        )
        log_probs[self.in_trees] += np.einsum(
            "ijk,ijk->ij", branch_log_probs, self.turns * self.turns
        ).take(self.slots)
        return log_probs

    def backpropagate(
        self, dest: Layers, embedding_scales: np.ndarray, node_scales: np.ndarray
    ) -> np.ndarray:
        """Add the sparse embedding and tree node gradients to `dest`, scaled per row, and return the dense gradient."""
        node_deltas = (np.tanh(self.odds / 2) - 1) / 2 * self.turns
        tree_deltas = (
            (node_deltas @ self.fork_weights)
            .reshape(-1, HIDDEN_SIZE)
            .take(self.slots, axis=0)
        )
        node_deltas *= node_scales.take(self.forks)[:, None].repeat(BUNDLE_SIZE, 1)
        _scatter_add_rows(
            dest.forks,
            self.forks.ravel(),
            np.matmul(node_deltas.mT, self.bundles, out=self.fork_weights),
        )

        layers = self.layers
        hidden = self.hidden
        slot_grads = np.zeros_like(self.layers.cells)
        hidden_deltas = np.empty_like(hidden)
        slot_deltas = _softmax_gradient_in_place(
            self._cell_scores(out=np.empty_like(hidden)), self.roots % GROUP_SIZE
        )
        for group, run in self.runs:
            run_deltas = slot_deltas[:, run]
            np.matmul(run_deltas, hidden[:, run].T, out=slot_grads[group])
            np.matmul(layers.cells[group].T, run_deltas, out=hidden_deltas[:, run])
        group_deltas = _softmax_gradient_in_place(
            np.matmul(layers.groups, hidden, out=slot_deltas), self.roots // GROUP_SIZE
        )
        group_grads = group_deltas @ hidden.T
        hidden_deltas += layers.groups.T @ group_deltas
        hidden_deltas[:, self.in_trees] += tree_deltas.T
        hidden_deltas *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)

        dense_grads = (
            hidden_deltas @ self.inputs,
            hidden_deltas.sum(axis=1),
            group_grads,
            slot_grads,
        )
        input_grads = np.matmul(hidden_deltas.T, layers.hidden, out=self.inputs).ravel()
        input_grads *= embedding_scales.take(self.neighbours).repeat(EMBEDDING_SIZE)
        _scatter_add_rows(dest.embeddings, self.neighbours, input_grads)
        return np.concatenate(dense_grads, axis=None)

    def _cell_scores(self, out: np.ndarray) -> np.ndarray:
        """Compute each token's logits over the slots in its own group."""
        for group, run in self.runs:
            np.matmul(self.layers.cells[group], self.hidden[:, run], out=out[:, run])
        return out


def _rmsprop_step(
    weights: np.ndarray,
    mean_sq_grad: np.ndarray,
    grad: np.ndarray,
    learning_rate: float,
    ema_weight: float,
) -> None:
    """Apply one RMSProp step, giving `grad` a weight of `ema_weight` in the moving average. Overwrites all three arrays."""
    delta = grad * grad
    delta += 1e-10
    delta -= mean_sq_grad
    delta *= ema_weight
    mean_sq_grad += delta
    grad *= learning_rate
    grad /= np.sqrt(mean_sq_grad, out=delta)
    weights -= grad


def _context_indices(padded: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the flattened embedding row indices of each position's context window."""
    indices = np.empty((len(positions), len(_CONTEXT_OFFSETS)), np.intp)
    for column, offset in zip(indices.T, _CONTEXT_OFFSETS):
        column[:] = padded.take(positions + offset) - PADDING_TOKEN
    return indices.ravel()


def _shuffle_in_bundles(cells: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a random permutation that keeps the tokens of each tree slot together in bundles."""
    slot_order = _sort_by_key(cells, np.arange(len(cells)))
    tree_tokens = np.sort(cells.compress(cells >= FIRST_ROOT))
    sort_keys = rng.integers(2**31, size=len(cells), dtype=np.int32)
    tree_keys = sort_keys[len(cells) - len(tree_tokens) :]
    tree_keys[:] = tree_keys.take(_split_into_bundles(tree_tokens)[1] // BUNDLE_SIZE)
    return _sort_by_key(sort_keys, slot_order)


def _sort_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sort 32-bit values by key. Packing each pair into an int64 is much faster than using `argsort`."""
    packed = keys.astype(np.int64)
    packed <<= 32
    packed |= values
    packed.sort()
    packed &= 2**32 - 1
    return packed


def _split_into_bundles(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split runs of equal slot IDs into bundles.

    Returns the start of each bundle, and each token's index after padding all bundles to `BUNDLE_SIZE`.
    """
    indices = np.arange(len(cells))
    index_in_bundle = (
        indices - np.maximum.accumulate(indices * is_run_start(cells))
    ) & BUNDLE_SIZE - 1
    is_first = index_in_bundle == 0
    return (
        is_first.nonzero()[0],
        (is_first.cumsum() - 1) * BUNDLE_SIZE + index_in_bundle,
    )


def _root_slots(cells: np.ndarray) -> np.ndarray:
    """Map each slot to its softmax target: itself for a base slot, or its tree's root for an extra slot."""
    return np.minimum(cells, FIRST_ROOT + (cells & N_ROOTS - 1)).astype(np.int16)


def _argsort_by_root(cells: np.ndarray) -> np.ndarray:
    return np.argsort(_root_slots(cells), kind="stable")


def _tree_paths(cells: np.ndarray, n_extra_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the internal node ID and branch sign for each tree slot at each level.

    The sign is 1 if the path branches off, -1 if it does not, and 0 if there is no node at that level.
    Counting from the first root, leaf `n + width` branches off leaf `n`, and the width doubles with each level.
    """
    widths = (
        N_ROOTS
        << np.arange(((n_extra_slots + N_ROOTS - 1) // N_ROOTS).bit_length())[:, None]
    )
    leaf_ids = cells - FIRST_ROOT
    node_ids = (leaf_ids & widths - 1) + (widths - N_ROOTS)
    exists = node_ids < n_extra_slots
    signs = ((leaf_ids & widths > 0) * np.float32(2) - 1) * exists
    return (node_ids * exists).T.copy(), signs.T.copy()


def _view_rows_as_items(array: np.ndarray) -> np.ndarray:
    """View each row as a single void item, so NumPy copies it in one operation."""
    return array.view(f"V{array.shape[-1] * array.itemsize}")


def _scatter_add_rows(
    dest: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add `values` to the given rows of `dest`, accumulating over duplicate indices.

    `np.add.at` is fastest on single columns, so columns are processed in pairs, each viewed as one complex column.
    """
    complex_dtype = np.result_type(dest, 1j)
    values = values.astype(dest.dtype, copy=False).reshape(-1, dest.shape[1])
    for column, updates in zip(
        dest.view(complex_dtype).T, values.view(complex_dtype).T
    ):
        np.add.at(column, row_indices, updates)


def _log_softmax_at(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-softmax of each column at its target index. Overwrites `logits`."""
    logits -= logits.max(axis=0)
    target_logits = logits.take(_flat_target_indices(targets))
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _softmax_gradient_in_place(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Overwrite `logits` with the cross-entropy gradient: their softmax minus the one-hot targets."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    np.subtract.at(logits.ravel(), _flat_target_indices(targets), logits.dtype.type(1))
    return logits


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    return targets.astype(np.intp) * len(targets) + np.arange(len(targets))


def _pad_sequences(
    cells: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Surround each sequence with `PADDING_TOKEN`; return the padded array and the original tokens' positions in it."""
    positions = np.arange(len(cells)) + np.repeat(
        np.arange(1, len(offsets)) * CONTEXT_RADIUS, np.diff(offsets)
    )
    padded = np.full(
        len(cells) + len(offsets) * CONTEXT_RADIUS, PADDING_TOKEN, np.int32
    )
    padded[positions] = cells
    return padded, positions
