"""A character-level BiLSTM-CRF tagger implemented in NumPy.

See Lample et al., "Neural Architectures for Named Entity Recognition" (2016). The network is small
and uses piecewise linear activations, so it is cheap enough to run on every character of a corpus.
Arrays have shape (step, ..., window), and both directions are computed in the same loop. Tag 0 is
the outside tag, for characters that belong to no span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# ASCII vocabulary plus one out-of-vocabulary symbol. All digits are normalised to "0".
SYMBOL_LOOKUP = np.array(
    [ord("0") if chr(c).isdigit() else c for c in range(129)], np.uint8
)
# Cap gates below 1 so the cell state decays and behaves on long windows as it did in training.
MAX_GATE_ACTIVATION = 15 / 16


def encode_symbols(code_points: np.ndarray) -> np.ndarray:
    return SYMBOL_LOOKUP.take(code_points, mode="clip")


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF model weights. The first axis of ``gates`` and ``readout`` is the direction.

    Attributes:
        embedding: Embedding matrix with one row per symbol.
        gates: Projection from the hidden state, embedding and bias term to the input, forget and
            output gates and the candidate cell state.
        readout: Projection from the hidden state to emission scores.
        transitions: Transition scores from the previous tag (row) to the next tag (column).
    """

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, tags: int, hidden_dim: int, embedding_dim: int, rng: np.random.Generator
    ) -> Tagger:
        def random_normal(scale: float, *shape: int) -> np.ndarray:
            return scale * rng.standard_normal(shape, np.float32)

        gates = random_normal(0.08, 2, 4, hidden_dim, hidden_dim + embedding_dim + 1)
        gates[:, 3] *= 3
        gates[..., -1] = np.array([0.5, 0.7, 0.6, 0.0])[:, None]
        return cls(
            random_normal(0.4, len(SYMBOL_LOOKUP), embedding_dim),
            gates.reshape(2, 4 * hidden_dim, -1),
            random_normal(0.3, 2, tags, hidden_dim),
            random_normal(0.0, tags, tags),
        )

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return (step, tag, window) scores, saving activations in ``cache`` for backprop."""
        (num_steps, num_windows), (_, num_tags, hidden_dim) = (
            symbols.shape,
            self.readout.shape,
        )
        scores = np.zeros((num_steps, num_tags, num_windows), self.gates.dtype)
        inputs = np.ones((2, self.gates.shape[2], num_windows), self.gates.dtype)
        hidden = inputs[:, :hidden_dim]
        cell = np.zeros_like(inputs[:, :hidden_dim])
        hidden[:] = 0
        for step, step_symbols in enumerate(np.stack([symbols, symbols[::-1]], axis=1)):
            inputs[:, hidden_dim:-1] = self.embedding.take(step_symbols, axis=0).mT
            gates = (self.gates @ inputs).reshape(2, 4, hidden_dim, num_windows)
            gates[:, :3].clip(0, MAX_GATE_ACTIVATION, out=gates[:, :3])
            gates[:, 3].clip(-1, MAX_GATE_ACTIVATION, out=gates[:, 3])
            prev_cell = cell
            cell = gates[:, 1] * cell + gates[:, 0] * gates[:, 3]
            clipped_cell = cell.clip(-1, 1)
            if cache is not None:
                cache.append((inputs.copy(), gates, prev_cell, clipped_cell))
            np.multiply(gates[:, 2], clipped_cell, out=hidden)
            forward_scores, backward_scores = self.readout @ hidden
            scores[step] += forward_scores
            scores[-1 - step] += backward_scores
        return scores

    def decode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run Viterbi decoding on every window, starting from the outside tag.

        Returns the indices of windows whose best path contains a span, and two (window, step)
        arrays: that path's tags and its per-step score gain over the all-outside path.
        """
        emissions = self.emissions(symbols)
        emissions -= emissions[:, :1]
        transitions = self.transitions - self.transitions[0, 0]
        trellis = emissions.copy()
        trellis[0] += transitions[0][:, None]
        for step in range(1, len(trellis)):
            trellis[step] += (trellis[step - 1][:, None] + transitions[:, :, None]).max(
                axis=0
            )

        span_windows = np.flatnonzero(trellis[-1].max(axis=0) > 0)
        trellis = trellis[:, :, span_windows]
        tags = np.zeros((len(trellis) + 1, len(span_windows)), np.int64)
        tags[-1] = trellis[-1].argmax(axis=0)
        for step in range(len(trellis) - 1, 0, -1):
            tags[step] = (trellis[step - 1] + transitions[:, tags[step + 1]]).argmax(
                axis=0
            )
        gains = emissions[np.arange(len(trellis))[:, None], tags[1:], span_windows]
        return span_windows, tags[1:].T, (gains + transitions[tags[:-1], tags[1:]]).T

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> Tagger:
        """Return the gradient of the true tags' negative log-likelihood, summed over windows."""
        cache, hidden_dim = [], self.readout.shape[2]
        d_scores, d_transitions = self._crf_gradients(
            self.emissions(symbols, cache), tags
        )
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(self.gates.dtype)
        inputs, gates, prev_cell, clipped_cell = map(np.stack, zip(*cache))
        input_gate, forget_gate, output_gate, candidate_cell = np.moveaxis(gates, 2, 0)

        # Each gate's local derivative is the value it multiplies, or zero where it is clipped.
        d_preacts = np.stack(
            [candidate_cell, prev_cell, clipped_cell, input_gate], axis=2
        )
        lower_bounds = np.array([0, 0, 0, -1], gates.dtype)[:, None, None]
        d_preacts *= (gates < MAX_GATE_ACTIVATION) & (gates > lower_bounds)
        d_hidden_d_cell = output_gate * (np.abs(clipped_cell) < 1)
        d_hidden_from_scores = self.readout.mT @ d_scores
        d_inputs = np.empty_like(inputs)
        d_hidden = 0
        d_cell = 0
        for step in reversed(range(len(cache))):
            d_hidden = d_hidden + d_hidden_from_scores[step]
            d_cell = d_cell + d_hidden * d_hidden_d_cell[step]
            d_preacts[step] *= np.stack([d_cell, d_cell, d_hidden, d_cell], axis=1)
            d_inputs[step] = self.gates.mT @ d_preacts[step].reshape(
                2, 4 * hidden_dim, -1
            )
            d_hidden = d_inputs[step, :, :hidden_dim]
            d_cell = d_cell * forget_gate[step]

        d_embedded = d_inputs[:, 0, hidden_dim:-1] + d_inputs[::-1, 1, hidden_dim:-1]
        d_embedding_columns = [
            np.bincount(symbols.ravel(), d_column.ravel(), len(SYMBOL_LOOKUP))
            for d_column in d_embedded.swapaxes(0, 1)
        ]
        d_gates = (
            d_preacts.reshape(len(cache), 2, 4 * hidden_dim, -1) @ inputs.mT
        ).sum(axis=0)
        d_readout = (d_scores @ (output_gate * clipped_cell).mT).sum(axis=0)
        return Tagger(
            np.transpose(d_embedding_columns), d_gates, d_readout, d_transitions
        )

    def _crf_gradients(
        self, scores: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return expected minus observed tag and transition counts via scaled forward-backward."""
        exp_scores = np.exp(
            scores - scores.max(axis=1, keepdims=True), dtype=np.float64
        )
        exp_trans = np.exp(self.transitions, dtype=np.float64)
        alpha = np.zeros((len(exp_scores) + 1, *exp_scores.shape[1:]))
        beta = np.ones_like(exp_scores)
        alpha[0, 0] = 1
        for step, emission in enumerate(exp_scores):
            incoming = exp_trans.T @ alpha[step]
            emission /= (incoming * emission).sum(axis=0)
            alpha[step + 1] = incoming * emission
        for step in range(len(exp_scores) - 1, 0, -1):
            beta[step - 1] = exp_trans @ (exp_scores[step] * beta[step])

        observed = np.eye(len(exp_trans))[np.vstack([np.zeros_like(tags[:1]), tags])].mT
        d_trans = (
            exp_trans * (alpha[:-1] @ (exp_scores * beta).mT)
            - observed[:-1] @ observed[1:].mT
        )
        return alpha[1:] * beta - observed[1:], d_trans.sum(axis=0)


def fit_tagger(
    symbols: np.ndarray,
    tags: np.ndarray,
    num_tags: int,
    hidden_dim: int = 10,
    embedding_dim: int = 7,
    num_updates: int = 1200,
    batch: int = 96,
    rate: float = 0.015,
    seed: int = 0,
) -> Tagger:
    """Train with Adam on (step, window) arrays. If there are no spans, the model tags nothing."""
    rng = np.random.default_rng(seed)
    tagger = Tagger.untrained(num_tags, hidden_dim, embedding_dim, rng)
    params = list(vars(tagger).values())
    if not tags.any():
        return Tagger(*map(np.zeros_like, params))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for update in range(1, num_updates + 1):
        indices = rng.integers(symbols.shape[1], size=batch)
        gradients = list(
            vars(tagger.gradients(symbols[:, indices], tags[:, indices])).values()
        )
        gradient_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
        step_size = (
            rate * min(1, 2.05 - 2 * update / num_updates) * np.sqrt(1 - 0.99**update)
        )
        for param, gradient, m, v in zip(
            params, gradients, first_moments, second_moments
        ):
            gradient = gradient / max(gradient_norm, batch)
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return tagger
