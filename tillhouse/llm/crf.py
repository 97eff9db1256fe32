"""A linear-chain conditional random field (CRF) with binary labels 0 and 1."""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.fitting import minimise


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    The emission score of label 1 is ``features @ weights``. The transition score from label ``a``
    to label ``b`` is ``transitions[a, b]``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Viterbi-decode concatenated sequences, each beginning where ``is_start`` is true.

        Ties resolve to label 1.
        """
        (t00, t01), (t10, t11) = self.transitions.tolist()
        # With two labels, only the margin of the best path to 1 over the best path to 0 matters.
        margins, margin = [], 0.0
        for score, is_first in zip(
            (features @ self.weights).tolist(), is_start.tolist()
        ):
            incoming = (
                0.0 if is_first else max(t01, margin + t11) - max(t00, margin + t10)
            )
            margin = score + incoming
            margins.append(margin)

        labels, outgoing = [], 0.0
        for margin, is_first in zip(reversed(margins), is_start[::-1].tolist()):
            labels.append(margin + outgoing >= 0)
            outgoing = 0.0 if is_first else t11 - t01 if labels[-1] else t10 - t00
        return np.array(labels[::-1], bool)

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        is_start: np.ndarray,
        sample_weight: np.ndarray,
        l2_penalty: float = 1.0,
    ) -> "ChainCrf":
        """Fit a model by maximum conditional likelihood, L2-regularized towards this model.

        ``sample_weight`` has one weight per position and must be constant within a sequence.
        """
        prior = np.concatenate([self.weights, self.transitions.ravel()])

        def build_model(params: np.ndarray) -> ChainCrf:
            return ChainCrf(params[:-4], params[-4:].reshape(2, 2))

        def regularized_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            nll, gradient = build_model(params).loss(
                features, labels, is_start, sample_weight
            )
            delta = params - prior
            return nll + l2_penalty * (delta @ delta) / 2, gradient + l2_penalty * delta

        return build_model(minimise(regularized_loss, prior)) if len(labels) else self

    def loss(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        is_start: np.ndarray,
        sample_weight: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (weights first, then transitions)."""
        scores = features @ self.weights
        shift = np.maximum(scores, 0)
        emissions = np.exp(np.column_stack([-shift, scores - shift]))
        exp_trans = np.exp(self.transitions)

        # Forward-backward algorithm, scaled at each position and vectorized across sequences.
        has_next = np.append(~is_start[1:], False)
        timesteps = [np.flatnonzero(is_start)]
        while (next_pos := timesteps[-1][has_next[timesteps[-1]]] + 1).size:
            timesteps.append(next_pos)
        alpha = emissions.copy()
        beta = np.ones_like(emissions)
        scale = np.ones(len(labels))
        for t, pos in enumerate(timesteps):
            unnormalized = emissions[pos] * (alpha[pos - 1] @ exp_trans if t else 1)
            scale[pos] = unnormalized.sum(axis=1)
            alpha[pos] = unnormalized / scale[pos, None]
        scaled = emissions / scale[:, None]
        for pos in reversed(timesteps[1:]):
            beta[pos - 1] = (scaled[pos] * beta[pos]) @ exp_trans.T

        dest = np.flatnonzero(~is_start)
        transition_ids = 2 * labels[dest - 1] + labels[dest]
        observed = np.bincount(
            transition_ids, sample_weight[dest], minlength=4
        ).reshape(2, 2)
        expected = exp_trans * (
            (alpha[dest - 1].T * sample_weight[dest]) @ (scaled * beta)[dest]
        )
        nll = sample_weight @ (np.log(scale) + shift - scores * labels)
        nll -= (observed * self.transitions).sum()
        residuals = sample_weight * (alpha[:, 1] * beta[:, 1] - labels)
        return nll, np.concatenate(
            [residuals @ features, (expected - observed).ravel()]
        )
