"""A skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation.

Chain edges share one table of potentials and skip edges share another, so a mention with an
informative context propagates its label to the same name elsewhere in the text. That mention is
the *hub* of its entity's skip edges, so every other mention is one edge away. Messages back to the
hub are averaged because repeated mentions are not independent evidence: hundreds of weak signals
would otherwise outweigh a single strong one.
"""

from dataclasses import dataclass, replace

import numpy as np

from chainsift.llm.mentions import KIND_AXES, OFFSETS, MentionGraph

LABELS = ("other", "name", "number", "secret", "mailbox")

# One-hot encoding of the shape, cue and ending of each word kind.
_FEATURE_MATRIX = np.hstack(
    [np.eye(axis.max() + 1)[axis.ravel()] for axis in np.indices(KIND_AXES)]
)
_STEPS, _SWEEPS_PER_STEP = 150, 3
# Learning rates and L2 penalties for (node, edge) weights. Edge weights must change slowly so that
# the messages can track them.
_RATES, _PENALTIES = (0.25, 0.1), (0.1, 1.0)
# Messages have converged once an iteration changes every log message by less than this.
_TOLERANCE = 1e-4
# Damping starts after this many iterations so that oscillating messages also converge.
_UNDAMPED_ITERATIONS = 20


@dataclass(frozen=True)
class Tagger:
    """Log potentials: ``nodes`` by offset, label and feature; ``edges`` for chain and skip edges."""

    nodes: np.ndarray
    edges: np.ndarray


class Messages:
    """Sum-product messages in both directions along the chain and skip edges."""

    def __init__(
        self, graph: MentionGraph, tagger: Tagger, doubts: np.ndarray | None = None
    ) -> None:
        self._graph = graph
        self._doubts = np.zeros(len(graph.fixed)) if doubts is None else doubts
        hubs, spokes = graph.skip_edges(self._doubts)
        self._ends = [(slice(None, -1), slice(1, None)), (hubs, spokes)]
        self._shares = [1, 1 / np.bincount(hubs)[hubs].astype(np.float32)]
        # Log messages by edge type and direction, stored at each edge's target node.
        self._sent = np.zeros((2, 2, len(LABELS), len(graph.fixed)), np.float32)
        self.adopt(tagger)

    def adopt(self, tagger: Tagger) -> None:
        """Load the potentials from ``tagger``, keeping the current messages as a warm start."""
        tables = (tagger.nodes @ _FEATURE_MATRIX.T).astype(np.float32)
        scores = sum(
            map(lambda table, kinds: table.take(kinds, 1), tables, self._graph.context)
        )
        scores[1:, self._graph.fixed] = -np.inf
        self._tagger, self._evidence = tagger, scores
        self._potentials = np.exp(tagger.edges).astype(np.float32)

    def beliefs(self) -> np.ndarray:
        """Return the estimated marginal probability of each label at each node."""
        ((forward, backward), (from_hub, to_hub)), (hubs, spokes) = (
            self._sent,
            self._ends[1],
        )
        scores = self._evidence + forward + from_hub
        scores[:, :-1] += backward[:, 1:]
        for label_scores, incoming in zip(
            scores, to_hub[:, spokes] * self._shares[1], strict=True
        ):
            label_scores += np.bincount(hubs, incoming, len(label_scores))
        exp_scores = np.exp(scores - scores.max(axis=0))
        return exp_scores / exp_scores.sum(axis=0)

    def _cavities(
        self, beliefs: np.ndarray, edge_type: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cavity beliefs at both endpoints, each excluding the other's message."""
        sources, targets = self._ends[edge_type]
        forward, backward = self._sent[edge_type][..., targets]
        source_cavity = beliefs[:, sources] * np.exp(
            -backward * self._shares[edge_type]
        )
        return source_cavity, beliefs[:, targets] * np.exp(-forward)

    def sweep(self, num_iterations: int, step_size: float = 1.0) -> np.ndarray:
        """Run message passing and return the beliefs. A ``step_size`` below 1 damps the updates."""
        for _ in range(num_iterations):
            beliefs = self.beliefs()
            for edge_type, (_, targets) in enumerate(self._ends):
                source_cavity, target_cavity = self._cavities(beliefs, edge_type)
                potentials = self._potentials[edge_type]
                log_messages = self._sent[edge_type]
                new_messages = np.array(
                    [potentials.T @ source_cavity, potentials @ target_cavity]
                )
                new_messages = np.log(
                    new_messages / new_messages.sum(axis=1, keepdims=True)
                )
                log_messages[..., targets] += step_size * (
                    new_messages - log_messages[..., targets]
                )
        return self.beliefs()

    def settle(self) -> np.ndarray:
        """Run message passing on each text until it converges, and return the beliefs."""
        beliefs = self.beliefs()
        active_messages = self
        active_nodes = np.arange(len(self._doubts))
        iteration = 0
        while len(active_nodes) > 1:
            graph = active_messages._graph
            previous = active_messages._sent.copy()
            iteration = iteration + 1
            beliefs[:, active_nodes] = active_messages.sweep(
                1, min(1.0, _UNDAMPED_ITERATIONS / iteration)
            )
            has_changed = (
                np.abs(active_messages._sent - previous).max(axis=(0, 1, 2))
                >= _TOLERANCE
            )
            is_active = np.isin(graph.owners, np.append(-1, graph.owners[has_changed]))
            if not is_active.all():
                log_messages = active_messages._sent[..., is_active]
                active_nodes = active_nodes[is_active]
                active_messages = Messages(
                    graph.part(is_active), self._tagger, self._doubts[active_nodes]
                )
                active_messages._sent[:] = log_messages
        return beliefs

    def edge_gradient(self, one_hot_labels: np.ndarray) -> np.ndarray:
        """Return observed minus expected counts for each edge type and label pair."""
        beliefs, gradients = self.beliefs(), []
        for edge_type, (sources, targets) in enumerate(self._ends):
            (source_cavity, target_cavity), potentials = (
                self._cavities(beliefs, edge_type),
                self._potentials[edge_type],
            )
            normalisers = (source_cavity * (potentials @ target_cavity)).sum(axis=0)
            expected_counts = potentials * (
                source_cavity / normalisers @ target_cavity.T
            )
            gradients.append(
                one_hot_labels[:, sources] @ one_hot_labels[:, targets].T
                - expected_counts
            )
        return np.array(gradients)


def infer(graph: MentionGraph, tagger: Tagger) -> np.ndarray:
    """Return the converged beliefs.

    An initial chain-only pass selects each entity's hub: the mention least likely to be ``other``.
    """
    chain = replace(graph, earlier=graph.earlier[:0], later=graph.later[:0])
    return Messages(graph, tagger, doubts=Messages(chain, tagger).settle()[0]).settle()


def fit(graph: MentionGraph, labels: np.ndarray) -> Tagger:
    """Maximise the likelihood of the word ``labels`` with Adam, using beliefs as marginals."""
    num_labels = len(LABELS)
    tagger = Tagger(
        np.zeros((len(OFFSETS), num_labels, _FEATURE_MATRIX.shape[1])),
        np.zeros((2, num_labels, num_labels)),
    )
    one_hot_labels = np.eye(num_labels, dtype=np.float32)[
        :, np.append(labels, 0)[graph.words] * ~graph.fixed
    ]
    features = _FEATURE_MATRIX.astype(np.float32)[graph.context]
    messages = Messages(graph, tagger)
    first_moments = [0.0, 0.0]
    second_moments = [1.0, 1.0]
    for step in range(_STEPS):
        residuals = one_hot_labels - messages.sweep(_SWEEPS_PER_STEP)
        gradients = residuals @ features, messages.edge_gradient(one_hot_labels)
        for i, weights in enumerate((tagger.nodes, tagger.edges)):
            gradient = gradients[i] - _PENALTIES[i] * weights
            first_moments[i] = 0.8 * first_moments[i] + 0.2 * gradient
            second_moments[i] = 0.9 * second_moments[i] + 0.1 * gradient**2
            weights += (
                _RATES[i]
                * (1 - step / _STEPS)
                * first_moments[i]
                / np.sqrt(second_moments[i])
            )
        messages.adopt(tagger)
    return tagger
