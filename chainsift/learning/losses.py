"""Per-block reconstruction and link prediction losses, with their gradients."""

import numpy as np

from chainsift.graph.blocks import Block, Groups, paired_dots
from chainsift.learning.networks import Network


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def sample_negative_edges(
    block: Block, node_indices: np.ndarray, count: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Uniformly sample up to ``count`` distinct pairs of ``node_indices`` that have no edge.

    The block must contain every edge between those nodes, and a self-loop for each of them.
    """
    num_nodes = len(node_indices)
    local_index = np.full(len(block.nodes), -1)
    local_index[node_indices] = np.arange(num_nodes)
    src = local_index[block.src]
    dst = local_index[block.dst]
    edge_ids = np.sort((src * num_nodes + dst)[(src >= 0) & (dst >= 0)])
    num_non_edges = num_nodes * num_nodes - len(edge_ids)
    samples = rng.choice(num_non_edges, min(count, num_non_edges), replace=False)
    pair_ids = samples + np.searchsorted(
        edge_ids - np.arange(len(edge_ids)), samples, side="right"
    )
    return (
        node_indices[pair_ids // max(num_nodes, 1)],
        node_indices[pair_ids % max(num_nodes, 1)],
    )


class GradientAccumulator:
    """Accumulates the weight gradients, followed by the two loss terms, in one flat array."""

    def __init__(self, network: Network) -> None:
        self.flat = np.zeros(network.size + 2)
        self.gradients = network.unpack(self.flat)

    def reconstruction(self, residuals: np.ndarray, num_wallets: int) -> np.ndarray:
        """Accumulate residuals into the MSE over ``num_wallets`` rows and return the gradient."""
        scale = 1 / (num_wallets * residuals.shape[1])
        self.flat[-2] += np.square(residuals).sum(dtype=np.float64) * scale
        return residuals * (2 * scale)

    def links(
        self,
        vectors: np.ndarray,
        pairs: tuple[np.ndarray, np.ndarray],
        weight: np.ndarray | float,
        is_positive: bool,
    ) -> np.ndarray:
        """Accumulate the weighted cross-entropy of the pairs' dot products; return its gradient."""
        src, dst = pairs
        sign = -1 if is_positive else 1
        signed_logits = sign * paired_dots(vectors, vectors, src, dst)
        self.flat[-1] += np.sum(weight * np.logaddexp(0, signed_logits))
        logit_grads = np.tile(sign * weight * sigmoid(signed_logits), 2).astype(
            vectors.dtype
        )
        by_node = Groups(np.concatenate([src, dst]))
        gradient = np.zeros_like(vectors)
        gradient[by_node.keys] = by_node.mix(
            logit_grads, vectors, np.concatenate([dst, src])
        )
        return gradient
