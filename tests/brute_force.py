"""Brute-force reference implementations for graphs small enough to fit in dense matrices."""

import random
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence

import numpy as np


def generate_random_edges(
    wallets: int, count: int, seed: int
) -> list[tuple[str, str, int]]:
    """Generate random payments, a third involving one hub, with some repeats and zero amounts."""
    rng = random.Random(seed)
    edges = []
    while len(edges) < count:
        endpoints = [
            0 if len(edges) % 3 == 0 else rng.randrange(wallets),
            rng.randrange(wallets),
        ]
        rng.shuffle(endpoints)
        if endpoints[0] != endpoints[1]:
            edges.append(
                (f"w{endpoints[0]:03}", f"w{endpoints[1]:03}", rng.randrange(6))
            )
    return edges


def to_adjacency_matrix(
    edges: Iterable[Sequence], extra_nodes: Iterable[str] = ()
) -> tuple[list[str], np.ndarray]:
    """Return sorted addresses and a src-by-dst matrix of summed edge weights (default 1)."""
    edges = list(edges)
    addresses = sorted(
        {endpoint for edge in edges for endpoint in edge[:2]} | set(extra_nodes)
    )
    address_index = {address: i for i, address in enumerate(addresses)}
    matrix = np.zeros((len(addresses), len(addresses)))
    for src, dst, *weight in edges:
        matrix[address_index[src], address_index[dst]] += weight[0] if weight else 1
    return addresses, matrix


def pagerank(weights: np.ndarray) -> np.ndarray:
    num_nodes = len(weights)
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.divide(
        weights,
        out_weights,
        out=np.full_like(weights, 1 / num_nodes),
        where=out_weights > 0,
    )
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )


def compute_shortest_distances(costs: np.ndarray) -> np.ndarray:
    """Compute all-pairs shortest distances with Floyd-Warshall. A cost of 0 means no edge."""
    distance = np.where(costs > 0, costs, np.inf)
    np.fill_diagonal(distance, 0)
    for via in range(len(costs)):
        distance = np.minimum(distance, distance[:, [via]] + distance[[via]])
    return distance


def compute_path_centralities(
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute exact component sizes, closeness and betweenness for the undirected graph."""
    adjacency = ((counts + counts.T) > 0).astype(float)
    num_nodes = len(counts)
    distance = compute_shortest_distances(adjacency)
    connected = np.isfinite(distance)
    path_counts = walk_counts = np.eye(num_nodes)
    for length in range(1, int(distance[connected].max()) + 1):
        walk_counts = walk_counts @ adjacency
        path_counts = np.where(distance == length, walk_counts, path_counts)
    betweenness = np.zeros(num_nodes)
    for via in range(num_nodes):
        on_path = connected & (distance[:, [via]] + distance[[via]] == distance)
        on_path[via] = on_path[:, via] = False
        betweenness[via] = (
            np.outer(path_counts[via], path_counts[via])[on_path] / path_counts[on_path]
        ).sum()
    num_reachable = connected.sum(axis=1) - 1
    closeness = (
        num_reachable
        / distance.sum(axis=1, where=connected)
        * num_reachable
        / (num_nodes - 1)
    )
    return (
        num_reachable + 1,
        closeness,
        betweenness / max((num_nodes - 1) * (num_nodes - 2), 1),
    )


def compute_modularity(adjacency: np.ndarray, labels: Sequence[Hashable]) -> float:
    degrees = adjacency.sum(axis=1)
    same_community = np.equal.outer(np.array(labels), np.array(labels))
    return (
        (adjacency - np.outer(degrees, degrees) / adjacency.sum()) * same_community
    ).sum() / adjacency.sum()


def compute_louvain_modularity(adjacency: np.ndarray) -> float:
    """Return the modularity achieved by sequential Louvain."""
    labels = np.arange(len(adjacency))
    degrees = adjacency.sum(axis=1)
    moved = True
    while moved:
        moved = False
        for node in range(len(adjacency)):
            modularity_row = adjacency[node] - degrees[node] * degrees / degrees.sum()
            modularity_row[node] = 0
            gains = np.bincount(labels, modularity_row, len(adjacency))
            if gains.max() > gains[labels[node]] + 1e-9:
                labels[node], moved = gains.argmax(), True
    membership = np.equal.outer(np.unique(labels), labels).astype(float)
    if len(membership) == len(adjacency):
        return compute_modularity(adjacency, labels)
    return compute_louvain_modularity(membership @ adjacency @ membership.T)


def count_cycles_per_wallet(edges: Iterable[Sequence]) -> Counter:
    """Count cycles of each length up to 4 through each wallet by exhaustive enumeration."""
    successors = defaultdict(set)
    cycle_counts = Counter()
    for src, dst, *_ in edges:
        successors[src].add(dst)
    paths = [(start,) for start in successors]
    for length in (2, 3, 4):
        paths = [
            (*path, node) for path in paths for node in successors[path[-1]] - set(path)
        ]
        cycle_counts.update(
            (path[0], length) for path in paths if path[0] in successors[path[-1]]
        )
    return cycle_counts


def _apply_attention(
    counts: np.ndarray, features: np.ndarray, weights: dict, layer: int
) -> np.ndarray:
    att_src = weights[layer, "att_src"]
    att_dst = weights[layer, "att_dst"]
    heads = []
    for head, values in enumerate(
        np.hsplit(features @ weights[layer, "w"].T, len(att_src))
    ):
        scores = (values @ att_dst[head])[:, None] + values @ att_src[head]
        exp_scores = (counts.T + np.eye(len(features))) * np.exp(
            np.where(scores < 0, 0.2 * scores, scores)
        )
        heads.append(exp_scores / exp_scores.sum(axis=1, keepdims=True) @ values)
    return np.hstack(heads)


def compute_layer_outputs(
    kind: str, counts: np.ndarray, inputs: np.ndarray, weights: dict
) -> list:
    """Return the outputs of all three layers of a 'sage', 'gat' or 'gcn' checkpoint."""
    hidden, outputs = inputs.astype(float), []
    with_self_loops = (counts.T > 0) + np.eye(len(counts))
    scale = 1 / np.sqrt(with_self_loops.sum(axis=1))
    for layer in (1, 2, 3):
        if kind == "sage":
            neighbour_means = (
                counts.T @ hidden / np.maximum(counts.sum(axis=0), 1)[:, None]
            )
            hidden = (
                hidden @ weights[layer, "w_self"].T
                + neighbour_means @ weights[layer, "w_neigh"].T
            )
        elif kind == "gat":
            hidden = _apply_attention(counts, hidden, weights, layer)
        else:
            hidden = (
                with_self_loops * np.outer(scale, scale) @ hidden
                if layer < 3
                else hidden
            ) @ weights[layer, "w"].T
        hidden = hidden + weights[layer, "bias"]
        if kind == "gcn":
            hidden = np.maximum(hidden, 0) if layer == 1 else hidden
        elif layer < 3:
            hidden = np.where(hidden > 0, hidden, np.exp(np.minimum(hidden, 0)) - 1)
        outputs.append(hidden)
    return outputs


def reconstruction_errors(
    kind: str, counts: np.ndarray, inputs: np.ndarray, weights: dict
):
    return np.square(
        compute_layer_outputs(kind, counts, inputs, weights)[-1] - inputs
    ).mean(axis=1)


def compute_auc(positives: Sequence[float], negatives: Sequence[float]) -> float:
    """Return the fraction of pairs in which the positive scores higher, counting ties as half."""
    return float((np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2)
