"""A hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Points are in random order and each layer holds a prefix of them, so a layer is a single adjacency
array padded with -1, and point 0 is the entry point. Searches and insertions are both batched.
Insertion batches stay small relative to the graph (Manohar et al., 2024).
"""

import numpy as np

_BATCH_SIZE = 256
_GROWTH = 8
# A beam entry packs a distance, a point index plus 1 and a "not yet expanded" flag bit.
_EMPTY_CANDIDATE = np.int64(np.float32(np.inf).view(np.int32)) << 32


def _search_layer(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the ``beam_width`` nearest points per query found by best-first search of a layer."""
    visited = np.zeros((len(queries), len(adjacency) + 1), bool)
    visited[:, -1] = True
    beams = np.full((len(queries), beam_width), _EMPTY_CANDIDATE)
    active = np.arange(len(queries))
    candidates = entry_points
    while len(active):
        rows, columns = np.nonzero(~visited[active[:, None], candidates])
        query_ids = active[rows]
        point_ids = candidates[rows, columns]
        visited[query_ids, point_ids] = True
        deltas = points[point_ids] - queries[query_ids]
        distances = (
            np.einsum("ij,ij->i", deltas, deltas).view(np.int32).astype(np.int64)
        )
        packed_candidates = np.full(candidates.shape, _EMPTY_CANDIDATE)
        packed_candidates[rows, columns] = distances << 32 | (point_ids + 1) << 1 | 1
        beams[active] = np.sort(np.hstack([beams[active], packed_candidates]))[
            :, :beam_width
        ]
        active = active[(beams[active] & 1).any(axis=1)]
        nearest = (beams[active] & 1).argmax(axis=1)
        beams[active, nearest] -= 1
        candidates = adjacency[(beams[active, nearest].astype(np.int32) >> 1) - 1]
    return (beams.astype(np.int32) >> 1) - 1


def _select_diverse_neighbours(
    points: np.ndarray,
    base_ids: np.ndarray,
    candidates: np.ndarray,
    max_neighbours: int,
) -> np.ndarray:
    """Select each base point's nearest candidates using the HNSW diversity heuristic.

    Candidates closer to an already selected neighbour than to the base point are ranked last.
    """
    deltas = points[candidates] - points[base_ids, None]
    distances = np.where(
        candidates < 0, np.inf, np.einsum("ijk,ijk->ij", deltas, deltas)
    )
    by_distance = np.arange(len(base_ids))[:, None], distances.argsort(kind="stable")
    candidates = candidates[by_distance]
    deltas = deltas[by_distance]
    distances = distances[by_distance]
    occludes = 2 * (deltas @ deltas.transpose(0, 2, 1)) > distances[:, :, None]
    is_pruned = candidates < 0
    for rank in range(candidates.shape[1] - 1):
        is_pruned[:, rank + 1 :] |= (
            occludes[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
        )
    return np.take_along_axis(
        candidates, is_pruned.argsort(kind="stable")[:, :max_neighbours], axis=1
    )


def _connect_neighbours(
    points: np.ndarray,
    adjacency: np.ndarray,
    new_ids: np.ndarray,
    candidates: np.ndarray,
) -> None:
    """Add bidirectional edges from new points to selected candidates and prune overfull lists."""
    degree = adjacency.shape[1]
    neighbours = _select_diverse_neighbours(points, new_ids, candidates, degree // 2)
    adjacency[new_ids, : neighbours.shape[1]] = neighbours
    ranks, sources = np.nonzero(neighbours.T >= 0)
    order = neighbours[sources, ranks].argsort(kind="stable")
    targets, group_starts, rows = np.unique(
        neighbours[sources, ranks][order], True, True
    )
    columns = np.arange(len(order)) - group_starts[rows]
    incoming = np.full((len(targets), columns.max() + 1), -1, np.int32)
    incoming[rows, columns] = new_ids[sources[order]]
    merged = -np.sort(-np.hstack([adjacency[targets], incoming[:, :degree]]))
    exceeds_degree = merged[:, degree] >= 0
    adjacency[targets] = merged[:, :degree]
    adjacency[targets[exceeds_degree]] = _select_diverse_neighbours(
        points, targets[exceeds_degree], merged[exceeds_degree], degree
    )


def layer_sizes(num_points: int, degree: int) -> list[int]:
    """Return the layer sizes from the bottom up; each layer is ``degree // 2`` times smaller."""
    sizes = [num_points]
    while sizes[-1] >= degree:
        sizes.append(sizes[-1] // (degree // 2))
    return sizes


def build(points: np.ndarray, degree: int, beam_width: int) -> list[np.ndarray]:
    """Build the HNSW layers with at most ``degree`` neighbours per point.

    ``points`` must be distinct float32 vectors in random order.
    """
    layers = [
        np.full((size, degree), -1, np.int32)
        for size in layer_sizes(len(points), degree)
    ]
    num_inserted = 1
    while num_inserted < len(points):
        new_ids = np.arange(
            num_inserted,
            min(
                num_inserted + min(_BATCH_SIZE, num_inserted // _GROWTH + 1),
                len(points),
            ),
        )
        candidates = np.zeros((len(new_ids), 1), np.int32)
        for adjacency in reversed(layers):
            in_layer = new_ids < len(adjacency)
            candidates = _search_layer(
                points,
                adjacency,
                points[new_ids],
                candidates,
                beam_width if in_layer[0] else 1,
            )
            if in_layer[0]:
                _connect_neighbours(
                    points, adjacency, new_ids[in_layer], candidates[in_layer]
                )
        num_inserted += len(new_ids)
    return layers


def search(
    points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return ``beam_width`` approximate neighbours per query, nearest first and padded with -1."""
    candidates = np.zeros((len(queries), 1), np.int32)
    for adjacency in reversed(layers):
        candidates = _search_layer(
            points,
            adjacency,
            queries,
            candidates,
            beam_width if adjacency is layers[0] else 1,
        )
    return candidates
