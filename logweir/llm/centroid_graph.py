"""The in-memory part of a nearest-neighbour index: balanced centroids and a graph to search them."""

from dataclasses import dataclass

import numpy as np

_DEGREE = 16
_BEAM_WIDTH = 32
_EXPANSIONS_PER_STEP = 8
_REFINING_STEPS = 4
_DISTANCES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class CentroidGraph:
    """A proximity graph of posting list centroids, stored as adjacency lists."""

    centroids: np.ndarray
    links: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> "CentroidGraph":
        """Split a sample into balanced clusters and build an undirected k-NN graph of their centroids."""
        centroids = np.unique(
            [
                cluster.mean(axis=0)
                for cluster in _split_balanced_clusters(sample, n_lists)
            ],
            axis=0,
        )
        nearest = find_nearest_rows(centroids, centroids, _DEGREE + 1)[0]
        # Add a ring through all centroids to keep distant clusters connected.
        out_edges = np.column_stack([nearest, np.roll(np.arange(len(centroids)), 1)])
        adjacency = [set(targets) for targets in out_edges.tolist()]
        for source, targets in enumerate(out_edges.tolist()):
            for target in targets:
                adjacency[target].add(source)
        return cls(centroids, [np.array(sorted(targets)) for targets in adjacency])

    def boundary_ratio(
        self, sample: np.ndarray, max_replicas: int, mean_replicas: float
    ) -> float:
        """Estimate the distance ratio at which ``assign`` averages ``mean_replicas`` per sample vector.

        A fixed ratio would not work: in high dimensions, the two nearest centroids are usually almost equidistant.
        """
        distances = find_nearest_rows(sample, self.centroids, max_replicas)[1].clip(
            1e-30
        )
        return float(
            np.quantile(
                distances / distances[:, :1], min(mean_replicas / distances.shape[1], 1)
            )
        )

    def assign(
        self, vectors: np.ndarray, max_replicas: int, boundary_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign vectors to posting lists, returning parallel arrays of vector indices and list ids.

        Each vector is assigned to up to ``max_replicas`` centroids within ``boundary_ratio`` times
        the distance to its nearest one. Vectors near the centre of a cluster are stored only once.
        """
        list_ids, distances = find_nearest_rows(vectors, self.centroids, max_replicas)
        is_assigned = distances <= boundary_ratio * distances[:, :1]
        return np.nonzero(is_assigned)[0], list_ids[is_assigned]

    def select(self, query: np.ndarray, ratio: float, min_lists: int) -> np.ndarray:
        """Select the posting lists within ``ratio`` times the nearest centroid distance, at least ``min_lists``.

        The best-first search expands every centroid within the ratio or the beam, so there is no
        upper limit on the number of lists.
        """
        distances = np.empty(len(self.centroids))
        is_visited, is_expanded = np.zeros((2, len(distances)), bool)
        visited = new_nodes = np.arange(
            0, len(distances), max(len(distances) // _DEGREE, 1)
        )
        while True:
            distances[new_nodes] = np.linalg.norm(
                self.centroids[new_nodes] - query, axis=1
            )
            is_visited[new_nodes] = True
            visited = visited[np.argsort(distances[visited], kind="stable")]
            n_selected = max(
                np.searchsorted(
                    distances[visited], ratio * distances[visited[0]], "right"
                ),
                min_lists,
            )
            candidates = visited[: n_selected + _BEAM_WIDTH]
            frontier = candidates[~is_expanded[candidates]][:_EXPANSIONS_PER_STEP]
            if not len(frontier):
                return visited[:n_selected]
            is_expanded[frontier] = True
            neighbours = np.concatenate([self.links[centroid] for centroid in frontier])
            new_nodes = np.unique(neighbours[~is_visited[neighbours]])
            visited = np.concatenate([visited, new_nodes])


def compute_squared_distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise squared L2 distances by matrix multiplication: fast, but subject to rounding error."""
    return (
        (queries**2).sum(axis=1)[:, None]
        + (vectors**2).sum(axis=1)
        - 2 * queries @ vectors.T
    )


def find_nearest_rows(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest vectors, nearest first."""
    k = min(k, len(vectors))
    indices = []
    distances = []
    for batch in np.array_split(
        queries, len(queries) * len(vectors) // _DISTANCES_PER_BATCH + 1
    ):
        squared_distances = compute_squared_distances(batch, vectors)
        nearest = squared_distances.argpartition(k - 1, axis=1)[:, :k]
        squared_distances = np.take_along_axis(squared_distances, nearest, axis=1)
        indices.append(
            np.take_along_axis(nearest, squared_distances.argsort(axis=1), axis=1)
        )
        distances.append(np.sqrt(np.sort(squared_distances, axis=1).clip(0)))
    return np.concatenate(indices), np.concatenate(distances)


def _split_balanced_clusters(vectors: np.ndarray, n_clusters: int) -> list[np.ndarray]:
    """Recursively bisect with 2-means, splitting along the axis between the means to balance cluster sizes."""
    if n_clusters == 1:
        return [vectors]
    n_left = len(vectors) * (n_clusters // 2) // n_clusters
    direction = vectors[0] - vectors.mean(axis=0)
    for _ in range(_REFINING_STEPS):
        left, right = np.split(
            vectors[np.argsort(vectors @ direction, kind="stable")], [n_left]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _split_balanced_clusters(left, n_clusters // 2) + _split_balanced_clusters(
        right, n_clusters - n_clusters // 2
    )
