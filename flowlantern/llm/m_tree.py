"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over one shard of integer vectors.

Vectors are augmented with an extra coordinate so that they all lie on a sphere. For a query scaled to that sphere,
a smaller Euclidean distance is equivalent to a larger inner product, so nearest-neighbour search finds the top scores.

A page is a list of entries, each holding a vector and its distance to the page's routing vector. An entry in an
internal page is also the routing vector of a child page, and stores that page's id and the subtree's covering radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

from flowlantern.llm.arrays import run_start_mask

NO_CHILD = -1
# Pruning margin for floating-point error in the bounds, as a fraction of the sphere's radius.
_TOLERANCE = 1e-6
# Matrix multiplication is much faster on doubles than integers, and exact while the product of norms is below this.
_EXACT_DOUBLE_LIMIT = 2.0**52
_NO_SCORE = -(2**63 - 1)


class Entries(NamedTuple):
    """The entries of a tree, ordered by page. Page 0 is the root."""

    page: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray
    to_parent: np.ndarray
    radius: np.ndarray
    child: np.ndarray


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> Entries:
    """Build a tree top-down by choosing pivots for each page and assigning its vectors to the nearest pivot."""
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages = []
    queue = [(np.arange(len(ids)), np.zeros(len(ids)))]
    for page_id, (members, to_parent) in enumerate(queue):
        if len(members) <= page_size:
            selected, radii, children = (
                np.arange(len(members)),
                np.zeros(len(members)),
                np.full(len(members), NO_CHILD),
            )
        else:
            selected, groups = _split(
                points[members],
                min(page_size, math.ceil(1.5 * len(members) / page_size)),
            )
            children = len(queue) + np.arange(len(selected))
            for pivot, group in zip(members[selected], groups, strict=True):
                queue.append(
                    (
                        members[group],
                        np.linalg.norm(points[members[group]] - points[pivot], axis=1),
                    )
                )
            radii = np.array([queue[child][1].max() for child in children])
        rows = members[selected]
        pages.append(
            (
                np.full(len(rows), page_id),
                ids[rows],
                vectors[rows],
                to_parent[selected],
                radii,
                children,
            )
        )
    return Entries(*map(np.concatenate, zip(*pages, strict=True)))


def _split(points: np.ndarray, num_groups: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return pivot indices and their groups. Split evenly on heavy skew, since pivots cannot separate duplicates."""
    pivots = np.arange(num_groups) * len(points) // num_groups
    nearest = (points @ points[pivots].T).argmax(1)
    order = np.argsort(nearest, kind="stable")
    sizes = np.bincount(nearest, minlength=num_groups)
    if sizes.max() > 0.9 * len(points):
        groups = np.array_split(order, num_groups)
        return np.array([group[0] for group in groups]), groups
    return pivots[sizes > 0], np.split(order, np.cumsum(sizes[sizes > 0])[:-1])


class MTree:
    """Top-k search over the entries of one tree. ``computed`` counts the inner products evaluated."""

    def __init__(self, entries: Entries):
        offsets = [
            *np.flatnonzero(run_start_mask(entries.page)).tolist(),
            len(entries.page),
        ]
        self._pages = [
            Entries(*(column[rows] for column in entries))
            for rows in map(slice, offsets, offsets[1:])
        ]
        self._sphere = math.sqrt(
            np.einsum("ij,ij->i", entries.vector, entries.vector).max()
        )
        self._size = len(entries.page)
        self.computed = 0

    def search(
        self, query: np.ndarray, k: int, skip_id: int | list[int | None] | None = None
    ) -> list:
        """Return the top ``k`` (score, id) pairs, breaking ties by smaller id.

        Pages are visited in order of their distance lower bound. Given a matrix of queries and a list of ids to skip,
        returns one ranking per row. The queries share a traversal: each page is scored in a single matrix
        multiplication for all queries whose bounds do not prune it.
        """
        if query.ndim == 1:
            return self.search(query[None], k, [skip_id])[0]
        batch = _QueryBatch(
            query, min(k, self._size), skip_id or [None] * len(query), self._sphere
        )
        all_rows = np.arange(len(query))
        first_leaf = np.empty(len(query), np.int64)
        # No single page order suits all queries, so first tighten each query's search radius on a nearby leaf.
        for page_id, rows in self._descend(batch, 0, all_rows):
            page, first_leaf[rows] = self._pages[page_id], page_id
            batch.offer(rows, page.vec_id, self._scores(batch, rows, page.vector))
        queue = [(0.0, 0, math.inf, all_rows, np.zeros(len(query)))]
        while queue:
            _, page_id, radius, rows, to_routing = heappop(queue)
            should_visit = (to_routing - radius <= batch.reach[rows]) & (
                first_leaf[rows] != page_id
            )
            if not should_visit.any():
                continue
            page = self._pages[page_id]
            rows = rows[should_visit]
            to_routing = to_routing[should_visit]
            lower = (to_routing - batch.reach[rows]).min()
            upper = (to_routing + batch.reach[rows]).max()
            in_range = (page.to_parent + page.radius >= lower) & (
                page.to_parent - page.radius <= upper
            )
            scores = self._scores(batch, rows, page.vector[in_range])
            if page.child[0] == NO_CHILD:
                batch.offer(rows, page.vec_id[in_range], scores)
                continue
            children = zip(
                page.child[in_range],
                page.radius[in_range],
                batch.distances(rows, scores.T),
                strict=True,
            )
            for child, radius, distances in children:
                heappush(
                    queue, (distances.min() - radius, child, radius, rows, distances)
                )
        return batch.rankings()

    def _descend(
        self, batch: _QueryBatch, page_id: int, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Follow each query's nearest routing vectors to a leaf, yielding (leaf page id, query rows) pairs."""
        page = self._pages[page_id]
        if page.child[0] == NO_CHILD:
            yield page_id, rows
            return
        nearest = page.child[self._scores(batch, rows, page.vector).argmax(1)]
        for child in np.unique(nearest):
            yield from self._descend(batch, child, rows[nearest == child])

    def _scores(
        self, batch: _QueryBatch, rows: np.ndarray, vectors: np.ndarray
    ) -> np.ndarray:
        self.computed += len(rows) * len(vectors)
        return (batch.vectors[rows] @ vectors.T).astype(np.int64, copy=False)


class _QueryBatch:
    """Queries and their running top-k results. Only entries within a query's search radius (``reach``) can qualify."""

    def __init__(
        self,
        vectors: np.ndarray,
        k: int,
        skip_ids: list[int | None],
        sphere_radius: float,
    ):
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.vectors = (
            vectors.astype(float)
            if (norms * sphere_radius < _EXACT_DOUBLE_LIMIT).all()
            else vectors
        )
        self.reach = np.full(len(vectors), math.inf)
        self._base = np.where(norms > 0, 2 * sphere_radius**2, sphere_radius**2)
        self._slope = np.divide(
            2 * sphere_radius, norms, out=np.zeros(len(norms)), where=norms > 0
        )
        self._slack = _TOLERANCE * sphere_radius
        self._skips = np.array([skip_id is not None for skip_id in skip_ids], bool)
        self._skip_ids = np.array([skip_id or 0 for skip_id in skip_ids], np.int64)
        self._scores = np.full((len(vectors), k), _NO_SCORE)
        self._ids = np.zeros((len(vectors), k), np.int64)

    def distances(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert ``scores`` to Euclidean distances in the augmented space. The last axis corresponds to ``rows``."""
        return np.sqrt(np.maximum(self._base[rows] - self._slope[rows] * scores, 0))

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge the entries of a leaf into the top-k results of the queries in ``rows``."""
        scores[(ids == self._skip_ids[rows, None]) & self._skips[rows, None]] = (
            _NO_SCORE
        )
        can_improve = (scores >= self._scores[rows, -1:]).any(1)
        rows = rows[can_improve]
        scores = np.hstack([self._scores[rows], scores[can_improve]])
        ids = np.hstack([self._ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        top_k = np.lexsort((ids, -scores))[:, : self._ids.shape[1]]
        self._scores[rows], self._ids[rows] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
        full_rows = rows[self._scores[rows, -1] != _NO_SCORE]
        self.reach[full_rows] = (
            self.distances(full_rows, self._scores[full_rows, -1]) + self._slack
        )

    def rankings(self) -> list[list[tuple[int, int]]]:
        """Return each query's (score, id) pairs in descending score order."""
        return [
            [
                (score, vec_id)
                for score, vec_id in zip(scores.tolist(), ids.tolist(), strict=True)
                if score != _NO_SCORE
            ]
            for scores, ids in zip(self._scores, self._ids, strict=True)
        ]
