"""A hierarchical navigable small-world graph over unit vectors, in numpy.

Many vectors are inserted, and many queries answered, at a time: all take the
same step together, so the work is in array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LINKS, BASE_LINKS = 12, 24
BUILD_BEAM = 48

# Vectors inserted at a time; they see each other as well as the graph.
BATCH = 256

# Vectors whose links are chosen again at a time.
CHOOSING = 1024


@dataclass
class Graph:
    """``vectors`` (unit length, rows) and per level the links of each that reaches it, -1
    for none.  Rows that reach higher come first; searches enter at row 0."""

    vectors: np.ndarray
    levels: list[np.ndarray]

    def _search_level(self, queries: np.ndarray, entries: np.ndarray, beam: int, links: np.ndarray
                      ) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest rows found for each query, and their cosines, nearest
        first; -1 where there are fewer."""
        count, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((count, len(self.vectors) + 1), dtype=bool)
        seen[:, -1] = True  # row -1 stands for no row
        ids = np.full((count, beam), -1, dtype=np.int32)
        near = np.full((count, beam), -np.inf, dtype=np.float32)
        width = min(beam, entries.shape[1])
        ids[:, :width] = entries[:, :width]
        near[:, :width] = np.where(ids[:, :width] >= 0, np.einsum(
            "qd,qkd->qk", queries, self.vectors[ids[:, :width]]), -np.inf)
        seen[rows, ids] = True
        open_ = ids >= 0
        active = np.arange(count)
        while len(active):
            best = np.where(open_[active], near[active], -np.inf).argmax(axis=1)
            going = open_[active, best]
            active, best = active[going], best[going]
            if not len(active):
                break
            open_[active, best] = False
            found = links[ids[active, best]]
            fresh = ~seen[active[:, None], found]
            seen[active[:, None], found] = True
            cosines = np.matmul(self.vectors[found], queries[active][:, :, None])[:, :, 0]
            cosines = np.where(fresh, cosines, -np.inf)
            every = np.concatenate([near[active], cosines], axis=1)
            kept = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
            near[active] = np.take_along_axis(every, kept, axis=1)
            ids[active] = np.take_along_axis(np.concatenate(
                [ids[active], np.where(fresh, found, -1)], axis=1), kept, axis=1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], fresh], axis=1), kept, axis=1)
        order = np.argsort(-near, axis=1, kind="stable")
        return np.take_along_axis(ids, order, axis=1), np.take_along_axis(near, order, axis=1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """``_search_level`` on the lowest level, entered through those above."""
        entries = np.zeros((len(queries), 1), dtype=np.int32)
        for links in self.levels[:0:-1]:
            entries = self._search_level(queries, entries, 4, links)[0]
        return self._search_level(queries, entries, min(beam, len(self.vectors)), self.levels[0])

    def _choose(self, rows: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of the ``candidates`` to link each of ``rows`` with: first
        those nearer to the row than to any chosen before, then the nearest others.
        Without the first kind, a cluster of copies would link only to itself."""
        out = np.full((len(rows), most), -1, dtype=np.int32)
        for at in range(0, len(rows), CHOOSING):
            own, ids = rows[at:at + CHOOSING], candidates[at:at + CHOOSING]
            valid = (ids >= 0) & (ids != own[:, None])
            points = self.vectors[ids]
            near = np.where(valid, np.matmul(points, self.vectors[own][:, :, None])[:, :, 0], -np.inf)
            order = np.argsort(-near, axis=1, kind="stable")
            ids, near = np.take_along_axis(ids, order, axis=1), np.take_along_axis(near, order, axis=1)
            points = np.take_along_axis(points, order[:, :, None], axis=1)
            between = np.matmul(points, points.transpose(0, 2, 1))
            chosen = np.zeros(ids.shape, dtype=bool)
            closest = np.full(ids.shape, -np.inf, dtype=np.float32)
            for j in range(ids.shape[1]):
                chosen[:, j] = (near[:, j] > closest[:, j]) & np.isfinite(near[:, j])
                closest = np.where(chosen[:, j, None], np.maximum(closest, between[:, j]), closest)
            rank = np.where(np.isfinite(near), np.where(chosen, 0, 1), 2)
            first = np.argsort(rank, axis=1, kind="stable")[:, :most]
            kept = np.where(np.take_along_axis(rank, first, axis=1) < 2, np.take_along_axis(ids, first, axis=1), -1)
            out[at:at + CHOOSING, :kept.shape[1]] = kept
        return out

    def _link_back(self, links: np.ndarray, rows: np.ndarray) -> None:
        """Link the new neighbours of ``rows`` back to them, choosing anew where full."""
        most = links.shape[1]
        targets, sources = links[rows].ravel(), np.repeat(rows, most)
        order = np.argsort(targets, kind="stable")
        targets, sources = targets[order], sources[order]
        targets, sources = targets[(start := np.searchsorted(targets, 0)):], sources[start:]
        if not len(targets):
            return
        unique, first, counts = np.unique(targets, return_index=True, return_counts=True)
        incoming = np.full((len(unique), min(most, counts.max())), -1, dtype=np.int32)
        place = np.arange(len(targets)) - np.repeat(first, counts)
        fits = place < incoming.shape[1]
        incoming[np.repeat(np.arange(len(unique)), counts)[fits], place[fits]] = sources[fits]
        known = (incoming[:, :, None] == links[unique][:, None, :]).any(axis=2)
        incoming[known] = -1
        links[unique] = self._choose(unique, np.concatenate([links[unique], incoming], axis=1), most)


def build(vectors: np.ndarray, seed: int = 5) -> tuple[Graph, np.ndarray]:
    """The graph over unit ``vectors`` and, for each of its rows, the vector's place."""
    count = len(vectors)
    heights = np.floor(-np.log(1 - np.random.default_rng(seed).random(count)) / np.log(LINKS)).astype(int)
    order = np.argsort(-heights, kind="stable")
    heights = heights[order]
    graph = Graph(np.ascontiguousarray(vectors[order], dtype=np.float32), [
        np.full((np.count_nonzero(heights >= level), BASE_LINKS if level == 0 else LINKS), -1, dtype=np.int32)
        for level in range(heights[0] + 1)])
    done = 1
    while done < count:
        rows = np.arange(done, min(count, done + min(BATCH, done)))
        queries = graph.vectors[rows]
        each_other = queries @ queries.T
        nearest = rows[np.argsort(-each_other, axis=1)[:, :16]]
        entries = np.zeros((len(rows), 1), dtype=np.int32)
        for level in range(heights[0], -1, -1):
            links = graph.levels[level]
            entries, _ = graph._search_level(queries, entries, BUILD_BEAM, links)
            here = heights[rows] >= level
            if here.any():
                peers = np.where(heights[nearest[here]] >= level, nearest[here], -1)
                candidates = np.concatenate([entries[here], peers], axis=1).astype(np.int32)
                links[rows[here]] = graph._choose(rows[here], candidates, links.shape[1])
                graph._link_back(links, rows[here])
        done = rows[-1] + 1
    return graph, order
