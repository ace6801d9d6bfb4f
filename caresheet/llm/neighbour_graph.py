"""A graph of near vectors that is searched greedily.

Every vector links to some near ones in different directions. A search holds the
nearest vectors seen so far in a beam, and follows the links of those not yet
followed until none is left. Vectors enter the graph in batches: a search through
the graph so far proposes neighbours, and of these each link drops the ones that it
is itself much nearer to, so that links spread instead of crowding. Many searches
advance together as numpy arrays.
"""

from __future__ import annotations

import numpy as np

#: Vectors that every search begins with. Tables of up to this many are searched completely.
SEEDS = 256
#: Links that pruning leaves a vector, and room for those that others add before it is pruned again.
LINKS = 24
ROOM = 32
#: Beam while the graph grows.
BUILD_BEAM = 32
#: A link drops a candidate that is this many times nearer to it than to the vector itself.
SPREAD = 1.2
#: Searches that advance together, and links that each follows at a time.
TOGETHER = 512
FOLLOWED = 8


class NeighbourGraph:
    """Links between the rows of ``vectors``, which should be distinct."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.random.default_rng(len(vectors)).permutation(len(vectors))
        self.vectors = vectors[self.order].astype(np.float32)
        self.norms = np.einsum("nd,nd->n", self.vectors, self.vectors)
        # A row's own number stands for no link.
        self.links = np.repeat(np.arange(len(vectors), dtype=np.int32)[:, None], ROOM, axis=1)
        self.used = np.zeros(len(vectors), np.int32)
        done = 0
        while done < len(vectors):
            count = min(max(SEEDS, done // 2), 2 * TOGETHER, len(vectors) - done)
            self._insert(np.arange(done, done + count))
            done += count

    def _distances(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Squared distances from each query to its rows, less the query's own squared length."""
        return self.norms[rows] - 2 * np.einsum("qnd,qd->qn", self.vectors[rows], queries)

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows nearest to each query and their distances, nearest first."""
        seeds = min(SEEDS, len(self.vectors))
        near = self.norms[:seeds] - 2 * queries @ self.vectors[:seeds].T
        rows = np.argsort(near, axis=1)[:, :beam].astype(np.int32)
        distances = self._distances(queries, rows)
        if seeds < beam:
            room = ((0, 0), (0, beam - seeds))
            rows, distances = np.pad(rows, room), np.pad(distances, room, constant_values=np.inf)
        unfollowed = np.isfinite(distances)
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        seen[:, :seeds] = True
        active = np.arange(len(queries))
        while len(active):
            each = np.arange(len(active))[:, None]
            waiting = np.where(unfollowed[active], distances[active], np.inf)
            chosen = np.argpartition(waiting, FOLLOWED, axis=1)[:, :FOLLOWED]
            follows = np.isfinite(waiting[each, chosen])
            unfollowed[active[:, None], chosen] = False
            ahead = self.links[rows[active[:, None], chosen]]
            query, turn, link = np.nonzero(~seen[active[:, None, None], ahead] & follows[:, :, None])
            reached = ahead[query, turn, link]
            seen[active[query], reached] = True
            ahead = ahead.reshape(len(active), -1)
            apart = np.full(ahead.shape, np.inf, np.float32)
            apart[query, turn * ROOM + link] = self.norms[reached] - 2 * np.einsum(
                "nd,nd->n", self.vectors[reached], queries[active[query]])
            all_rows = np.hstack([rows[active], ahead])
            all_distances = np.hstack([distances[active], apart])
            fresh = np.hstack([unfollowed[active], np.isfinite(apart)])
            nearest = np.argsort(all_distances, axis=1)[:, :beam + FOLLOWED]
            all_rows, all_distances, fresh = (part[each, nearest] for part in (all_rows, all_distances, fresh))
            # A row that two links reached at the same time stands next to itself.
            again = np.zeros(all_rows.shape, bool)
            again[:, 1:] = all_rows[:, 1:] == all_rows[:, :-1]
            all_distances[again] = np.inf
            kept = np.argsort(again, axis=1, kind="stable")[:, :beam]
            rows[active], distances[active] = all_rows[each, kept], all_distances[each, kept]
            unfollowed[active] = fresh[each, kept] & np.isfinite(distances[active])
            active = active[unfollowed[active].any(axis=1)]
        return rows, distances

    def _pruned(self, rows: np.ndarray, near: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links chosen for each row from its candidates, nearest first, and how many there are."""
        points = self.vectors[near]
        lengths = self.norms[near]
        between = lengths[:, :, None] + lengths[:, None, :] - 2 * np.matmul(points, points.transpose(0, 2, 1))
        left = np.isfinite(distances)
        links = np.repeat(rows[:, None].astype(np.int32), ROOM, axis=1)
        used = np.zeros(len(rows), np.int32)
        each = np.arange(len(rows))
        for at in range(LINKS):
            best = left.argmax(axis=1)
            some = left[each, best]
            if not some.any():
                break
            links[some, at] = near[some, best[some]]
            used += some
            left &= SPREAD ** 2 * between[each, best] > distances
            left[each, best] = False
        return links, used

    def _insert(self, batch: np.ndarray) -> None:
        for first in range(0, len(batch), TOGETHER):
            rows = batch[first:first + TOGETHER]
            near, distances = self._search(self.vectors[rows], BUILD_BEAM)
            distances += self.norms[rows, None]
            distances[near == rows[:, None]] = np.inf
            order = np.argsort(distances, axis=1)
            near, distances = np.take_along_axis(near, order, 1), np.take_along_axis(distances, order, 1)
            self.links[rows], self.used[rows] = self._pruned(rows, near, distances)
        self._link_back(batch)

    def _link_back(self, batch: np.ndarray) -> None:
        """Let the neighbours of new rows link to them, and prune those without room."""
        has = np.arange(ROOM) < self.used[batch, None]
        sources = np.repeat(batch, self.used[batch])
        targets = self.links[batch][has]
        apart = self.vectors[sources] - self.vectors[targets]
        order = np.lexsort((np.einsum("nd,nd->n", apart, apart), targets))
        sources, targets = sources[order], targets[order]
        starts = np.flatnonzero(np.r_[True, targets[1:] != targets[:-1]]) if len(targets) else np.zeros(0, int)
        counts = np.diff(np.r_[starts, len(targets)])
        rank = np.arange(len(targets)) - np.repeat(starts, counts)
        place = self.used[targets] + rank
        fits = np.repeat(self.used[targets[starts]] + counts <= ROOM, counts)
        self.links[targets[fits], place[fits]] = sources[fits]
        self.used[targets[starts]] += np.where(fits[starts], counts, 0).astype(np.int32)
        full = targets[starts[~fits[starts]]]
        if not len(full):
            return
        # The nearest new rows compete with the links that a full row has.
        near = np.repeat(full[:, None], 2 * ROOM, axis=1).astype(np.int32)
        near[:, :ROOM] = self.links[full]
        late = ~fits & (rank < ROOM)
        near[np.searchsorted(full, targets[late]), ROOM + rank[late]] = sources[late]
        for first in range(0, len(full), 2 * TOGETHER):
            part, some = full[first:first + 2 * TOGETHER], near[first:first + 2 * TOGETHER]
            distances = self._distances(self.vectors[part], some) + self.norms[part, None]
            distances[some == part[:, None]] = np.inf
            order = np.argsort(distances, axis=1)[:, :ROOM + LINKS // 2]
            self.links[part], self.used[part] = self._pruned(
                part, np.take_along_axis(some, order, 1), np.take_along_axis(distances, order, 1))

    def nearest(self, queries: np.ndarray, count: int, beam: int) -> np.ndarray:
        """The ``count`` rows found nearest to each query, as row numbers of the given vectors; -1 for none."""
        found = np.full((len(queries), count), -1)
        for first in range(0, len(queries), TOGETHER):
            rows, distances = self._search(queries[first:first + TOGETHER].astype(np.float32), max(beam, count))
            found[first:first + TOGETHER] = np.where(np.isfinite(distances), self.order[rows], -1)[:, :count]
        return found
