"""A hierarchical navigable small-world graph in flat numpy arrays.

The vectors of a graph have equal length, so the largest inner product is the
smallest distance. Nodes are inserted and queries answered in batches: all of a
batch walk the graph together, one step at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class GraphRules:
    """``degree``: links of a node (twice as many on the lowest layer). Beams: candidates held in a walk."""

    degree: int = 16
    build_beam: int = 64
    search_beam: int = 160
    batch: int = 512


@dataclass
class Layer:
    """Nodes of a layer, and for each the positions of its neighbours in the layer (-1: none)."""

    nodes: np.ndarray
    neighbours: np.ndarray


def walk(queries: np.ndarray, vectors: np.ndarray, neighbours: np.ndarray, entries: np.ndarray, beam: int):
    """(positions, similarities) of the best ``beam`` nodes each query meets from its ``entries``, best first."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors) + 1), dtype=bool)
    seen[rows[:, None], entries] = True
    found = np.full((len(queries), beam), -1)
    score = np.full((len(queries), beam), -np.inf, dtype=np.float32)
    found[:, : entries.shape[1]] = entries
    score[:, : entries.shape[1]] = np.einsum("qd,qed->qe", queries, vectors[entries])
    done = found < 0
    while True:
        open_score = np.where(done, -np.inf, score)
        best = open_score.argmax(axis=1)
        active = np.flatnonzero(open_score[rows, best] > -np.inf)
        if not len(active):
            order = np.argsort(-score, axis=1, kind="stable")
            return np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
        done[active, best[active]] = True
        near = neighbours[found[active, best[active]]]
        new = ~seen[active[:, None], near] & (near >= 0)
        seen[active[:, None], near] = True
        near_score = np.einsum("qd,qed->qe", queries[active], vectors[near])
        all_score = np.concatenate([score[active], np.where(new, near_score, -np.inf)], axis=1)
        all_found = np.concatenate([found[active], np.where(new, near, -1)], axis=1)
        all_done = np.concatenate([done[active], ~new], axis=1)
        keep = np.argpartition(-all_score, beam - 1, axis=1)[:, :beam]
        found[active] = np.take_along_axis(all_found, keep, 1)
        score[active] = np.take_along_axis(all_score, keep, 1)
        done[active] = np.take_along_axis(all_done, keep, 1)


def choose(vectors: np.ndarray, candidates: np.ndarray, score: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` neighbours per row: near ones in different directions first, then the nearest others.

    A candidate that is closer to a chosen neighbour than to the node itself can
    be reached through that neighbour.
    """
    order = np.argsort(-score, axis=1, kind="stable")
    candidates, score = np.take_along_axis(candidates, order, 1), np.take_along_axis(score, order, 1)
    own = vectors[candidates]
    among = own @ own.transpose(0, 2, 1)
    chosen = np.zeros(candidates.shape, dtype=bool)
    valid = score > -np.inf
    for at in range(candidates.shape[1]):
        covered = (chosen[:, :at] & (among[:, at, :at] >= score[:, at, None])).any(axis=1)
        chosen[:, at] = valid[:, at] & ~covered & (chosen.sum(axis=1) < degree)
    rank = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :degree]
    kept = np.where(np.take_along_axis(valid, rank, 1), np.take_along_axis(candidates, rank, 1), -1)
    if kept.shape[1] < degree:
        kept = np.pad(kept, ((0, 0), (0, degree - kept.shape[1])), constant_values=-1)
    return kept


def _link_back(vectors: np.ndarray, neighbours: np.ndarray, nodes: np.ndarray) -> None:
    """Give the neighbours of new ``nodes`` links to them, and thin out lists that grow too long."""
    degree = neighbours.shape[1]
    source = np.repeat(nodes, degree)
    target = neighbours[nodes].ravel()
    source, target = source[target >= 0], target[target >= 0]
    closeness = np.einsum("nd,nd->n", vectors[source], vectors[target])
    order = np.lexsort((-closeness, target))
    source, target = source[order], target[order]
    touched, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    close = place < degree
    added = np.full((len(touched), degree), -1)
    added[np.repeat(np.arange(len(touched)), count)[close], place[close]] = source[close]
    for at in range(0, len(touched), 1024):
        part = touched[at : at + 1024]
        both = np.concatenate([neighbours[part], added[at : at + 1024]], axis=1)
        both.sort(axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        score = np.where(both >= 0, np.einsum("nd,ned->ne", vectors[part], vectors[both]), -np.inf)
        neighbours[part] = choose(vectors, both, score, degree)


def _descend(queries: np.ndarray, vectors: np.ndarray, layers: list[Layer], beam: int = 4) -> np.ndarray:
    """The node nearest to each query in the lowest of ``layers``, walking down from the top."""
    entry = np.zeros(len(queries), dtype=np.int64)
    for above, layer in zip([None, *layers], layers):
        if above is not None:
            entry = np.searchsorted(layer.nodes, above.nodes[entry])
        found, _ = walk(queries, vectors[layer.nodes], layer.neighbours, entry[:, None], beam)
        entry = found[:, 0]
    return layers[-1].nodes[entry]


def build(vectors: np.ndarray, rules: GraphRules) -> list[Layer]:
    """The layers of a graph over the rows of ``vectors``, the smallest first.

    Each layer holds about one in ``degree`` nodes of the layer below it.
    """
    chance = np.random.default_rng(len(vectors)).random(len(vectors))
    height = np.floor(-np.log(np.maximum(chance, 1e-12)) / np.log(rules.degree)).astype(int)
    layers: list[Layer] = []
    for level in range(height.max(), -1, -1):
        nodes = np.flatnonzero(height >= level)
        own = vectors[nodes]
        degree = rules.degree * (1 if level else 2)
        layer = Layer(nodes, np.full((len(nodes), degree), -1))
        start = 0
        while start < len(nodes):
            new = np.arange(start, min(len(nodes), start + rules.batch))
            # New nodes meet each other directly and the graph so far by walking it.
            score = own[new] @ own[new].T
            np.fill_diagonal(score, -np.inf)
            near = np.argsort(-score, axis=1)[:, : rules.build_beam // 2]
            score, near = np.take_along_axis(score, near, 1), new[near]
            if start:
                entry = np.searchsorted(nodes, _descend(own[new], vectors, layers)) if layers else new * 0
                entry = np.where(entry < start, entry, 0)
                old, old_score = walk(own[new], own[:start], layer.neighbours, entry[:, None], rules.build_beam)
                near, score = np.concatenate([near, old], axis=1), np.concatenate([score, old_score], axis=1)
            layer.neighbours[new] = choose(own, near, score, degree)
            _link_back(own, layer.neighbours, new)
            start = new[-1] + 1
        layers.append(layer)
    return layers


def search(queries: np.ndarray, vectors: np.ndarray, layers: list[Layer], rules: GraphRules, count: int):
    """(nodes, similarities) of the nearest nodes found per query, at least ``count`` if there are as many."""
    beam = max(rules.search_beam, 2 * count)
    if len(vectors) <= beam:
        every = np.broadcast_to(np.arange(len(vectors)), (len(queries), len(vectors)))
        return every, queries @ vectors.T
    entry = _descend(queries, vectors, layers[:-1]) if len(layers) > 1 else np.zeros(len(queries), dtype=np.int64)
    return walk(queries, vectors, layers[-1].neighbours, entry[:, None], beam)
