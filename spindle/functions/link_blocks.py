"""Rounds over a graph that is cut into blocks of nodes: each node's value follows from its neighbours' values."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Links(NamedTuple):
    """The nodes of a block with all their links, sorted by node.

    Two blocks agree, without saying so, on the order of the nodes that one has and the other is linked with.
    """

    node: np.ndarray
    begin: np.ndarray  # where each node's links begin, and where the last one's end
    near: np.ndarray  # the neighbour at each link, as a place among the block's distinct neighbours
    weight: np.ndarray
    heard: list[np.ndarray]  # by block, the places of its nodes among the neighbours
    told: list[np.ndarray]  # by block, the own nodes that it is linked with

    def total(self, per_link: np.ndarray) -> np.ndarray:
        """Sum per node over its links."""
        return np.add.reduceat(per_link, self.begin[:-1], dtype=np.result_type(per_link, np.int64))


def pack(n_blocks: int) -> Callable[[pa.Table], pa.Table]:
    """Turn the rows (block, node, other, w) of one block into one row with its ``Links``."""
    def run(rows: pa.Table) -> pa.Table:
        node, other, weight = (rows.column(c).to_numpy() for c in ("node", "other", "w"))
        order = np.argsort(node, kind="stable")
        node, begin, owner = np.unique(node[order], return_index=True, return_inverse=True)
        neighbours, near = np.unique(other[order], return_inverse=True)
        pairs = np.unique((other[order] % n_blocks) * len(node) + owner)
        cut = lambda by, what: [part.astype(np.int32) for part in np.split(what, np.searchsorted(by, np.arange(1, n_blocks)))]
        source = np.argsort(neighbours % n_blocks, kind="stable")
        links = (node, np.append(begin, len(order)), near.astype(np.int32), weight[order].astype(np.min_scalar_type(weight.max())),
                 cut((neighbours % n_blocks)[source], source), cut(pairs // len(node), pairs % len(node)))
        return pa.table({"block": rows.column("block")[:1], "links": pa.array([pickle.dumps(links)], pa.binary())})
    return run


def play_round(update: Callable) -> Callable[[Iterator], Iterator]:
    """One round of one block: take in what its neighbours told, then tell them which values changed.

    ``update(links, own, seen)`` gets the nodes' values (None at first) and those of their neighbours and returns
    the new ones, what to tell of them, which of them to tell, and how much has changed.
    """
    def run(records: Iterator) -> Iterator:
        block, links, own, seen, news = None, None, None, None, []
        for key, (kind, *data) in records:
            if kind == "links":
                block, links = key, Links(*data)
            elif kind == "values":
                own, seen, _ = data
            else:
                news.append(data)
        if links is None:
            return
        for source, which, values in news:
            if seen is None or seen.dtype != values.dtype:
                seen = np.zeros(sum(map(len, links.heard)), values.dtype)
            seen[links.heard[source][which]] = values
        own, tell, changed, change = update(links, own, seen)
        yield block, ("values", own, seen, change)
        for target, nodes in enumerate(links.told):
            which = np.flatnonzero(changed[nodes]).astype(np.int32)
            if len(which):
                yield target, ("news", block, slice(None) if len(which) == len(nodes) else which, tell[nodes[which]])
    return run


def lower_cores(links: Links, own: np.ndarray | None, seen: np.ndarray | None) -> tuple:
    """Lower each node to the greatest h for which h of its neighbours have h or more."""
    n = np.diff(links.begin)
    if own is None:
        return n.astype(np.int32), n.astype(np.int32), np.ones(len(n), bool), len(n)
    value = seen[links.near]
    falls = links.total(value >= np.repeat(own, n)) < own
    if falls.any():
        value, n = value[np.repeat(falls, n)], n[falls]
        begin = np.cumsum(n) - n
        value = -value[np.lexsort((-value, np.repeat(np.arange(len(n)), n)))]
        rank = np.arange(len(value)) - np.repeat(begin, n) + 1
        own = own.copy()
        own[falls] = np.add.reduceat(-value >= rank, begin, dtype=np.int32)
    return own, own, falls, int(falls.sum())


def pass_importance(base: float, damping: float, start: float) -> Callable:
    """Scores made of ``base`` and what neighbours pass on; ``start`` is the first score per weight of a node's links."""
    def update(links: Links, own: np.ndarray | None, seen: np.ndarray | None) -> tuple:
        total = links.total(links.weight)
        new = total * start if own is None else base + damping * links.total(links.weight * seen[links.near])
        change = 1.0 if own is None else float(np.max(np.abs(new - own) / new))
        return new, new / total, np.ones(len(new), bool), change
    return update


def node_values(records: Iterator) -> Iterator[tuple[bytes, bytes, bytes]]:
    """The nodes of a block, their numbers of links and their values."""
    found = {kind: data for _, (kind, *data) in records}
    if found:
        links = Links(*found["links"])
        yield tuple(a.tobytes() for a in (links.node, np.diff(links.begin).astype(np.int64), found["values"][0].astype(float)))


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from the rows of ``node_values``."""
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row[c], kind)) for c, kind in (
                ("node", np.int64), ("connections", np.int64), ("value", float))], ["node", "connections", "value"])
