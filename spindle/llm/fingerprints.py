"""Document fingerprints that survive insertions, deletions and moved text.

A gear hash over the last 16 bytes decides where a text is cut, so an edit
moves only the cuts near it. Cutting is normalised: below the usual chunk size
the hash must meet a strict condition, above it an easy one, which keeps chunk
lengths close together. The fingerprint is the set of chunk digests with their
lengths; likeness is the share of the smaller document's length that lies in
chunks both have.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spindle.llm.words import _BYTES, _EXACT, range_hash, slices, text_bytes

SHORTEST, USUAL, LONGEST = 16, 48, 256  # bytes
STRICT, EASY = np.uint16(0xFE00), np.uint16(0xF000)
_GEAR = (_EXACT >> np.uint64(48)).astype(np.uint16)


def gear_hashes(raw: np.ndarray) -> np.ndarray:
    """Gear hash of the 16 bytes that end at each position."""
    value, width = _GEAR[raw], 1
    while width < 16:
        value[width:] += value[:-width] << np.uint16(width)
        width *= 2
    return value


def chunk_bounds(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every chunk of the texts in ``raw``, with the end of the last, and chunks per text."""
    value = gear_hashes(raw)
    strict = (np.flatnonzero((value & STRICT) == 0) + 1).tolist()
    easy = (np.flatnonzero((value & EASY) == 0) + 1).tolist()
    strict.append(len(raw) + LONGEST)
    easy.append(len(raw) + LONGEST)
    starts, counts = [], []
    for at, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        before = len(starts)
        while at < end:
            starts.append(at)
            cut = strict[bisect_left(strict, at + SHORTEST)]
            if cut >= at + USUAL:
                cut = min(easy[bisect_left(easy, at + USUAL)], at + LONGEST)
            at = min(cut, end)
        counts.append(len(starts) - before)
    return np.array([*starts, len(raw)], np.int64), np.array(counts, np.int64)


def chunk_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest and length of every chunk of all texts, and where each text's chunks begin."""
    raw, bounds = text_bytes(texts)
    starts, counts = chunk_bounds(raw, bounds)
    digests = range_hash(_EXACT[raw], starts[:-1], starts[1:], _BYTES)
    return digests, np.diff(starts), np.concatenate([[0], np.cumsum(counts)])


def likeness(one: dict[int, int], other: dict[int, int]) -> float:
    """Shared chunk length over the smaller total length; 1 for two empty texts, 0 for one."""
    if not one or not other:
        return float(len(one) == len(other))
    shared = sum(one[d] for d in one.keys() & other.keys())
    return shared / min(sum(one.values()), sum(other.values()))


def fingerprint_text(chunks: dict[int, int]) -> str:
    """A chunk set as text: ``digest:length`` in hexadecimal, in digest order."""
    return " ".join([f"{digest:016x}:{chunks[digest]:x}" for digest in sorted(chunks)])


def _fingerprints(columns: Sequence[str], compare: Sequence[tuple[str, str]], keep: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, columns[0]):
                sets = {}
                for column in columns:
                    digests, lengths, first = chunk_digests(part.column(column))
                    digests, lengths, first = digests.tolist(), lengths.tolist(), first.tolist()
                    sets[column] = [dict(zip(digests[a:b], lengths[a:b])) for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep),
                     *(pa.array(map(fingerprint_text, sets[c]), pa.string()) for c in columns),
                     *(pa.array(map(likeness, sets[a], sets[b]), pa.float64()) for a, b in compare)],
                    [*keep, *(f"{c}_fingerprint" for c in columns), *(f"{a}_{b}_likeness" for a, b in compare)])
    return run


def fingerprint(df: DataFrame, columns: Sequence[str] = ("text",),
                compare: Sequence[tuple[str, str]] = (), keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Fingerprint the text ``columns`` of each row and compare the named pairs of them.

    Returns the ``keep`` columns, ``<column>_fingerprint`` for each column and
    ``<a>_<b>_likeness`` (0 to 1) for each pair. A null text is empty and has the
    empty fingerprint. Equal texts have equal fingerprints. Other columns are
    dropped, so their names do not matter.
    """
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema)
    added = [f"`{c}_fingerprint` string" for c in columns] + [f"`{a}_{b}_likeness` double" for a, b in compare]
    return df.select(*dict.fromkeys([*keep, *columns])).mapInArrow(
        _fingerprints(list(columns), list(compare), list(keep)), ", ".join([kept, *added]))
