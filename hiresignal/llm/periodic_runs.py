"""Stretches of text that repeat themselves with a fixed period, found with a sparse dynamic programme over lags.

Word i lies on the diagonal of lag d if word i - d is the same.  The match length of a lag grows by one with each
word that stays on its diagonal; where it ends at d or more, the stretch since its first earlier word has period d.
Most diagonals break off at once, so only those are held on which as many words match as a run of that lag needs:
words meet their earlier occurrences as windows, whose length doubles with the lags looked for.  A match length need
not be counted up word by word either: it is the distance from where a diagonal opens to where it closes.  Occurrences
that continue a diagonal are skipped in one step, so that a text of n words costs on the order of n log n even if it
holds one word alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hiresignal.llm.chunks import Words
from hiresignal.llm.texts import MIX, identified, map_batches

# A run has at least this many words, and at least twice its period.
SHORTEST = 12


def met_before(group: np.ndarray, place: np.ndarray, beside: np.ndarray, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and lags, from ``low`` to below ``high``, at which a window stood before with another word beside it.

    Windows are given in order of ``group``, which equal windows share, and ``place``.
    """
    first = np.searchsorted(group, group)
    changes = np.flatnonzero(np.diff(group, prepend=-1).astype(bool) | np.diff(beside, prepend=~beside[:1]).astype(bool))
    alike = np.repeat(changes, np.diff(changes, append=len(group)))  # where equal groups with equal words beside begin
    keys = group * (place.max() + 1) + place
    later = np.arange(len(group))
    earlier = np.searchsorted(keys, keys - low, "right") - 1
    while True:
        near = (earlier >= first[later]) & (place[later] - place[earlier] < high)
        later, earlier = later[near], earlier[near]
        if not len(later):
            return
        other = beside[later] != beside[earlier]
        yield place[later[other]], place[later[other]] - place[earlier[other]]
        earlier = np.where(other, earlier, alike[earlier]) - 1


def find_runs(words: Words) -> np.ndarray:
    """Start (over all texts), length and period of every run, by start and period."""
    n, size, low = len(words.hashes), SHORTEST // 2, 1
    # The word before each place and the one at it; 0 stands at the ends of texts.
    before = np.where(words.place > 0, np.roll(words.hashes, 1), 0).astype(np.uint64)
    after = np.append(words.hashes, np.uint64(0))
    ends = np.append(words.place == 0, True)
    place, keys = words.windows(size)
    keys = keys ^ (words.row[place].astype(np.uint64) * MIX)
    found = [np.empty((0, 3), np.int64)]
    while len(place):
        _, group, often = np.unique(keys, return_inverse=True, return_counts=True)
        again = often[group] > 1
        place, group = place[again], group[again]
        if not len(place):
            break
        order = np.lexsort((place, group))
        sides = [before[place], np.where(ends[place + size], np.uint64(0), after[place + size])]
        opened, closed = (np.concatenate([np.empty((0, 2), np.int64), *(np.column_stack([lag, at]) for at, lag in met_before(
            group[order], place[order], side[order], low, 2 * size))]) for side in sides)
        opened, closed = (events[np.lexsort(events.T[::-1])] for events in (opened, closed))
        lag, match = opened[:, 0], closed[:, 1] + size - opened[:, 1]
        enough = match >= np.maximum(lag, SHORTEST - lag)
        found.append(np.column_stack([opened[:, 1] - lag, match + lag, lag])[enough])
        # Windows of twice the size: those whose halves both occur again.
        groups = np.full(n + 1, -1)
        groups[place] = group
        second = groups[np.minimum(place + size, n)]
        whole = (second >= 0) & (words.row[place] == words.row[np.minimum(place + size, n - 1)])
        keys = group[whole] * (group.max() + 1) + second[whole]
        place, size, low = place[whole], 2 * size, 2 * size
    runs = np.concatenate(found)
    # A stretch also repeats with multiples of its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, text_id, n_words, ``runs`` and ``kept`` for every document.

    A run is a stretch of words that repeats with a period, its smallest, at least twice and over at least twelve words,
    and that no word beside it continues; ``runs`` holds start (words from 0), length and period of each, by start and
    period.  ``kept`` is the text without what a run repeats: its words beyond the first period, joined by spaces.  A
    null text has no words; repeated rows are each searched; columns other than doc_id and text are dropped.
    """
    def collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text.split() for text in batch["text"].to_pylist()]
        words = Words(texts)
        runs = find_runs(words)
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        stays = np.split(np.cumsum(edges[:-1]) == 0, np.cumsum(words.lengths)[:-1])
        kept = [b" ".join(text if keep.all() else [text[i] for i in np.flatnonzero(keep)]) for text, keep in zip(texts, stays)]
        per_text = np.bincount(words.row[runs[:, 0]], minlength=len(texts))
        columns = [pa.array(column) for column in (words.place[runs[:, 0]], runs[:, 1], runs[:, 2])]
        offsets = pa.array(np.cumsum([0, *per_text]), pa.int32())
        return pa.record_batch({
            "doc_id": batch["doc_id"], "text_id": batch["text_id"], "n_words": words.lengths,
            "runs": pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
            "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return map_batches(identified(docs), collapse, "doc_id long, text_id long, n_words long, "
                       "runs array<struct<start: long, length: long, period: long>>, kept string", rows=500)
