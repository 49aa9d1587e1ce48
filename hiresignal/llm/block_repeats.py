"""Removal of passages that already stand in an earlier document, word for word.

Each text is cut into blocks of words that do not overlap; these are the anchors.  Every rolling window of one
block's length, in every text, probes them.  A block is about half as long as the shortest repeat, so each repeat
holds a whole block of the document it was taken from.  Around every hit the match is extended: windows of the
full length that hold the hit are compared across all texts, and those found in an earlier document make up the
maximal repeats.

Windows are judged on the texts as given, not on what is left of them.  Rows without an id come before all others.
Rows that share an id do not repeat each other.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hiresignal.llm.chunks import Words, chunked, contains, n_parts, numbers, part_bounds

FIRST = -1 << 63


def split_words(table: pa.Table) -> list[list[bytes]]:
    return [text.split() for text in table["text"].to_pylist()]


def ids_of(table: pa.Table) -> np.ndarray:
    return np.array([FIRST if i is None else i for i in table["doc_id"].to_pylist()], np.int64)


def earliest(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the smallest id of each, and for each key given its place among them."""
    distinct, which = np.unique(keys, return_inverse=True)
    smallest = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(smallest, which, ids)
    return distinct, smallest, which


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """doc_id, text_id, n_words, n_removed and ``kept``, the remaining words joined by spaces, for every document.

    A word goes if it lies in ``window`` consecutive words that also stand in a document with a smaller id.  A null
    text has no words.
    """
    parts, block = n_parts(docs), (window + 1) // 2
    texts = chunked(docs)

    def probe(table: pa.Table) -> pa.Table:
        """The chunk's blocks and its other windows of that length, by 32 bits beside those that name the part.

        A part holds few enough blocks for these to tell them apart nearly always; a chance hit is found out when it
        is extended.
        """
        words = Words(split_words(table))
        starts, keys = words.windows(block)
        blocks = np.unique(keys[words.place[starts] % block == 0])
        others = np.unique(keys)
        others = others[~contains(blocks, others)]
        rows = [(table["chunk"][0].as_py(), part, *(short(keys[a:b]).tobytes() for keys, a, b in (
            (blocks, *blocks_at), (others, *others_at)))) for part, (blocks_at, others_at) in enumerate(zip(
                pairwise(part_bounds(blocks, parts)), pairwise(part_bounds(others, parts))))]
        return pa.table(dict(zip(("chunk", "part", "blocks", "others"), zip(*rows))))

    def hits(table: pa.Table) -> pa.Table:
        """For each chunk, those of its windows that are a block somewhere and stand in more than one chunk."""
        blocks = np.unique(np.concatenate(numbers(table["blocks"], np.uint32)))
        held = [np.unique(np.concatenate(pair)) for pair in zip(
            numbers(table["blocks"], np.uint32), numbers(table["others"], np.uint32))]
        held = [keys[contains(blocks, keys)] for keys in held]
        keys, chunks = np.unique(np.concatenate(held), return_counts=True)
        shared = keys[chunks > 1]
        return pa.table({"chunk": table["chunk"], "part": table["part"],
                         "anchors": [keys[contains(shared, keys)].tobytes() for keys in held]})

    def extend(table: pa.Table, anchors: pa.Table) -> pa.Table:
        """The chunk's full windows that hold an anchor, each with the smallest id it stands in."""
        if not table.num_rows:
            return ASKED.empty_table()
        words = Words(split_words(table))
        starts, keys = words.windows(block)
        order = np.argsort(keys)
        bounds = part_bounds(keys[order], parts)
        anchored = np.zeros(len(words.hashes) + 1, np.int64)
        for part, found in zip(anchors["part"].to_pylist(), numbers(anchors["anchors"], np.uint32)):
            own = order[bounds[part]:bounds[part + 1]]
            anchored[starts[own[contains(found, short(keys[own]))]] + 1] = 1
        before = np.cumsum(anchored)
        starts, keys = words.windows(window)
        near = before[starts + window - block + 1] > before[starts]
        keys, smallest, _ = earliest(keys[near], ids_of(table)[words.row[starts[near]]])
        rows = [(table["chunk"][0].as_py(), part, keys[a:b].tobytes(), smallest[a:b].tobytes())
                for part, (a, b) in enumerate(pairwise(part_bounds(keys, parts))) if b > a]
        return pa.table(list(map(pa.array, zip(*rows))), schema=ASKED) if rows else ASKED.empty_table()

    def compare(table: pa.Table) -> pa.Table:
        """For each chunk, its windows that stand in a document of another chunk before any of its own."""
        asked, ids = numbers(table["keys"]), numbers(table["ids"], np.int64)
        _, smallest, which = earliest(np.concatenate(asked), np.concatenate(ids))
        later = np.split(smallest[which] < np.concatenate(ids), np.cumsum([len(a) for a in asked])[:-1])
        return pa.table({"chunk": table["chunk"], "keys": [a[found].tobytes() for a, found in zip(asked, later)]})

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        if not table.num_rows:
            return KEPT.empty_table()
        texts = split_words(table)
        words, ids = Words(texts), ids_of(table)
        starts, keys = words.windows(window)
        own = ids[words.row[starts]]
        _, smallest, which = earliest(keys, own)
        elsewhere = np.sort(np.concatenate([np.empty(0, np.uint64), *numbers(repeats["keys"])]))
        repeated = starts[(smallest[which] < own) | contains(elsewhere, keys)]
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edges, repeated, 1)
        np.add.at(edges, repeated + window, -1)
        stays = np.split(np.cumsum(edges[:-1]) == 0, np.cumsum(words.lengths)[:-1])
        kept = [b" ".join(text if keep.all() else [text[i] for i in np.flatnonzero(keep)]) for text, keep in zip(texts, stays)]
        return pa.table({"doc_id": table["doc_id"], "text_id": table["text_id"], "n_words": words.lengths,
                         "n_removed": [int((~keep).sum()) for keep in stays],
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    by_chunk = texts.groupBy("chunk")
    anchors = (by_chunk.applyInArrow(probe, "chunk long, part long, blocks binary, others binary")
               .groupBy("part").applyInArrow(hits, "chunk long, part long, anchors binary"))
    repeats = (by_chunk.cogroup(anchors.groupBy("chunk")).applyInArrow(extend, "chunk long, part long, keys binary, ids binary")
               .groupBy("part").applyInArrow(compare, "chunk long, keys binary"))
    return by_chunk.cogroup(repeats.groupBy("chunk")).applyInArrow(
        cut, "doc_id long, text_id long, n_words long, n_removed long, kept string")


def short(keys: np.ndarray) -> np.ndarray:
    """The lowest 32 bits of keys; the highest name the part."""
    return keys.astype(np.uint32)


ASKED = pa.schema([("chunk", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("ids", pa.binary())])
KEPT = pa.schema([("doc_id", pa.int64()), ("text_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                  ("kept", pa.string())])
