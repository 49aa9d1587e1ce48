"""Byte-level byte-pair encoding with the ``tiktoken`` library, and decoding to the very bytes of the text.

The library splits a text into matches of a pattern and merges the bytes of each match by the ranks in a local file.
Its pattern engine keeps a stack that grows with a run of white space, and gives up on very long ones.  So long texts
are first cut where a match must end anyway: before white space that follows anything else.  A run of white space too
long for the engine is one match by itself, but for its last character, which belongs to the word after it.

Ids are kept as little-endian unsigned 32-bit numbers in one binary value for each text, the form in which token
files are stored.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from hiresignal.llm.texts import identified, map_batches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space in the sense of the pattern.
WHITE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# Characters that the library gets at once, and the shortest run of white space that it gets by itself.
CUT_AFTER, LONG_SPACE = 100_000, 50_000
WORD_END = re.compile(f"(?<!{WHITE}){WHITE}")
LONG_SPACES = re.compile(f"(?<!{WHITE}){WHITE}{{{LONG_SPACE},}}")


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """The file's tokens with their ids; each line holds a token in base 64 and its rank."""
    with open(rank_file, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


def safe_cuts(text: str) -> Iterator[tuple[str, bool]]:
    """Parts of ``text`` that can be encoded one by one, and whether a part is a single match of the pattern."""
    def cut(start: int, end: int) -> Iterator[tuple[str, bool]]:
        while end - start > CUT_AFTER and (word_end := WORD_END.search(text, start + CUT_AFTER, end)):
            yield text[start:word_end.start()], False
            start = word_end.start()
        yield text[start:end], False

    start = 0
    for spaces in LONG_SPACES.finditer(text):
        yield from cut(start, spaces.start())
        start = spaces.end() - (spaces.end() < len(text))
        yield text[spaces.start():start], True
    yield from cut(start, len(text))


class ByteEncoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.by_pattern = tiktoken.Encoding("by-pattern", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.as_one = tiktoken.Encoding("as-one", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed 32-bit integers."""
        parts = safe_cuts(text) if len(text) > LONG_SPACE else [(text, False)]
        return b"".join((self.as_one if one else self.by_pattern).encode_to_numpy(part, disallowed_special=())
                        .astype("<u4").tobytes() for part, one in parts)


# The encoder that this worker uses, by the call that made it.
_encoders: dict[str, ByteEncoder] = {}


def encode_bytes(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, text_id and the packed ids of each whole text.

    A null or empty text has no ids.  Repeated rows are encoded each; columns other than doc_id and text are dropped.
    The ranks are broadcast; their size is that of the file, whatever the corpus holds.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    key = uuid.uuid4().hex

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = ByteEncoder(shared.value)
        packed = [_encoders[key].encode(text.decode("utf-8", "replace")) for text in batch["text"].to_pylist()]
        return pa.record_batch({"doc_id": batch["doc_id"], "text_id": batch["text_id"], "ids": pa.array(packed, pa.binary())})

    return map_batches(identified(docs), encode, "doc_id long, text_id long, ids binary", rows=200)


def decode_bytes(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes of the tokens of ``ids``, laid end to end.

    Null ids stay null.  An id that the file doesn't hold is an error.
    """
    ranks = read_ranks(rank_file)
    names = dict(zip(ranks.values(), ranks))
    shared = encoded.sparkSession.sparkContext.broadcast([names.get(i) for i in range(max(names) + 1)])

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = shared.value
        texts = [None if ids is None else b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                 for ids in batch["ids"].to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])
    return map_batches(encoded, decode, schema, rows=200)
