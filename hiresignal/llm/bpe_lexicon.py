"""Byte-pair encoding and decoding with a word lexicon held as a minimal acyclic transducer.

Most words of a corpus are few and frequent.  They are compiled, with the ids they encode to, into an
automaton that shares equal suffixes.  Workers map it into memory, so that all workers of a machine read
the same pages.  A word outside the lexicon is merged pair by pair, exactly as the vocabulary's merge
list says.  The ids are those of the ``tokenizers`` library for the same file, without added special
tokens; special tokens spelled out in a text are recognised, as that library does.

A null text counts as empty: no ids, and empty text when decoded.
"""

from __future__ import annotations

import json
import mmap
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from hiresignal.llm.texts import identified, lists, map_batches

# Chunks remembered by a worker between texts, to bound its memory.
MEMO_CHUNKS = 500_000
# Words longer than this are not worth remembering.
MEMO_LENGTH = 64
ENCODED = "doc_id long, text_id long, ids array<int>"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if printable in Latin-1, else from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """A ``tokenizers`` BPE file whose words end in a suffix: its ids, its split rule and its merges."""

    def __init__(self, rules: str):
        parsed = json.loads(rules)
        split, byte_level = parsed["pre_tokenizer"]["pretokenizers"]
        known = (parsed["model"]["type"], split["type"], byte_level["type"], parsed["decoder"],
                 [step["type"] for step in parsed["normalizer"]["normalizers"]])
        if known != ("BPE", "Split", "ByteLevel", None, ["NFC", "Replace", "Lowercase"]):
            raise ValueError("only lower-casing BPE vocabularies with word ends are supported")
        self.rules, self.ids, self.pattern = rules, parsed["model"]["vocab"], split["pattern"]["Regex"]
        self.suffix = parsed["model"]["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.model = Tokenizer.from_str(rules).model

    def __reduce__(self):
        return Vocabulary, (self.rules,)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def merge(self, word: str) -> list[int]:
        """Ids of one word in byte letters, merged pair by pair from its letters."""
        return [token.id for token in self.model.tokenize(word)]

    def whole_words(self) -> list[str]:
        """Words frequent enough to have a token of their own."""
        return [token[:-len(self.suffix)] for token in self.ids
                if token.endswith(self.suffix) and len(token) > len(self.suffix) and token not in self.special]


def compile_lexicon(entries: dict[str, list[int]]) -> bytes:
    """Minimal acyclic transducer from words to ids, as one block of bytes.

    Words are added in sorted order; once a branch can no longer change, its end is replaced by an equal
    state seen before.  Each arc holds how many words sort before those it leads to, so the arcs on a
    word's path add up to its rank, which finds its ids.
    """
    words = sorted((word.encode(), ids) for word, ids in entries.items() if word)
    states: dict[tuple, int] = {}
    table: list[tuple] = []  # for each state: its arcs, whether it ends a word, and the words from it on

    def close(arcs: list[tuple[int, int]], final: bool) -> int:
        key = (tuple(arcs), final)
        if key not in states:
            states[key] = len(table)
            table.append((*key, final + sum(table[to][2] for _, to in arcs)))
        return states[key]

    path: list[tuple[list, bool]] = [([], False)]  # open states along the last word
    last = b""
    for word, _ in [*words, (b"", None)]:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        while len(path) > shared + 1:
            state = close(*path.pop())
            path[-1][0].append((last[len(path) - 1], state))
        path += [([], False) for _ in word[shared:]]
        if word:
            path[-1] = (path[-1][0], True)
        last = word
    root = close(*path[0])

    first, letters, targets, skipped = [0], [], [], []
    for arcs, final, _ in table:
        before = int(final)
        first.append(first[-1] + len(arcs))
        for letter, to in arcs:
            letters.append(letter)
            targets.append(to)
            skipped.append(before)
            before += table[to][2]
    starts = np.cumsum([0, *(len(ids) for _, ids in words)])
    parts = [[root], first, letters, targets, skipped, [state[1] for state in table], starts,
             [i for _, ids in words for i in ids]]
    return np.array([len(part) for part in parts] + [x for part in parts for x in part], np.int64).tobytes()


class Lexicon:
    """A compiled lexicon, mapped into memory from an unnamed file."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            numbers = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)).cast("q")
        ends = [8, *(8 + int(n) for n in np.cumsum(numbers[:8]))]
        (self.root,), self.first, self.letters, self.targets, self.skipped, self.final, self.starts, self.ids = (
            numbers[a:b] for a, b in zip(ends, ends[1:]))

    def get(self, word: str) -> list[int] | None:
        state, rank = self.root, 0
        for letter in word.encode():
            end = self.first[state + 1]
            arc = bisect_left(self.letters, letter, self.first[state], end)
            if arc == end or self.letters[arc] != letter:
                return None
            state, rank = self.targets[arc], rank + self.skipped[arc]
        return list(self.ids[self.starts[rank]:self.starts[rank + 1]]) if self.final[state] else None


class Encoder(dict):
    """Encodes texts; as a dict, it remembers the packed ids of chunks between spaces."""

    def __init__(self, vocabulary: Vocabulary, lexicon: bytes):
        super().__init__()
        self.vocabulary, self.lexicon = vocabulary, Lexicon(lexicon)
        self.words = regex.compile(vocabulary.pattern)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
        self.letters = {b: letter for b, letter in enumerate(byte_letters()) if chr(b) != letter}

    def __missing__(self, chunk: str) -> bytes:
        ids: list[int] = []
        for piece in self.words.findall(chunk):
            word = piece.encode().decode("latin-1").translate(self.letters)
            ids += self.lexicon.get(word) or self.vocabulary.merge(word)
        packed = np.array(ids, np.int32).tobytes()
        if len(chunk) <= MEMO_LENGTH:
            if len(self) >= MEMO_CHUNKS:
                self.clear()
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed 32-bit integers."""
        parts = self.special.split(text) if "<" in text and self.vocabulary.special else [text]
        packed = []
        for i, part in enumerate(parts):
            if i % 2:
                packed.append(np.int32(self.vocabulary.special[part]).tobytes())
            elif part:
                # The library lower-cases letter by letter: a capital sigma never becomes a final one.
                plain = normalize("NFC", part).replace("Σ", "σ").lower().replace("\n", " ")
                packed += map(self.__getitem__, plain.split(" "))
        return b"".join(packed)


# The encoder that this worker uses, by the call that made it.
_encoders: dict[str, Encoder] = {}


def encoding(spark: SparkSession, tokenizer_file: str, frequent_words: Iterable[str] = ()) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Replaces the texts of a batch by their ids.

    The lexicon holds every word that has a token of its own, and ``frequent_words`` (lower case) beside
    them.  It only saves time: ids are the same with any lexicon.  Vocabulary and lexicon are broadcast;
    their size is that of the tokenizer file, whatever the corpus holds.
    """
    vocabulary = Vocabulary.from_file(tokenizer_file)
    letters = byte_letters()
    words = {*vocabulary.whole_words(), *("".join(letters[b] for b in word.encode()) for word in frequent_words)}
    shared = spark.sparkContext.broadcast(
        (vocabulary, compile_lexicon({word: vocabulary.merge(word) for word in words if word})))
    key = uuid.uuid4().hex

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = _encoders.get(key)
        if encoder is None:
            _encoders.clear()
            encoder = _encoders[key] = Encoder(*shared.value)
        packed = [encoder.encode(text.decode()) for text in batch["text"].to_pylist()]
        ids = lists(np.frombuffer(b"".join(packed), np.int32), [len(p) // 4 for p in packed])
        return pa.record_batch({"doc_id": batch["doc_id"], "text_id": batch["text_id"], "ids": ids})

    return encode


def decoding(spark: SparkSession, tokenizer_file: str) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Adds the column ``decoded`` to a batch with ``ids``."""
    vocabulary = Vocabulary.from_file(tokenizer_file)
    names = {i: token for token, i in vocabulary.ids.items()} | {i: token for token, i in vocabulary.special.items()}
    shared = spark.sparkContext.broadcast([names.get(i) for i in range(max(names) + 1)])

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = pa.array(shared.value, pa.string())
        ids = batch["ids"]
        spelled = pa.ListArray.from_arrays(
            pc.subtract(ids.offsets, ids.offsets[0]), tokens.take(ids.flatten()))
        text = pc.binary_join(spelled, " ")
        return pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "decoded"])

    return decode


def encode_texts(docs: DataFrame, tokenizer_file: str, frequent_words: Iterable[str] = ()) -> DataFrame:
    """doc_id, text_id and the ids of each whole text; ``frequent_words`` are as in ``encoding``."""
    return map_batches(identified(docs), encoding(docs.sparkSession, tokenizer_file, frequent_words), ENCODED, rows=500)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the tokens of ``ids``, joined by one space.

    Null where an id is not in the vocabulary.
    """
    schema = StructType([*encoded.schema.fields, StructField("decoded", StringType())])
    return map_batches(encoded, decoding(encoded.sparkSession, tokenizer_file), schema, rows=500)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """As ``decode_ids`` of ``encode_texts``, in one Python worker for each task instead of two."""
    encode, decode = encoding(docs.sparkSession, tokenizer_file), decoding(docs.sparkSession, tokenizer_file)
    return map_batches(identified(docs), lambda batch: decode(encode(batch)), f"{ENCODED}, decoded string", rows=500)
