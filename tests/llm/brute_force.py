"""Plain single-process versions of the corpus operators, for comparison on small inputs.

Each takes rows of (doc_id, text) and returns {doc_id: values}.
"""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import tiktoken
import xxhash
from tokenizers import Tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def token_digests(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    found = {}
    for doc, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        found[doc] = (len(ids), digest(" ".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False)))
    return found


def single_word_scores(rows):
    texts = {doc: [*WORD.findall((text or "").translate(SMALL)), None] for doc, text in rows}
    held_out = {doc: zlib.crc32(str(doc).encode()) % 7 == 2 for doc in texts}
    counts = Counter(word for doc, words in texts.items() if not held_out[doc] for word in words)
    n, v = counts.total(), len(counts)
    return {doc: (held_out[doc], len(words), sum(counts[word] > 0 for word in words), n,
                  round(sum(math.log10((counts[word] + 1) / (n + v + 1)) for word in words), 6))
            for doc, words in texts.items()}


def measurements(rows):
    found = {}
    for doc, text in rows:
        text = text or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {at for i, window in enumerate(windows) if counts[window] > 1 for at in range(i, i + 8)}
        found[doc] = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
                      len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    return found


def license_phrases(rows):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    found = {}
    for doc, text in rows:
        words = PLAIN_WORD.findall((text or "").translate(SMALL))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        found[doc] = (len(words), len(places), min(starts, default=None), max(starts, default=None),
                      ",".join(sorted({label for _, label in places})))
    return found


def shared_lines_removed(rows):
    def key(line):
        return line.strip(" \t\n\r\x0b\x0c").translate(SMALL)

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    found = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines
                if len(key(line)) < 40 or len(holders[key(line)]) < 5 or doc == max(holders[key(line)])]
        found[doc] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    return found


def repeats_removed(rows, window=13):
    texts = {doc: WORD.findall(text or "") for doc, text in rows}
    first = {}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - window + 1):
            first.setdefault(tuple(texts[doc][i:i + window]), doc)
    found = {}
    for doc, words in texts.items():
        gone = {at for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < doc
                for at in range(i, i + window)}
        found[doc] = (len(words), len(gone), digest(" ".join(word for i, word in enumerate(words) if i not in gone)))
    return found


def near_copies(rows, radius=2):
    prints = {}
    for doc, text in rows:
        words = WORD.findall((text or "").translate(SMALL))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        prints[doc] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    distinct = defaultdict(list)
    for doc, value in prints.items():
        distinct[value].append(doc)
    component = {}
    for value in sorted(distinct, key=lambda v: min(distinct[v])):
        if value in component:
            continue
        component[value], queue = min(distinct[value]), [value]
        while queue:
            at = queue.pop()
            for other in distinct:
                if other not in component and (at ^ other).bit_count() <= radius:
                    component[other] = component[value]
                    queue.append(other)
    return {doc: (f"{value:016x}", component[value]) for doc, value in prints.items()}


def sampled(rows, target):
    """Weight, score and rank by single words; a tenth of the texts with twenty words or more is drawn."""
    words = {doc: PLAIN_WORD.findall((text or "").translate(SMALL)) for doc, text in rows}
    bucket = lambda word: zlib.crc32(word.encode()) % 10_000
    here = Counter(bucket(word) for text in words.values() for word in text)
    there = Counter(bucket(word) for text in target for word in PLAIN_WORD.findall((text or "").translate(SMALL)))
    gain = lambda b: math.floor(1000 * math.log(
        (there[b] + 1) * (here.total() + 10_000) / ((here[b] + 1) * (there.total() + 10_000))))
    weight = {doc: sum(gain(bucket(word)) for word in text) for doc, text in words.items()}
    share = {doc: (int(digest(f"2024:{doc}")[:8], 16) + 0.5) / 4294967296 for doc in words}
    score = {doc: weight[doc] + math.floor(-1000 * math.log(-math.log(share[doc]))) for doc in words}
    long = sorted((doc for doc in words if len(words[doc]) >= 20), key=lambda doc: (-score[doc], doc))
    rank = {doc: i for i, doc in enumerate(long[:len(long) // 10], 1)}
    return {doc: (len(words[doc]), weight[doc], score[doc], rank.get(doc)) for doc in words}


def periodic_runs(words):
    """(start, length, period) of every run, by trying each period in turn."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [i >= period and words[i] == words[i - period] for i in range(len(words))] + [False]
        for i in range(period, len(words)):
            if same[i] and not (same[i - 1] and i > period):
                start, length = i - period, same.index(False, i) - i + period
                if length >= max(12, 2 * period):
                    found.setdefault((start, length), period)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def without_repetitions(words):
    gone = {i for start, length, period in periodic_runs(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def byte_token_digests(rows):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoding = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    found = {}
    for doc, text in rows:
        ids = encoding.encode_ordinary(text or "")
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        found[doc] = (len(ids), sha256(packed).hexdigest(), digest(text or ""))
    return found
