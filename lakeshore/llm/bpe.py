"""Byte-pair encoding and decoding with a published vocabulary.

The distinct new words of a batch are encoded together. Their symbols lie in one flat array; in each
round the lowest-ranked pair of every word is merged wherever it occurs in that word, and the ranks
of the new pairs are found by binary search over the sorted pair keys. A Python worker
keeps the ids of what it has met, and starts afresh when that store reaches KEPT_BYTES.

Vocabulary files of this kind (JSON of the `tokenizers` library: byte-level symbols, word ends
marked, texts in lower case) are read where the job starts and sent to the tasks."""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.texts import map_batches, slices

KEPT_BYTES = 48 << 20
_NONE = np.int64(1 << 40)
# str.split() also splits at these four, which the vocabulary's pattern takes as symbols
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WHOLE = regex.compile(r"\S+")
# letters and digits of Unicode 17 and later, in hexadecimal; the vocabulary's library (Unicode 16) takes them as symbols
_NEWER = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


# capital letters that Python's Unicode doesn't know yet: first, last, and the distance to their small letters
_CAPITALS = [(0x1C89, 0x1C89, 1), (0xA7CB, 0xA7CB, 0x264 - 0xA7CB), (0xA7CC, 0xA7CC, 1), (0xA7CE, 0xA7CE, 1), (0xA7D2, 0xA7D2, 1), (0xA7D4, 0xA7D4, 1),
             (0xA7DA, 0xA7DA, 1), (0xA7DC, 0xA7DC, 0x19B - 0xA7DC), (0x10D50, 0x10D65, 32), (0x16EA0, 0x16EB8, 27)]
_SMALL = {c: c + shift for first, last, shift in _CAPITALS for c in range(first, last + 1)} | {ord("Σ"): ord("σ")}


def split_pattern(pattern: str) -> regex.Pattern:
    """A vocabulary's split pattern, with letters, digits and symbols as in Unicode 16."""
    newer = "".join("-".join(f"\\U{int(end, 16):08X}" for end in part.split("-")) for part in _NEWER.split())
    for kind in ("L", "N"):
        pattern = pattern.replace(f"[\\p{{{kind}}}]", f"[[\\p{{{kind}}}]--[{newer}]]")
    return regex.compile(pattern.replace(r"[^\s\p{L}\p{N}]", rf"[[^\s\p{{L}}\p{{N}}]||[{newer}]]"), regex.V1)


class Vocabulary:
    """Ids, merges and split pattern of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids, end = dict(model["vocab"]), model["end_of_word_suffix"] or ""
        ids |= {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = np.empty(max(ids.values()) + 1, object)
        self.tokens[:] = ""
        for token, i in ids.items():
            self.tokens[i] = token
        symbols = byte_symbols()
        self.first = np.array([ids[s] for s in symbols], np.int64)
        self.last = np.array([ids[s + end] for s in symbols], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in pairs], np.int64)
        merged = np.array([ids[a + b.removesuffix(end) + (end if b.endswith(end) else "")] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order.astype(np.int64), merged
        made = dict(zip(merged.tolist(), range(len(pairs))))
        if any(max(made.get(ids[a], -1), made.get(ids[b], -1)) >= r for r, (a, b) in enumerate(pairs)):
            raise ValueError(f"{path}: a merge comes before one that it builds on")
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)


def encode_words(vocabulary: Vocabulary, words: list[str]) -> list[bytes]:
    """Ids of each word as unsigned 32-bit integers, by merge rounds over all words at once."""
    raw = [w.encode() for w in words]
    lengths = np.array([len(r) for r in raw], np.int64)
    if not len(lengths):
        return []
    data = np.frombuffer(b"".join(raw), np.uint8)
    symbols = vocabulary.first[data]
    ends = np.cumsum(lengths) - 1
    symbols[ends] = vocabulary.last[data[ends]]
    owner = np.repeat(np.arange(len(words)), lengths)
    ranks = np.full(len(symbols), _NONE)
    ranks[:-1] = np.where(owner[:-1] == owner[1:], vocabulary.pair_ranks(symbols[:-1], symbols[1:]), _NONE)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        sizes = np.diff(np.append(starts, len(owner)))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
        open_ = lowest < _NONE
        if not open_.all():
            done.append((owner[~open_], symbols[~open_]))
            owner, symbols, ranks, lowest = owner[open_], symbols[open_], ranks[open_], lowest[open_]
            if not len(symbols):
                break
        at = np.flatnonzero(ranks == lowest)
        # of overlapping pairs (a a a), every second one of a run merges, from the left
        run = np.flatnonzero(np.diff(at, prepend=-9) != 1)
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
        symbols[at] = vocabulary.merged[ranks[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        at = at - np.arange(len(at))
        owner, symbols, ranks = owner[keep], symbols[keep], ranks[keep]
        for left in (at, at[at > 0] - 1):
            right = np.minimum(left + 1, len(symbols) - 1)
            same = (owner[left] == owner[right]) & (right > left)
            ranks[left] = np.where(same, vocabulary.pair_ranks(symbols[left], symbols[right]), _NONE)
    owner = np.concatenate([o for o, _ in done])
    order = np.argsort(owner, kind="stable")
    ids = np.concatenate([s for _, s in done])[order].astype("<u4").tobytes()
    bounds = [0, *(4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()]
    return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


class Encoder:
    """Encodes and decodes texts; holds the pieces between white space met so far, with their ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.size = 0
        self.split = split_pattern(vocabulary.pattern)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.added)) + ")")

    def words(self, piece: str) -> list[str]:
        """Words of a piece in lower case, each character by itself; special tokens stay whole."""
        found: list[str] = []
        for part in self.special.split(piece) if "<|" in piece else [piece]:
            if part in self.vocabulary.added:
                found.append(part)
            else:
                if not part.isascii():
                    part = unicodedata.normalize("NFC", part).translate(_SMALL)
                found += self.split.findall(part.lower())
        return found

    def learn(self, pieces: list[str]) -> None:
        split = [self.words(p) for p in pieces]
        new = [w for w in set().union(*split) if w not in self.vocabulary.added]
        ids = dict(zip(new, encode_words(self.vocabulary, new)))
        ids |= {t: np.array([i], "<u4").tobytes() for t, i in self.vocabulary.added.items()}
        self.known.update((p, b"".join([ids[w] for w in words])) for p, words in zip(pieces, split))
        self.size += sum(map(len, pieces)) * 5 + 180 * len(pieces)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as unsigned 32-bit integers."""
        if self.size > KEPT_BYTES:
            self.known, self.size = {}, 0
        split = [_WHOLE.findall(t) if any(c in t for c in _SEPARATORS) else t.split() for t in texts]
        self.learn([p for p in set().union(*split) if p not in self.known])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4") for pieces in split]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own strings with a space between two; this vocabulary names no other decoder."""
        return " ".join(self.vocabulary.tokens[ids].tolist())


def vocabulary_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text",
                     keep_ids: bool = True) -> DataFrame:
    """Per row of `docs`: `key`, `n_tokens`, `ids` and `decoded`, or with `keep_ids=False` only digests.

    A null or empty text has no tokens. Rows are mapped one by one, so repeated rows give repeated
    rows, and columns beyond `key` and `text` are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(Vocabulary(path)))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value  # one for all tasks of a Python worker
        for batch in slices(batches):
            ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            decoded = (encoder.decode(i) for i in ids)
            found = [pa.array([len(i) for i in ids], pa.int64())]
            if keep_ids:
                found += [pa.array([i.astype(np.int64) for i in ids], pa.list_(pa.int64())), pa.array(list(decoded), pa.string())]
            else:
                found += [pa.array([hashlib.sha256(i.tobytes()).hexdigest() for i in ids], pa.string()),
                          pa.array([hashlib.sha256(d.encode()).hexdigest() for d in decoded], pa.string())]
            names = ["ids", "decoded"] if keep_ids else ["ids_sha256", "decoded_sha256"]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *found], ["key", "n_tokens", *names])

    columns = "ids array<bigint>, decoded string" if keep_ids else "ids_sha256 string, decoded_sha256 string"
    return map_batches(rows, run, f"key {kind}, n_tokens bigint, {columns}").withColumnRenamed("key", key)
