"""Byte-level BPE through tables of distinct words.

Each Python worker splits its documents into words with array operations, encodes every
distinct word once, and joins the ids back by word position. Decoding looks every id up in
the table of pieces.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tickwright.llm.common import load
from tickwright.llm.hashing import mix

VOCABULARY = "byte_bpe_50k.json"
BLOCK_CHARS = 1 << 20
# A word table starts afresh beyond this many words, which bounds its memory.
MAX_WORDS = 1_000_000
OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    classes = np.zeros(0x110000, dtype=np.uint8)
    everything = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(0x110000))
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        classes[[m.start() for m in regex.finditer(pattern, everything)]] = kind
    classes[0x1C:0x20] = OTHER  # separators that only Python counts as white space
    return classes


def word_starts(codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where words begin, by the split rule of byte-level BPE; texts begin at ``edges``.

    Runs of letters, of numbers and of other signs are words and take one preceding blank
    with them; English contractions are words; of white space before a word, the last
    character stands alone or goes with the word.
    """
    n = len(codes)
    kind = character_classes()[codes]
    starts = np.zeros(n + 1, dtype=bool)
    starts[edges] = True
    new_text = starts.copy()
    starts[1:n] |= kind[1:] != kind[:-1]
    solid = kind != SPACE
    # A blank right before a word belongs to it; other white space before a word stands alone.
    before = np.flatnonzero(solid[1:] & ~solid[:-1] & ~new_text[1:n])
    starts[before] = True
    blanks = before[codes[before] == 0x20]
    starts[blanks + 1] = False
    # Contractions: a lone apostrophe that begins a word, followed by one of the endings.
    quotes = np.flatnonzero((codes == 0x27) & starts[:n])
    text_end = np.append(edges, n)
    for at in quotes.tolist():
        end = int(text_end[np.searchsorted(text_end, at, side="right")])
        tail = codes[at + 1 : min(at + 3, end)].tolist()
        for ending in CONTRACTIONS:
            if tail[: len(ending)] == [ord(c) for c in ending]:
                starts[at + 1] = False
                starts[at + 1 + len(ending)] = True
                break
    starts[n] = True
    return np.flatnonzero(starts)


class WordTableEncoder:
    """Encodes and decodes blocks of texts with one vocabulary file of the tokenizers library."""

    def __init__(self, vocabulary: str):
        data = json.loads(vocabulary)
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        # Byte-level vocabularies write each byte as one printable character.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        pieces = {i: bytes(byte_of[c] for c in piece) for piece, i in data["model"]["vocab"].items()}
        pieces |= {i: content.encode() for content, i in self.special.items()}
        self.pieces = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.numbers = [str(i) for i in range(len(self.pieces))]
        self._forget()

    def _forget(self) -> None:
        """Start an empty table of distinct words: sorted keys, and where each word's ids stand."""
        self.keys, self.at, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode new distinct words and add them to the table."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        order = np.argsort(all_keys := np.concatenate((self.keys, keys)))
        self.at = np.concatenate((self.at, len(self.ids) + np.cumsum(sizes) - sizes))[order]
        self.sizes = np.concatenate((self.sizes, sizes))[order]
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(encoded), np.int32, int(sizes.sum()))))
        self.keys = all_keys[order]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text, special tokens in a text included."""
        # A text is cut where a special token stands; those tokens are put back at the end.
        parts, owners = [], []
        for row, text in enumerate(texts):
            at = 0
            for hit in self.special_pattern.finditer(text) if "<" in text else ():
                parts += [text[at : hit.start()], self.special[hit.group()]]
                owners += [row, row]
                at = hit.end()
            parts.append(text[at:])
            owners.append(row)
        plain = [p if isinstance(p, str) else "" for p in parts]
        lengths = np.fromiter(map(len, plain), np.int64, len(plain))
        codes = np.frombuffer("".join(plain).encode("utf-32-le"), dtype=np.uint32)
        edges = np.cumsum(lengths) - lengths
        ids, ranges = self._encode_words("".join(plain), codes, edges)
        out: list[list] = [[] for _ in texts]
        for part, owner, a, b in zip(parts, owners, ranges[:-1], ranges[1:], strict=True):
            out[owner].append(ids[a:b] if isinstance(part, str) else np.array([part], dtype=ids.dtype))
        return [x[0] if len(x) == 1 else np.concatenate(x) for x in out]

    def _encode_words(self, joined: str, codes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(len(edges) + 1, np.int64)
        bounds = word_starts(codes, edges[edges < len(codes)])
        starts, ends = bounds[:-1], bounds[1:]
        powers = np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(len(codes), _STEP))))
        inverse = np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(len(codes), _BACK))))
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
        keys = mix((sums[ends] - sums[starts]) * inverse[starts])
        distinct, first, word_of = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) > MAX_WORDS:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.keys, assume_unique=True))
        at = first[new]
        self._learn(distinct[new], [joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        row = np.searchsorted(self.keys, distinct)[word_of]
        counts = self.sizes[row]
        word_end = np.cumsum(counts)
        ids = self.ids[np.repeat(self.at[row] - (word_end - counts), counts) + np.arange(int(counts.sum()))]
        token_at = np.concatenate(([0], word_end))
        return ids, token_at[np.searchsorted(starts, np.append(edges, len(codes)))]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a token sequence; bytes that are not UTF-8 become U+FFFD."""
        return b"".join([self.pieces[i] for i in ids.tolist()]).decode("utf-8", "replace")

    def listed(self, ids: np.ndarray) -> str:
        """The decimal ids, joined by commas."""
        return ",".join(map(self.numbers.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> WordTableEncoder:
    """One encoder per Python worker, so that its word table serves all tasks the worker runs."""
    return WordTableEncoder(vocabulary)


def _blocks(texts: list[str]):
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_CHARS or i == len(texts) - 1:
            yield start, texts[start : i + 1]
            start, size = i + 1, 0


def _run(docs: DataFrame, vocabulary: str, row, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def apply(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = worker_encoder(shared.value)
        for pdf in batches:
            texts = [t or "" for t in pdf["text"]]
            rows = [row(encoder, ids) for _, block in _blocks(texts) for ids in encoder.encode(block)]
            out = pd.DataFrame(rows, columns=["a", "b", "c"][: len(rows[0])] if rows else None)
            yield pd.concat([pdf[["doc_id"]].reset_index(drop=True), out], axis=1).set_axis([c.split()[0] for c in schema.split(", ")], axis=1)

    return docs.select("doc_id", "text").mapInPandas(apply, schema)


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's text; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids) of every row; a null text has no tokens."""
    return _run(docs, vocabulary, lambda _, ids: (ids,), "doc_id long, ids array<int>")


def tokenize_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids, text) of every row, with the text decoded from its own tokens."""
    return _run(docs, vocabulary, lambda e, ids: (ids, e.decode(ids)), "doc_id long, ids array<int>, text string")


def round_trip_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, text) with the text decoded from its own tokens."""
    return _run(docs, vocabulary, lambda e, ids: (len(ids), e.decode(ids)), "doc_id long, n_tokens long, text string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""

    def digests(encoder: WordTableEncoder, ids: np.ndarray):
        return len(ids), hashlib.sha256(encoder.listed(ids).encode()).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest()

    return _run(load(spark, data_dir, "documents"), read_vocabulary(), digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
