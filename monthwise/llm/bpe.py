"""Byte-pair encoding over a trie of distinct words, and its decoding.

For a fixed merge list the encoding of a prefix ends in one certain token, and the rest of it is the
encoding of the shorter prefix before that token. So each trie node needs only its last token, found
among the tokens that end there; words that share a prefix share its states.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import batched

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthwise.llm.batches import release_memory, slices

CACHED_WORDS = 400_000
TRIE_WORDS = 20_000
#: Texts that become Python words at once.
SLICE_BYTES = 1 << 20


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


#: Characters outside scripts that have been complete for long. Versions of Unicode may differ on whether they are letters.
RECENT = re.compile(
    "[^\x00-\u0377\u037a-\u037f\u0384-\u038a\u038c\u038e-\u03a1\u03a3-\u052f\u1e00-\u1eff\u2010-\u2027\u2030-\u205e\u20a0-\u20bf"
    "\u3041-\u3096\u30a1-\u30ff\u4e00-\u9ffc\uac00-\ud7a3\U0001f300-\U0001f5ff]"
)


class WordCodec:
    """Encodes and decodes texts with the vocabulary, merges and word rules of a tokenizer file.

    Takes lower-casing, byte-level BPE files with an end-of-word suffix; ``spec`` is the file's text.
    """

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        self.pairs = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(self.pairs)}
        self.made = {"".join(pair): rank for rank, pair in reversed([*enumerate(self.pairs)])}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.names = {i: t for t, i in (self.vocab | self.special).items()}
        self.reach: dict[str, int] = {}
        for token in self.vocab:  # how long tokens get that end in the same two letters
            body, end = (token[: -len(self.end)], self.end) if self.end and token.endswith(self.end) else (token, "")
            self.reach[body[-2:] + end] = max(len(body), self.reach.get(body[-2:] + end, 1))
        self.rules = {name: data[name] for name in ("normalizer", "pre_tokenizer")}
        self.pattern = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\t-\r\x85\p{Z}"))
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.letters = byte_letters()
        self.cached: dict[str, bytes] = {}
        self.own, self.edge = lru_cache(maxsize=None)(self._own), lru_cache(maxsize=None)(self._edge)
        self.follows = lru_cache(maxsize=200_000)(self._follows)

    def _merged(self, symbols: list[str]) -> list[str]:
        """Plain merging, lowest rank first, for the few symbols of one or two tokens."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)))
            if rank == len(self.ranks):
                break
            symbols[at : at + 2] = ["".join(symbols[at : at + 2])]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        if self.end and token.endswith(self.end):
            body = token[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(token)

    def _own(self, token: str) -> bool:
        """Whether merging a token's letters gives the token back."""
        return self._merged(self._symbols(token)) == [token]

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at the token's left (0) or right (1) edge while it is merged.

        Each part comes with the rank of the merge that ends it; the whole token is never ended.
        """
        parts, until = [(token, len(self.ranks))], 0
        while token in self.made:
            until = self.made[token]
            token = self.pairs[until][side]
            parts.append((token, until))
        return parts

    def _follows(self, before: str, token: str) -> bool:
        """Whether merging leaves the two tokens side by side; ``before`` is empty at a word's start.

        They are joined if parts at their common border can merge before either is merged away from it;
        of equal merges the left one comes first.
        """
        if not self.own(token):
            return False
        for y, y_until in self.edge(token, 0) if before else ():
            for x, x_until in self.edge(before, 1):
                rank = self.ranks.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def _last(self, path: str, states: list[str], end: str) -> str:
        """Last token of the encoding of ``path``; ``states`` holds that of each shorter prefix."""
        for size in range(min(self.reach.get(path[-2:] + end, 1), len(path)), 0, -1):
            token = path[-size:] + end
            if token in self.vocab and self.follows(states[-size], token):
                return token
        raise ValueError(f"the vocabulary lacks the letter {path[-1]!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct words, spelled in byte letters; sorted, so that words of one prefix share a trie."""
        found: dict[str, bytes] = {}
        for part in batched(sorted(words), TRIE_WORDS):
            found |= self._walk(part)
        return found

    def _walk(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of a bounded number of words by one depth-first walk over their trie."""
        trie: dict = {}
        for word in words:
            node = trie
            for letter in word:
                if letter in node:
                    node = node[letter]
                else:
                    node[letter] = node = {}
            node[""] = None
        found: dict[str, bytes] = {}
        states, path = [""], ""
        stack = [("", trie)]
        while stack:
            path, node = stack.pop()
            if path:
                del states[len(path) :]
                if "" in node:
                    found[path] = self._ids(self._last(path, states, self.end), len(path), states)
                    if len(node) == 1:
                        continue
                states.append(self._last(path, states, ""))
            stack += [(path + letter, child) for letter, child in node.items() if letter]
        return found

    def _ids(self, last: str, length: int, states: list[str]) -> bytes:
        """Ids from the last token of a word back to its first."""
        ids, at = [self.vocab[last]], length - len(last) + len(self.end)
        while at:
            token = states[at]
            ids.append(self.vocab[token])
            at -= len(token)
        return array("I", ids[::-1]).tobytes()

    @cached_property
    def library(self) -> Tokenizer:
        """The tokenizers library with the file's rules for normalizing and parting texts, but no model."""
        return Tokenizer.from_str(json.dumps({"version": "1.0", "added_tokens": [], "model": {"type": "WordLevel", "vocab": {"": 0}, "unk_token": ""}, **self.rules}))

    def _words(self, text: str) -> list[str]:
        if not text.isascii() and RECENT.search(text):
            text = self.library.normalizer.normalize_str(text)
            return [text[start:end] for _, (start, end) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.pattern.findall(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; a missing text has none."""
        parts = []
        for text in texts:
            pieces = self.split_special.split(text or "") if self.split_special else [text or ""]
            parts.append([piece if i % 2 else self._words(piece) for i, piece in enumerate(pieces)])
        words = set().union(*(piece for text in parts for piece in text if isinstance(piece, list)))
        if len(self.cached) > CACHED_WORDS:  # words that are still in use stay
            self.cached = {word: self.cached[word] for word in words & self.cached.keys()}
        new = {word for word in words if word not in self.cached}
        letters = {word: word.encode().decode("latin-1").translate(self.letters) for word in new}
        ids = self.encode_words(letters.values())
        self.cached |= {word: ids[spelled] for word, spelled in letters.items()}
        get = self.cached.__getitem__
        return [
            b"".join([b"".join(map(get, piece)) if isinstance(piece, list) else self.special[piece].to_bytes(4, "little") for piece in text])
            for text in parts
        ]

    def decode(self, ids: bytes) -> str:
        """Text of little-endian 32-bit ids; without a decoder in the file, tokens are joined by spaces."""
        return " ".join(map(self.names.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def codec(spec: str) -> WordCodec:
    """One codec for each tokenizer file in a task, with the words it has seen."""
    return WordCodec(spec)


def _release() -> None:
    """Give back the memory of codecs and batches; a reused worker would keep it through later jobs."""
    codec.cache_clear()
    release_memory()


def encoded(docs: DataFrame, spec: str, decode: bool = False) -> DataFrame:
    """Token ids of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id`` and ``ids``, the ids as little-endian unsigned 32-bit integers. Empty and NULL texts
    have no ids; repeated rows and NULL ids stay. Strings of special tokens in a text become their ids.
    With ``decode``, ``decoded`` is the text of these ids, made in the same step.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            ids = codec(spec).encode(part.column("text").to_pylist())
            columns = {"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array(map(codec(spec).decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)
        _release()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id bigint, ids binary" + ", decoded string" * decode
    )


def decoded(ids: DataFrame, spec: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the text of each row's ids; NULL ids decode to an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "ids", SLICE_BYTES):
            texts = [codec(spec).decode(x or b"") for x in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])
        _release()

    return ids.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, decoded string")
