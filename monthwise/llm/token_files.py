"""Training sequences in Arrow files: the token ids of a corpus as one stream, cut into rows of equal length.

A file holds record batches of fixed-size lists, so any sequence is found by its number and read in place, without
decoding. Documents follow each other by ascending id, each closed by an end id. Every row names the documents that end in
it, so that whole documents can be read back as well.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthwise.llm.batches import slices
from monthwise.llm.bpe import byte_letters
from monthwise.llm.files import storage
from monthwise.session import cut_lineage

LENGTH = 2048
BATCH = 256
SLICE_BYTES = 4 << 20
CACHED_WORDS = 1_000_000
SPACE = ord(" ")
ENDED = pa.list_(pa.struct([("doc_id", pa.int64()), ("end", pa.int32())]))


class WordCache:
    """Encodes texts with the ``tokenizers`` library, each distinct word once.

    Takes byte-level files. They never join what stands before a space to what follows it, so a text can be cut
    at every space that ends a word. New words are cut once more, before signs that follow a Latin letter or digit and
    after line ends, where such files begin a new token as well. A part of letters only goes straight to the library's model.
    """

    CUT = re.compile(r"(?<=\S)(?= )")
    INNER = re.compile(r"(?<=[0-9A-Za-zÀ-ÖØ-öø-ɏ])(?=[!-&(-/:-@\[-`}~\n])|(?<=\S\n)(?=\S)")
    LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

    def __init__(self, spec: str):
        rule = json.loads(spec)["pre_tokenizer"]
        if rule["type"] != "ByteLevel" or rule["add_prefix_space"] or not rule.get("use_regex", True):
            raise ValueError("the tokenizer file must be byte-level, split words and add no space to a text")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for every core
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.dtype = np.dtype("<u2" if max(self.tokenizer.get_vocab().values()) < 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        for token in self.tokenizer.get_added_tokens_decoder().values():
            if len(self.INNER.split(token.content)) > 1 or " " in token.content or token.lstrip or token.rstrip or token.single_word:
                raise ValueError(f"the special token {token.content!r} depends on the text around it")
        self.cached: dict[str, bytes] = {}
        self.spaced: dict[str, bytes | None] = {}  # by the word after a space; None where white space follows it

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as ``dtype``; a missing text has none."""
        parts = [(text or "").split(" ") for text in texts]
        words = set().union(*parts)
        if len(self.spaced) + len(self.cached) > CACHED_WORDS:  # words that are still in use stay
            self.spaced, self.cached = {word: self.spaced[word] for word in words if word in self.spaced}, {}
        cut = {}
        for word in words:
            if word in self.spaced:
                continue
            if self.LETTERS.fullmatch(word):
                self.spaced[word] = self._modelled(f" {word}")
            elif not word or word[-1].isspace():
                self.spaced[word] = None
            else:
                cut[word] = self.INNER.split(f" {word}")
        self._learn(set().union(*cut.values()))
        self.spaced.update({word: b"".join(map(self.cached.__getitem__, inner)) for word, inner in cut.items()})
        ids = self.spaced.__getitem__
        found = []
        for text, (first, *rest) in zip(texts, parts, strict=True):
            after = list(map(ids, rest))
            found.append(self._exact(text) if None in after else self._exact(first) + b"".join(after))
        return found

    def _exact(self, text: str) -> bytes:
        """Token ids of a text with white space before a space, where tokens do not begin at every space, or of any other."""
        inner = [part for word in self.CUT.split(text) for part in self.INNER.split(word)]
        self._learn(set(inner))
        return b"".join(map(self.cached.__getitem__, inner))

    def _modelled(self, word: str) -> bytes:
        """Ids of letters and perhaps a space before them, which are one word to the library."""
        spelled = word.replace(" ", self.letters[SPACE]) if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return array(self.code, [token.id for token in self.model.tokenize(spelled)]).tobytes()

    def _learn(self, parts: set[str]) -> None:
        others = []
        for part in parts:
            if part not in self.cached:
                if self.LETTERS.fullmatch(part):
                    self.cached[part] = self._modelled(part)
                else:
                    others.append(part)
        if others:
            for part, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
                self.cached[part] = array(self.code, found.ids).tobytes()


@lru_cache(maxsize=1)
def word_cache(spec: str) -> WordCache:
    """One cache in a Python worker."""
    return WordCache(spec)


def _batch(ids: np.ndarray, docs: list[int | None], ends: list[int], length: int) -> pa.RecordBatch:
    """A record batch of the stream ``ids``, in which documents end before the places ``ends``."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[: len(ids)] = ids
    last = np.array(ends, np.int64) - 1
    ended = pa.StructArray.from_arrays([pa.array(docs, pa.int64()), pa.array(last % length + 1, pa.int32())], ["doc_id", "end"])
    offsets = pa.array(np.searchsorted(last, np.arange(rows + 1) * length), pa.int32())
    columns = [
        pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
        pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(ids)), length),
        pa.ListArray.from_arrays(offsets, ended),
    ]
    return pa.RecordBatch.from_arrays(columns, schema=_schema(ids.dtype, length))


def _schema(dtype: np.dtype, length: int) -> pa.Schema:
    return pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length)), ("ended", ENDED)])


def write_sequences(docs: DataFrame, spec: str, folder: str, end_id: int = 0, length: int = LENGTH) -> DataFrame:
    """Write the tokens of all ``docs`` (``doc_id``, ``text``) to Arrow files below ``folder``; returns one row per file.

    A file row has ``file``, ``place`` (the files' order), ``documents`` and ``tokens``. Rows of a file are ``tokens`` and ``mask``, lists
    of ``length`` values, where the mask is false for the padding after a file's last token, and ``ended``, the documents that end
    in the row. NULL and empty texts are only an end id. Documents without an id come first, and repeated
    ids stay side by side. ``folder`` must be a URI or path that all executors share. Each attempt of a task writes a file
    of its own, and only files of finished attempts are returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, (store, root) = word_cache(spec), storage(folder)
        part = next((x for x in batches if x.num_rows), None)
        if part is None:
            return
        end, size = np.array([end_id], cache.dtype).tobytes(), cache.dtype.itemsize
        store.create_dir(root, recursive=True)
        name, documents, tokens = f"{uuid.uuid4().hex}.arrow", 0, 0
        with store.open_output_stream(f"{root}/{name}") as sink, pa.ipc.new_file(sink, _schema(cache.dtype, length)) as out:
            held, ids, ends = bytearray(), [], []

            def flush(until: int) -> None:
                """Write the first ``until`` tokens of those held and the documents that end in them."""
                done = sum(x <= until for x in ends)
                out.write_batch(_batch(np.frombuffer(bytes(held[: until * size]), cache.dtype), ids[:done], ends[:done], length))
                del held[: until * size], ids[:done], ends[:done]
                ends[:] = [x - until for x in ends]

            while part is not None:
                for piece in slices(iter([part]), "text", SLICE_BYTES):
                    for doc, found in zip(piece.column("doc_id").to_pylist(), cache.encode(piece.column("text").to_pylist()), strict=True):
                        held += found + end
                        ids.append(doc)
                        ends.append(len(held) // size)
                        documents, tokens = documents + 1, tokens + len(found) // size + 1
                        while len(held) >= BATCH * length * size:
                            flush(BATCH * length)
                part = next(batches, None)
            if held:
                flush(len(held) // size)
        row = {"file": [f"{folder.rstrip('/')}/{name}"], "place": [TaskContext.get().partitionId()], "documents": [documents], "tokens": [tokens]}
        yield pa.RecordBatch.from_pydict(row, pa.schema([("file", pa.string()), ("place", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return cut_lineage(ordered.mapInArrow(run, "file string, place int, documents bigint, tokens bigint"))


def open_sequences(file: str) -> pa.ipc.RecordBatchFileReader:
    """A token file for random access: batch ``i // 256`` holds sequence ``i``. Local files are mapped, not read."""
    store, path = storage(file)
    return pa.ipc.open_file(pa.memory_map(path) if store.type_name == "local" else store.open_input_file(path))


def file_documents(file: str) -> Iterator[tuple[int | None, int, bytes]]:
    """Id, first place in the file and token ids (little-endian, 32 bits) of every document of a token file."""
    reader, held, start = open_sequences(file), [], 0
    for number in range(reader.num_record_batches):
        batch = reader.get_batch(number)
        tokens, ended = batch.column("tokens").flatten().to_numpy(), batch.column("ended")
        length, at = batch.schema.field("tokens").type.list_size, 0
        rows = np.repeat(np.arange(batch.num_rows), np.diff(ended.offsets.to_numpy()))
        docs, ends = ended.flatten().flatten()
        for doc, end in zip(docs.to_pylist(), (rows * length + ends.to_numpy()).tolist(), strict=True):
            found = b"".join([*held, tokens[at:end].astype("<u4").tobytes()])
            yield doc, start, found
            held, at, start = [], end, start + len(found) // 4
        held.append(tokens[at:].astype("<u4").tobytes())


def read_documents(files: DataFrame) -> DataFrame:
    """Every document of the token files that ``write_sequences`` returned.

    Returns ``doc_id``, ``start`` (tokens of all documents before it) and ``ids``, its token ids with the end id as little-endian
    unsigned 32-bit integers. Where files begin is summed over one short row per file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

        for file, before in (x for batch in batches for x in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            rows, size = [], 0
            for doc, start, ids in file_documents(file):
                rows.append((doc, before + start, ids))
                size += len(ids)
                if size > SLICE_BYTES:
                    yield packed(rows)
                    rows, size = [], 0
            if rows:
                yield packed(rows)

    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.count())).mapInArrow(run, "doc_id bigint, start bigint, ids binary")
