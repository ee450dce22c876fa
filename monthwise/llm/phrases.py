"""Collocations: phrases whose words stand together more often than their parts would by chance.

Phrases are counted as stripes. A stripe belongs to a prefix and counts its next words; the stripe of the empty prefix
counts single words. Tasks fill stripes from blocks of text, and equal prefixes are merged word by word; the stripe of a
very frequent prefix is spread over many tasks. A longer phrase is only counted where both phrases that are one word shorter are
frequent, which a bit table of fixed size tells. The merged stripes then hold all that scores need: the counts
of phrases and of their parts, and the longer phrases around each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.batches import slices
from monthwise.session import cut_lineage

BLOCK_BYTES = 8 << 20
TABLE_BITS = 26
PARTS = 64
HOT = 1000
SPACE, BREAK = 0x20, 0x0A
#: Lower-cases ASCII letters and leaves one byte each for white space and for what ends a piece of text.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of a block: their places in the ``names`` of distinct words, and the piece and language of each."""

    names: pa.Array
    ids: np.ndarray
    pieces: np.ndarray
    langs: np.ndarray


def blocks(texts: list[bytes | None], langs: np.ndarray) -> Iterator[Words]:
    """The words of the texts in blocks that end with a piece, so that no phrase is cut."""
    data = b"\n".join([t or b"" for t in texts]).translate(LETTERS)
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    start = 0
    while start < len(data):
        end = data.find(b"\n", start + BLOCK_BYTES) + 1 or len(data)
        chunk = np.frombuffer(data, np.uint8, end - start, start)
        letter = (chunk != SPACE) & (chunk != BREAK)
        edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(last - first)]).astype(np.int64)
        names = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(chunk[letter])]).dictionary_encode()
        pieces = np.searchsorted(np.flatnonzero(chunk == BREAK), first)
        yield Words(names.dictionary, names.indices.to_numpy().astype(np.int64), pieces, langs[np.searchsorted(ends, first + start, side="right")])
        start = end


def hashes(words: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(x) for x in words.to_pylist()], np.uint64)


def marks(langs: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """The places of phrases in the bit table, from the hashes of their languages and of their first, second ... words."""
    found = langs
    for word in words:
        found = ((found ^ (found >> np.uint64(29))) * MIX) ^ word
    return (((found ^ (found >> np.uint64(32))) * MIX) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _joined(values: pa.Array, groups: np.ndarray, separator: str) -> pa.Array:
    """The strings of each group in one; groups are runs that begin at the given places."""
    offsets = pa.array(np.append(groups, len(values)), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), separator)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    return np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)])


def _packed(sizes: range, shorter: int, frequent: bytes | None, hot: np.ndarray, groups: int):
    """Counts phrases of ``sizes`` words in blocks of text and packs them into stripes.

    ``frequent`` is the bit table of phrases of ``shorter`` words; only phrases made of these are counted. A row holds the stripes
    of one group, one a line: the language, the prefix, its next words and their counts. A prefix belongs to one group, unless
    its first ``shorter`` words are ``hot``: then its next words are dealt over all.
    """

    def stripes_of(words: Words, size: int, known: np.ndarray | None, hashed: np.ndarray, langs: pa.DictionaryArray, lang_hashes: np.ndarray):
        at = np.arange(len(words.ids) - size + 1)
        if known is not None and len(at):
            inside = words.pieces[: len(at)] == words.pieces[size - 1 :]
            for i in range(size - shorter + 1):
                inside &= known[i : i + len(at)]
            at = np.flatnonzero(inside)
        if not len(at):
            return
        codes = words.langs[at].astype(np.int64)
        for i in range(size):
            prefixes = codes
            codes, distinct = pd.factorize(codes * len(words.names) + words.ids[at + i])
        counts, place, prefix = np.bincount(codes), np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64)
        place[codes], prefix[codes] = at, prefixes
        word = lambda i: hashed[words.ids[place + i]]
        lang = lang_hashes[words.langs[place]]
        mark = marks(lang, [word(i) for i in range(size - 1)])
        spread = np.isin(marks(lang, [word(i) for i in range(shorter)]), hot) if size > 1 else True
        group = ((mark.astype(np.uint64) ^ np.where(spread, word(size - 1), 0)) * MIX >> np.uint64(32)) % np.uint64(groups)
        order = np.lexsort((prefix, words.langs[place], group))
        place, prefix, group, counts = place[order], prefix[order], group[order], counts[order]
        lang = words.langs[place]
        spell = lambda where: words.names.take(pa.array(words.ids[where])).cast(pa.large_string()).cast(pa.string())
        lines = _runs(group, lang, prefix)
        names = pa.array([quote(x, safe="") for x in langs.dictionary.to_pylist()], pa.string()).take(pa.array(lang[lines]))
        first = pc.binary_join_element_wise(*[spell(place[lines] + i) for i in range(size - 1)], " ") if size > 1 else pa.array([""] * len(lines))
        packed = pc.binary_join_element_wise(names, first, _joined(spell(place + size - 1), lines, " "), _joined(pa.array(counts).cast(pa.string()), lines, " "), "\t")
        rows = _runs(group[lines])
        yield pa.RecordBatch.from_arrays([pa.array(group[lines][rows].astype(np.int32)), _joined(packed, rows, "\n")], PACKED_NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(frequent, np.uint8) if frequent else None
        for part in slices(batches, "text", BLOCK_BYTES):
            langs = part.column("lang").dictionary_encode()
            lang_hashes = hashes(langs.dictionary.cast(pa.binary()))
            for words in blocks(part.column("text").to_pylist(), langs.indices.to_numpy()):
                hashed, known = hashes(words.names), None
                if table is not None:
                    n = max(0, len(words.ids) - shorter + 1)
                    mark = marks(lang_hashes[words.langs[:n]], [hashed[words.ids[i : i + n]] for i in range(shorter)])
                    known = (table[mark >> 3] >> (mark & 7)) & 1 == 1
                for size in sizes:
                    yield from stripes_of(words, size, known, hashed, langs, lang_hashes)
                if 1 in sizes:  # the empty phrase counts all words
                    sizes_of = zip(langs.dictionary.to_pylist(), np.bincount(words.langs, minlength=len(langs.dictionary)).tolist(), strict=True)
                    group = (lang_hashes % np.uint64(groups)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(group), pa.array([f"{quote(x, safe='')}\t\t\t{n}" for x, n in sizes_of], pa.string())], PACKED_NAMES)

    return run


PACKED_NAMES = ["part", "stripes"]


def _cells(stripes: str) -> Column:
    """Language, prefix, next word and count of every cell of packed stripes."""
    lines = F.transform(F.split(stripes, "\n"), lambda line: F.split(line, "\t"))
    cells = lambda s: F.zip_with(
        F.split(s[2], " "), F.split(s[3], " "), lambda word, n: F.struct(s[0].alias("lang"), s[1].alias("prefix"), word.alias("next"), n.alias("n"))
    )
    return F.flatten(F.transform(lines, cells))


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place in the bit table of every phrase; all of a batch's phrases are equally long."""
    for batch in batches:
        if batch.num_rows:
            words = pc.split_pattern(batch.column("phrase"), " ")
            columns = hashes(words.flatten()).reshape(batch.num_rows, -1).T
            yield pa.RecordBatch.from_arrays([pa.array(marks(hashes(batch.column("lang").cast(pa.binary())), list(columns))), batch.column("f")], ["mark", "f"])


def _bit_table(marked: DataFrame) -> bytes:
    """The bit table of the phrases with these marks: 8 MB, however many they are."""
    place = F.col("mark") + 1
    parts = marked.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = bytearray(1 << (TABLE_BITS - 3))
    for row in parts.toLocalIterator():
        start = (row["part"] - 1) * len(row["bits"])
        table[start : start + len(row["bits"])] = row["bits"]
    return bytes(table)


def stripes(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """Merged stripes of all prefixes of fewer than ``longest`` words.

    Returns ``lang``, ``prefix``, ``next``, ``size`` (words of the phrase that both form) and its count ``f``, for phrases found
    ``least`` times or more. The row with neither prefix nor next word counts all words of the language. Phrases of one, two
    and three words take a scan each, all longer ones together another.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").cast("binary").alias("text"))
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found, frequent, hot = [], None, np.zeros(0, np.int64)
    for sizes in (range(1, 2), range(2, 3), range(3, 4), range(4, longest + 1)):
        if sizes.start > longest:
            break
        striped = texts.mapInArrow(_packed(sizes, sizes.start - 1, frequent, hot, groups), "part int, stripes string").repartitionById(groups, "part")
        counted = (
            striped.select("part", F.inline(_cells("stripes")))
            .groupBy("part", "lang", "prefix", "next").agg(F.sum(F.col("n").cast("bigint")).alias("f")).where((F.col("f") >= least) | (F.col("next") == ""))
        )
        phrase = F.ltrim(F.concat_ws(" ", "prefix", "next"))
        cells = cut_lineage(
            counted.select(F.url_decode("lang").alias("lang"), F.nullif("prefix", F.lit("")).alias("prefix"), F.nullif("next", F.lit("")).alias("next"), phrase.alias("phrase"), "f")
            .withColumn("size", F.when(F.col("next").isNotNull(), F.size(F.split("phrase", " "))).otherwise(0))
        )
        found.append(cells.select("lang", "prefix", "next", "size", "f"))
        if sizes.start == 1:
            total = cells.where("next IS NULL").agg(F.sum("f")).first()[0] or 0
        if sizes.stop <= longest and sizes.start < 4:
            marked = cells.where("next IS NOT NULL").select("lang", "phrase", "f").mapInArrow(_marked, "mark bigint, f bigint")
            frequent = _bit_table(marked)
            # No more than HOT phrases of a length can each begin at one in HOT words.
            hot = np.array([r["mark"] for r in marked.where(F.col("f") * HOT > total).collect()], np.int64)
    return reduce(DataFrame.unionByName, found)


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, absorbed: int = 100) -> DataFrame:
    """The ``top`` collocations of every language.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored, a NULL language is ``und``. ASCII letters are lower-cased,
    ``.,;:!?`` and line ends part pieces, and spaces and tabs part words. Phrases of 2 to ``longest`` words found ``least`` times or
    more, overlaps included, are cut in two where ``1000 a n / (l r)`` is smallest: ``a``, ``l`` and ``r`` count the phrase and its
    two parts, ``n`` all words. Phrases inside a longer one with ``absorbed`` percent of their count are left out. The score is
    rounded down after exact arithmetic; more frequent phrases come first among equal scores, then smaller ones in
    byte order. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. NULL and empty texts have no words,
    and repeated rows count again.
    """
    cells = stripes(docs, least, longest)
    phrases = cells.select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), "size", "f")
    known = phrases.where("size > 1")
    after_first = F.regexp_extract("phrase", "^[^ ]* (.*)$", 1)
    longer = known.where("size > 2")
    around = (
        cells.where("size > 2").select("lang", F.col("prefix").alias("phrase"), "f")
        .unionByName(longer.select("lang", after_first.alias("phrase"), "f")).groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    )
    left = known.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("f"), F.lit(True)))

    words, k = F.split("phrase", " "), F.col("k")
    cuts = left.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "k", F.array_join(F.slice(words, F.lit(1), k), " ").alias("first"),
        F.array_join(F.slice(words, k + 1, F.col("size")), " ").alias("rest"),
    )
    part = lambda name, count: phrases.where("phrase <> ''").select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    totals = phrases.where("phrase = ''").select("lang", F.col("f").alias("n"))
    counted = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    exact = "CAST(CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(18, 0)) AS DECIMAL(38, 0)) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))"
    scored = counted.withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    rows = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # Each part of a language keeps its first rows before the few that are left are ranked together.
    first = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part_of).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
