import os
import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from monthwise.llm import bpe
from monthwise.llm.queries import tokenizer_spec
from tests.llm.rows import odd_documents

ODD = "aAbBzΣσςİıßÉéñ \t\n\r\x0b\x0c\x1c\x85\xa0​　'’1²Ⅷ#$!<>/w|中文🎉👩‍👩"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_equals_the_tokenizers_library(library):
    draw = random.Random(1)
    texts = ["".join(draw.choices(ODD, k=draw.randint(0, 60))) for _ in range(3000)]
    texts += ["".join(draw.choices("etaoinshrdlu", k=draw.randint(1, 25))) for _ in range(3000)]
    texts += ["a<|endoftext|>b <|startoftext|>", "I'll we've don't", "", "aaaaaaaaaaaaa", "ΟΔΟΣ", "</w>"]
    codec = bpe.WordCodec(tokenizer_spec())
    for ids, expected in zip(codec.encode(texts), library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids
        assert codec.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)


def test_characters_of_newer_unicode_versions(library):
    unknown = [chr(i) for i in range(0x110000) if unicodedata.category(chr(i)) == "Cn"][::97]
    texts = [f"aB{char}C d{char}{char} e" for char in unknown]
    codec = bpe.WordCodec(tokenizer_spec())
    for ids, expected in zip(codec.encode(texts), library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids


def test_bounded_tries_change_nothing(monkeypatch):
    words = [f"{a}{b}ing" for a in "abcdefgh" for b in ("st", "re", "oun", "x")]
    whole = bpe.WordCodec(tokenizer_spec()).encode_words(words)
    monkeypatch.setattr(bpe, "TRIE_WORDS", 3)
    assert bpe.WordCodec(tokenizer_spec()).encode_words(words) == whole


def test_documents_with_odd_rows(spark, library):
    docs, spec = odd_documents(spark), tokenizer_spec()
    rows = bpe.decoded(bpe.encoded(docs, spec), spec).collect()
    assert len(rows) == docs.count()
    assert sorted(map(str, rows)) == sorted(map(str, bpe.encoded(docs, spec, decode=True).collect()))
    expected = [library.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()]
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows) == sorted(expected)
    assert bpe.encoded(docs.limit(0), spec).count() == 0


def test_workers_forget_the_codec_after_a_job(spark):
    def kept(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [bpe.codec.cache_info().currsize] * batch.num_rows})

    bpe.encoded(odd_documents(spark).repartition(8), tokenizer_spec()).collect()
    assert {r.n for r in spark.range(0, 64, 1, 8).mapInArrow(kept, "n bigint").collect()} == {0}
