import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from monthwise.llm import token_files
from tests.llm.rows import odd_documents, prose

ODD = "aabbZéΣ \t\n\r\x0b\x1c\x85\xa0​　  '’s't1²Ⅷ#$!<>/w|中文🎉\U0001fae9͸Ᲊ"


@pytest.fixture(scope="module")
def spec():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def encoded(library, text):
    return [*library.encode(text or "", add_special_tokens=False).ids, 0]


def test_cached_words_equal_whole_texts(spec):
    draw, library, cache = random.Random(1), Tokenizer.from_str(spec), token_files.WordCache(spec)
    texts = ["".join(draw.choices(ODD, k=draw.randint(0, 40))) for _ in range(5000)]
    texts += ["a<|endoftext|> b <|endoftext|>", "I'll we've  don't   ", "", "   ", "a \n  b\n\n c", None, prose(5, 2000)]
    signs = [*"!#$&()*,-./:;<>?@[]^_`{|}~\n\r\t '", "'s", "'re", "'S", "\n\n", "...\n"]
    texts += ["".join(draw.choice([draw.choice(signs), draw.choice(["Hello", "it", "é", "ÀB", "12", "don", "ss", "×", "ª", "z"])]) for _ in range(30)) for _ in range(5000)]
    for text, ids in zip(texts, cache.encode(texts), strict=True):
        assert np.frombuffer(ids, cache.dtype).tolist() == encoded(library, text)[:-1]


def test_documents_come_back_in_order(spark, spec, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BATCH", 3)
    docs, library = odd_documents(spark), Tokenizer.from_str(spec)
    files = token_files.write_sequences(docs, spec, str(tmp_path), length=16)
    rows = sorted(token_files.read_documents(files).collect(), key=lambda r: r.start)
    expected = sorted(((r.doc_id, encoded(library, r.text)) for r in docs.collect()), key=lambda x: (x[0] is not None, x[0]))
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == expected
    assert [r.start for r in rows] == np.cumsum([0, *(len(ids) for _, ids in expected)])[:-1].tolist()
    assert files.selectExpr("sum(documents)", "sum(tokens)").first() == (len(expected), sum(len(ids) for _, ids in expected))


def test_sequences_are_read_in_place(spark, spec, tmp_path):
    docs = spark.createDataFrame([(i, prose(i, 3000)) for i in range(8)], "doc_id bigint, text string").coalesce(1)
    for row in token_files.write_sequences(docs, spec, str(tmp_path), length=64).collect():
        reader = token_files.open_sequences(row.file)
        tokens = np.concatenate([reader.get_batch(i).column("tokens").flatten().to_numpy(zero_copy_only=True) for i in range(reader.num_record_batches)])
        masks = [reader.get_batch(i).column("mask").flatten().to_numpy(zero_copy_only=False) for i in range(reader.num_record_batches)]
        assert len(tokens) % 64 == 0 and np.concatenate(masks).sum() == row.tokens
        assert tokens[: row.tokens].tolist() == [int(x) for _, _, ids in token_files.file_documents(row.file) for x in np.frombuffer(ids, "<u4")]


def test_an_empty_table(spark, spec, tmp_path):
    files = token_files.write_sequences(odd_documents(spark).limit(0), spec, str(tmp_path / "none"))
    assert token_files.read_documents(files).count() == 0
