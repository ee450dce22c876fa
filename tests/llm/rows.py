"""Small document tables made up for the tests."""

from __future__ import annotations

import random

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, n: int) -> str:
    """Random words, different for each seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n))


def odd_documents(spark, extra: str = ""):
    """NULLs in every column, an empty text, a long one, repeated rows and columns with names that operators use."""
    rows = [
        (1, prose(1, 80), "en", "a", 1), (1, prose(1, 80), "en", "a", 1), (2, None, None, None, None), (3, "", "de", "b", 0),
        (4, " \n\t ", "en", "a", 4), (None, prose(2, 60), "en", "a", 5), (5, prose(3, 30_000), "en", "b", 6), (6, "one\x00 wörd", "fr", None, 7),
    ]
    names = "fp string, key string, component_id string, d string, weight string, words string, text_ string"
    return spark.createDataFrame([(*row, *["x"] * 7) for row in rows], f"{DOCUMENT}, {names}")
