import random

from monthwise.llm import toxicity as t
from tests.llm.rows import odd_documents, prose

BAD = ("zork", "blarg", "fnord")  # made-up insults


def texts(n, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words, bad = prose(seed * 10_000 + i, 80).split(), i % 5 == 0
        for _ in range(draw.choice((3, 9, 20)) if bad else 0):
            words[draw.randrange(len(words))] = draw.choice(BAD)
        rows.append((i, " ".join(words), int(bad)))
    return rows


def test_held_out_texts_and_order_of_grades(spark):
    rows = texts(600, 1)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = t.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert list(model.thresholds) == sorted(model.thresholds)
    test = texts(300, 2)
    found = {r.doc_id: r for r in t.severity(spark.createDataFrame(test, "doc_id bigint, text string, severity int"), model).collect()}
    assert sum(found[i].toxic == bool(bad) for i, _, bad in test) >= 0.97 * len(test)
    mild, severe = (model.expected(prose(3, 80) + word * n) for word, n in ((" zork", 4), (" zork", 40)))
    assert severe > mild
    odd = odd_documents(spark)
    result = t.severity(odd, model)
    assert result.count() == odd.count() and result.where("toxic").count() == 0
    assert t.severity(odd.limit(0), model).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = odd_documents(spark)
    model = t.fit(docs, spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, toxic int"))
    assert t.severity(docs, model).where("toxic").count() == 0
