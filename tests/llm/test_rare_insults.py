"""A long-tailed insult vocabulary; all words and texts are made up for the test."""

from __future__ import annotations

import random

from kohort.llm import toxicity


def test_insults_that_few_toxic_texts_have_are_learned(spark):
    pick = random.Random(8)
    word = lambda letters, n: "".join(pick.choice(letters) for _ in range(n))
    common = [word("abcdefghilmnoprstu", pick.randint(3, 9)) for _ in range(400)]
    insults = [word("abdfgjkmopruvwxz", 9) for _ in range(120)]
    text = lambda *more: " ".join([*pick.choices(common, k=20), *more])
    training = [(text(insult), 1) for insult in insults for _ in range(10)] + [(text(), 0) for _ in range(3600)]
    docs = [(i, text(insult)) for i, insult in enumerate(insults)] + [(i, text()) for i in range(1000, 1200)]
    scores = toxicity.score_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(training, "text string, toxic int"))
    found = {r["doc_id"] for r in scores.filter("score >= 0.3").collect()}
    assert len([i for i in found if i < 1000]) >= 110 and len([i for i in found if i >= 1000]) <= 4
