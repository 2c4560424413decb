"""The quality model on small made-up texts, against plain counts and the optimum of its objective."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm.quality import BITS, dual_descent, gram_sets, learn_quality, score_quality


def plain_grams(text: str) -> set[int]:
    data = text.encode()
    grams = {((data[k] << 16 | data[k + 1] << 8 | data[k + 2]) * 0x9E3779B1 & 0xFFFFFFFF) >> (32 - BITS) for k in range(len(data) - 2)}
    words, lines = text.split(), [line for line in text.split("\n") if line]
    grams |= {0} if any(a == b for a, b in zip(words, words[1:])) else set()
    grams |= {1} if any(a == b for a, b in zip(lines, lines[1:])) else set()
    return grams | ({2} if len(data) < 3 else set())


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    random = np.random.default_rng(12)
    good, bad = [f"{a}{b}" for a in ("re", "con", "pro") for b in ("form", "tain", "duce")], [f"{a}{b}" for a in ("xx", "win", "$$") for b in ("form", "now", "99")]
    made: dict[int, str | None] = {k: " ".join(random.choice(good if random.random() < (0.8 if k % 2 else 0.2) else bad) for _ in range(12)) for k in range(400)}
    return made | {400: None, 401: "", 402: "ab", 403: "same same", 404: "line\nline\n"}


def test_gram_ratios_count_every_labelled_text(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = [(k, k % 2) for k in texts if k % 5] + [(None, 1), (3, None), (9999, 1)]
    model = learn_quality(docs, spark.createDataFrame(rows, "doc_id long, label int"))
    counts = np.ones((2, 1 << BITS))
    for k, label in rows:
        if k in texts and label is not None:
            counts[label, list(plain_grams(texts[k] or ""))] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    assert np.allclose(model.weights[1], ratio**2)
    scored = score_quality(docs, model).where("doc_id % 5 = 0 and doc_id < 400").collect()
    assert np.mean([(r.score > 0.5) == (r.doc_id % 2 == 1) for r in scored]) > 0.9


def test_sample_is_bounded_and_repeats(spark, texts):
    """A sample of the labelled ids, the same in every run and however often rows repeat."""
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    models = [learn_quality(given, labels, fit_rows=60) for given in (docs, docs.repartition(7))]
    assert np.array_equal(models[0].weights, models[1].weights) and models[0].slope == models[1].slope
    assert not np.array_equal(models[0].weights, learn_quality(docs, labels).weights)
    assert learn_quality(docs.unionAll(docs), labels, fit_rows=60).slope > 0


def test_descent_reaches_the_optimum(texts):
    """The hinge-loss objective is as low as its dual bound, so no other weights do better."""
    rows = [np.array(sorted(plain_grams(texts[k] or ""))) for k in range(80)]
    values = [np.full(len(own), len(own) ** -0.5) for own in rows]
    signs = np.where(np.arange(80) % 2, 1.0, -1.0)
    weights = dual_descent(rows, values, signs, 1 << BITS, cost=1.0, passes=400)
    margins = signs * [weights[own] @ value for own, value in zip(rows, values)]
    primal = weights @ weights / 2 + np.maximum(1 - margins, 0).sum()
    # Plain subgradient steps from zero never get below it.
    other, best = np.zeros(1 << BITS), np.inf
    for step in range(1, 3000):
        short = signs * [other[own] @ value for own, value in zip(rows, values)] < 1
        best = min(best, other @ other / 2 + np.maximum(1 - signs * [other[own] @ value for own, value in zip(rows, values)], 0).sum())
        slope = other.copy()
        for k in np.flatnonzero(short):
            slope[rows[k]] -= signs[k] * values[k]
        other -= slope / step
    assert primal <= best * 1.0001 and best <= primal * 1.05


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    assert [r.score for r in score_quality(docs, learn_quality(docs, none)).collect()] == [0.5, 0.5]
    assert score_quality(docs.limit(0), learn_quality(docs, none)).count() == 0


def test_gram_sets_of_a_block():
    texts = ["abcabc", "", "ab", "same same", "é漢"]
    encoded = [text.encode() for text in texts]
    found, bounds = gram_sets(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)]))
    assert [set(found[a:b].tolist()) for a, b in zip(bounds, bounds[1:])] == [plain_grams(text) for text in texts]
