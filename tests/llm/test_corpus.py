"""Small corpora, invented for these tests, against brute-force results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from bazaar.llm import repeats
from bazaar.llm.decontaminate import benchmark_matches
from bazaar.llm.language import identify_languages, learn_languages
from bazaar.llm.licenses import license_notices
from bazaar.llm.mixing import mix_sources
from bazaar.llm.near_copies import _cell_links, near_copies
from bazaar.llm.neighbours import nearest_vectors
from bazaar.llm.repeats import CollectionTransform, remove_repeats
from bazaar.llm.scoring import score_documents
from bazaar.llm.shards import assign_shards, jump_hash

WORDS = [f"w{k}" for k in range(60)]


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_near_copies_link_and_odd_rows(spark):
    text = " ".join(WORDS)
    rows = [(5, text), (2, text + " more"), (9, "short text"), (7, None), (8, ""), (3, "short text"), (None, "short text"), (4, " ".join(WORDS[::-1]))]
    found = {r.doc_id: r.component_id for r in near_copies(docs(spark, rows)).collect()}
    assert found == {5: 2, 2: 2, 9: 3, 3: 3, 7: 7, 8: 8, None: None, 4: 4}


def test_large_families_keep_every_link(spark, monkeypatch):
    """Edited copies of one text, some linked only through others, in cells of a few rows."""
    monkeypatch.setattr("bazaar.llm.near_copies.CELL_ROWS", 16)
    random = np.random.default_rng(3)
    sets, rows = [], []
    for k in range(90):
        words = [f"x{k}_{i}" if random.random() < random.choice([0.01, 0.03, 0.08]) else f"w{i}" for i in range(100)]
        rows.append((k, " ".join(words)))
        sets.append({tuple(words[i : i + 4]) for i in range(97)})
    expected = list(range(90))
    for a in range(90):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if x == high else x for x in expected]
    assert 1 < len(set(expected)) < 90
    assert {r.doc_id: r.component_id for r in near_copies(docs(spark, rows), shingle_words=4).collect()} == dict(enumerate(expected))


def test_links_do_not_rest_on_shortened_signatures():
    """Smallest values of long texts can look equal once shortened; the pair is still compared where it meets."""
    cell = {"id": [1, 2], "component": [1, 2], "part": [0, 0], "low": [0, 0], "high": [0, 0]}
    cell |= {"signature": [np.zeros(128, np.uint16).tobytes()] * 2, "shingles": [list(range(100)), list(range(5, 105))]}
    assert _cell_links(pa.table(cell), 80).to_pylist() == [{"a": 1, "b": 2}]


def test_pipeline_compares_five_words(spark):
    """One changed word in 44 leaves 82 % of the four-word shingles, but 78 % of the five-word ones."""
    rows = [(1, " ".join(WORDS[:44])), (2, " ".join([*WORDS[:20], "other", *WORDS[21:44]])), (3, " ".join(WORDS[:0:-1])), (4, " ".join([*WORDS[:30:-1], "other", *WORDS[29:0:-1]]))]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs(spark, rows), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]


def test_benchmark_words(spark):
    bench = spark.createDataFrame([(1, " ".join(WORDS[:12])), (2, "Only three words"), (3, None)], "item_id long, text string")
    rows = [(1, "x " + " ".join(WORDS[:12]) + " y"), (2, "has only three WORDS, yes"), (3, None), (4, " ".join(WORDS[:9]))]
    found = {r.doc_id: (r.n_words, r.n_hit) for r in benchmark_matches(docs(spark, rows), bench).collect()}
    assert found == {1: (14, 12), 2: (5, 3), 3: (0, 0), 4: (9, 0)}


def test_transform_sorts_suffixes():
    random = np.random.default_rng(0)
    strings = [random.integers(97, 99, random.integers(1, 30)).astype(np.uint8) for _ in range(40)]
    found = CollectionTransform(strings)
    assert [strings[s][a:].tobytes() for s, a in zip(found.string, found.start)] == sorted(s[a:].tobytes() for s in strings for a in range(len(s) + 1))


def test_repeats_are_removed(spark):
    random = np.random.default_rng(1)
    letters = ["".join(map(chr, random.integers(97, 123, 90))) for _ in range(3)]
    rows = [(1, "A" + letters[0] + "B"), (2, "C" + letters[0] + letters[1]), (3, letters[2]), (4, None)]
    found = {r.doc_id: r.kept.decode() for r in remove_repeats(docs(spark, rows), length=40).collect()}
    assert found == {1: "AB", 2: "C" + letters[1], 3: letters[2], 4: ""}


def test_crowded_anchors_are_resolved_across_tasks(spark, monkeypatch):
    """One footer behind sixty different texts, a few of which share more than the footer."""
    random = np.random.default_rng(5)

    def letters(n: int) -> str:
        return "".join(map(chr, random.integers(97, 123, n)))

    footer, shared = letters(90), letters(7)
    rows = [(k, letters(50) + (shared if k % 9 == 0 else letters(7)) + footer + letters(30)) for k in range(60)]
    expected = {r.doc_id: r.kept for r in remove_repeats(docs(spark, rows), length=40).collect()}
    taken = []
    resolve = repeats._resolve_crowded
    monkeypatch.setattr(repeats, "_resolve_crowded", lambda *given: taken.append(1) or resolve(*given))
    monkeypatch.setattr(repeats, "MOST_STRINGS", 8)
    assert {r.doc_id: r.kept for r in remove_repeats(docs(spark, rows), length=40).collect()} == expected
    assert taken and all(footer.encode() not in kept for kept in expected.values())


def test_shards_move_only_into_the_new_one(spark):
    keys = np.arange(5000, dtype=np.uint64)
    before, after = jump_hash(keys, 8), jump_hash(keys, 9)
    assert set(after[before != after]) == {8}
    rows = assign_shards(docs(spark, [(k, "a") for k in range(300)] + [(None, None)])).collect()
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_mix_meets_targets(spark):
    rows = spark.range(900).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 37 + 1).cast("int")).alias("text"), F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit(None)), (F.col("id") % 3 + 1).cast("int")).alias("source"))
    mixed = mix_sources(rows).groupBy("target").agg(F.sum("taken").alias("taken"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in mixed) == 900 and all(abs(r.taken - r.target) <= 37 for r in mixed)


def test_languages_and_licences(spark):
    taught = spark.createDataFrame([("the cat and the dog with that", "en"), ("der hund und die katze nicht", "de")] * 5, "text string, lang string")
    found = identify_languages(docs(spark, [(1, "the dog and the cat"), (2, "die katze und der hund"), (3, "123 !"), (4, None)]), learn_languages(taught))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}
    found = license_notices(docs(spark, [(1, "Some prose.\nReleased under the MIT License."), (2, "no licence"), (3, None)]))
    assert [(r.doc_id, r.license) for r in found.collect()] == [(1, "MIT")]


def test_licence_notices_inside_other_text(spark):
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    rows = [
        (1, "import os\n" + header + "\nprint(os.name)"),
        (2, "Copyright (c) 2024 Jane Doe. Released under the MIT License."),
        (3, "This project is licensed under the MIT License - see the LICENSE file for details."),
        (4, "The driver was licensed under the age of twenty, and the public licence office was released from blame."),
    ]
    assert sorted((r.doc_id, r.license, r.passages) for r in license_notices(docs(spark, rows)).collect()) == [(1, "GPL-3.0", 1), (2, "MIT", 1), (3, "MIT", 1)]


def test_nearest_vectors(spark):
    points = np.random.default_rng(2).normal(size=(200, 6))
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6), (903, [1.0] * 7)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 7, k=3).orderBy("rank").collect()
    distances = np.sqrt(((points - points[7]) ** 2).sum(axis=1))
    assert [r.vec_id for r in found] == np.argsort(distances)[1:4].tolist()


def test_repeated_vectors_are_one_neighbour(spark):
    """Every row three times, one id with two places: each query still gets distinct neighbours, once."""
    points = np.random.default_rng(5).normal(size=(90, 4))
    rows = [(k, p.tolist()) for k, p in enumerate(points)] * 3 + [(80, (points[0] + 0.01).tolist())]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5), F.col("vec_id") % 30 == 0, k=6).collect()
    for query in (0, 30, 60):
        distances = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distances[80] = min(distances[80], np.sqrt(((points[0] + 0.01 - points[query]) ** 2).sum()))
        distances[query] = np.inf
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.vec_id for r in own] == np.argsort(distances)[:6].tolist()
        assert np.allclose([r.score for r in own], np.sort(distances)[:6])


def test_removed_repeats_against_every_window(spark):
    """Edited copies, overlapping repeats within a text and characters of several bytes, all made up."""
    random, length = np.random.default_rng(13), 30
    parts = ["".join(random.choice(list("abcdeé漢 "), random.integers(10, 70))) for _ in range(12)]
    texts = ["".join(parts[k] for k in random.integers(0, 12, random.integers(0, 5))) + "xy"[k % 2] for k in range(60)] + ["ab" * 40, "", "z" * 29, "z" * 31]
    places: dict[bytes, int] = {}
    encoded = [text.encode() for text in texts]
    for data in encoded:
        for at in range(len(data) - length + 1):
            places[data[at : at + length]] = places.get(data[at : at + length], 0) + 1
    expected = {}
    for k, data in enumerate(encoded):
        gone = {at + i for at in range(len(data) - length + 1) if places[data[at : at + length]] > 1 for i in range(length)}
        expected[k] = bytes(byte for at, byte in enumerate(data) if at not in gone)
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(docs(spark, list(enumerate(texts))), length=length).collect()} == expected


def test_network_learns_every_part_of_a_text(spark):
    """Sixteen parts, each with its own words in a fixed order: the network foretells the order in all of them."""
    parts = [" ".join([f"p{k}w{i}" for i in range(6)] * 10) for k in range(16)]
    rows = [(k, " ".join(parts), True) for k in range(400)] + [(1000 + k, part, False) for k, part in enumerate(parts)]
    scored = score_documents(spark.createDataFrame(rows, "doc_id long, text string, trains boolean"), "trains").where("not trains").collect()
    assert len(scored) == 16 and all(r.score > 0.8 * r.base_score for r in scored), sorted(r.score / r.base_score for r in scored)


def test_network_tells_most_words_apart(spark):
    """Four subjects with 800 equally common words each: a text keeps to its subject, which makes its words four times as likely."""
    random = np.random.default_rng(4)
    rows = [(k, " ".join(f"s{k % 4}w{i}" for i in random.integers(0, 800, 300)), k % 10 > 0) for k in range(2000)]
    scored = score_documents(spark.createDataFrame(rows, "doc_id long, text string, trains boolean"), "trains").where("not trains")
    # With a third of the words known to the network, the gain could not exceed 0.2.
    assert scored.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0] > 0.25
