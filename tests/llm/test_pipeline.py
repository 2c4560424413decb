"""The corpus pipeline on made-up documents whose extra columns are named like the operators' results."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, score double, n_hit long, matches string, lang_pred string, copies int, text_hash string, kept string, _id long"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random = np.random.default_rng(9)
    words = {"en": "the house and with river that stone under for light".split(), "de": "das haus und mit fluss der stein unter licht nicht".split()}
    made: list[tuple] = []
    for k in range(60):
        lang = "de" if k % 3 == 0 else "en"
        text = " ".join(f"{random.choice(words[lang])}{'' if i % 3 else 'abcdefghij'[random.integers(10)]}" for i in range(40))
        made.append((k, text, lang if k % 4 else None, f"s{k % 2}" if k % 5 else None, k + 0.5, k, f"m{k}", "own", -k, "hash", None, k))
    first = made[1]
    made.append((100, first[1] + " more", *first[2:]))
    made.append((101, " ".join(f"item{i}" for i in range(12)) + " the house and the river", *first[2:]))
    return [*made, first, (102, None, *first[2:]), (103, "123 !", *first[2:]), (None, made[7][1] + " und", *first[2:])]


def stored_folder(spark, path, rows) -> str:
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(f"item{i}" for i in range(12)))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_stages_hand_back_every_column(spark, tmp_path, rows):
    folder = stored_folder(spark, tmp_path / "some", rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, docs, folder)
        assert left.schema.names == docs.schema.names
        found = [tuple(r) for r in left.collect()]
        assert set(found) <= {tuple(r) for r in docs.collect()}, name
        gone.append({r.doc_id for r in docs.collect()} - {r[0] for r in found})
        docs = spark.createDataFrame(found, SCHEMA)
    assert gone[:3] == [{102, 103}, {100}, {101}]


def test_run_shards_the_mix(spark, tmp_path, rows):
    result = corpus_pipeline.run(spark, stored_folder(spark, tmp_path / "some", rows)).collect()
    assert len(result) > 60 and {r.doc_id for r in result}.isdisjoint({100, 101, 102, 103})
    for shard in range(8):
        slots = sorted(r.slot for r in result if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert corpus_pipeline.run(spark, stored_folder(spark, tmp_path / "none", [])).count() == 0
