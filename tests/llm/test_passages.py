"""Repeated passages, source divergence and infilling on small made-up texts, against plain versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import divergence, passages
from bazaar.llm.divergence import source_divergence
from bazaar.llm.infilling import LONGEST, CharacterIndex, fill_in_middle, restored
from bazaar.llm.passages import remove_repeated_passages


def kept_words(texts: dict[int, str | None], window: int) -> dict[int, str]:
    """Every window looked up in every document."""
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", text or "") for k, text in texts.items()}
    first: dict[tuple, int] = {}
    for k in sorted(words):
        for at in range(len(words[k]) - window + 1):
            first.setdefault(tuple(words[k][at : at + window]), k)
    kept = {}
    for k, own in words.items():
        gone = {at + i for at in range(len(own) - window + 1) if first[tuple(own[at : at + window])] < k for i in range(window)}
        kept[k] = " ".join(word for i, word in enumerate(own) if i not in gone)
    return kept


@pytest.mark.parametrize("suffixes", [4096, 5])
def test_repeated_passages_go_from_later_documents(spark, monkeypatch, suffixes):
    """Edited copies, a common footer, a passage twice in one text; few suffixes a task put every common prefix apart."""
    monkeypatch.setattr(passages, "SUFFIXES", suffixes)
    random = np.random.default_rng(8)

    def prose(n: int) -> str:
        return " ".join(f"w{i}" for i in random.integers(0, 5000, n))

    footer, passage = prose(14), prose(40)
    texts: dict[int, str | None] = {k: f"{prose(random.integers(0, 30))} {footer}\n{prose(k % 4)}" for k in range(40)}
    texts |= {50: f"{passage} and\t{passage}", 51: f"x {passage.replace(' ', '  ')} y {passage[9:]}", 52: passage.upper(), 53: None, 54: "", 55: "one two", 56: "same " * 60, 57: "same " * 30}
    for k in range(60, 80):
        words = passage.split()
        words[random.integers(0, 40)] = "other"
        texts[k] = " ".join(words)
    rows = spark.createDataFrame([(k, text, 1) for k, text in texts.items()], "doc_id long, text string, n_words int")
    found = remove_repeated_passages(rows, window=12).collect()
    expected = kept_words(texts, 12)
    assert {r.doc_id: r.kept for r in found} == expected
    assert all(r.n_words - r.n_removed == len(expected[r.doc_id].split()) == r.n_words - sum(s["to"] - s["from"] for s in r.spans) for r in found)


def test_passages_of_rows_without_or_with_equal_ids(spark):
    text = " ".join(f"w{k}" for k in range(20))
    rows = spark.createDataFrame([(3, text), (3, text), (3, text + " more"), (None, text), (None, "x " + text)], "doc_id int, text string")
    found = sorted(((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_passages(rows, window=10).collect()))
    assert found == [(0, 20, 20), (0, 21, 20), (3, 20, 0), (3, 20, 0), (3, 21, 0)]
    alone = rows.where("doc_id is null")
    assert [r.n_removed for r in remove_repeated_passages(alone, window=10).collect()] == [0, 0]
    assert remove_repeated_passages(rows.limit(0)).count() == 0


def test_character_index_finds_every_character():
    """Long stretches of one alphabet, and characters of one to four bytes in turn."""
    text = "a" * (LONGEST + 5) + "ж" * 3000 + "aé漢😀" * 500 + "😀" * 900 + "z" * 700 + "漢a" * 9
    index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    assert index.offsets(np.arange(len(text) + 1)).tolist() == np.cumsum([0, *(len(c.encode()) for c in text)]).tolist()
    assert len(index.firsts) < 80
    assert CharacterIndex(np.zeros(0, np.uint8)).offsets(np.array([0])).tolist() == [0]


def test_infilling_can_be_undone(spark):
    texts = [None, "", "a", "é", "has <S> inside", "<<<P", "S>M><", *("ab ж\n漢😀."[k % 8 :] * (k % 5 * 40 + 1) for k in range(150))]
    rows = spark.createDataFrame([(k, text, 7) for k, text in enumerate(texts)], "doc_id long, text string, n int")
    found = fill_in_middle(rows).select("*", restored(F.col("output"), F.col("form")).alias("again")).collect()
    assert {r.doc_id: r.again for r in found} == {k: text or "" for k, text in enumerate(texts)}
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = texts[r.doc_id] or ""
        assert r.n == len(text)
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None and r.middle_chars is None
            continue
        drawn = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        first, second = sorted(int(drawn[k : k + 8], 16) % (len(text) + 1) for k in (0, 8))
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")


def plain_divergence(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts: dict[tuple, Counter] = {}
    docs: dict[str, Counter] = {}
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts.setdefault((lang, source), Counter()).update(words)
        docs.setdefault(lang, Counter()).update(set(words))
    found = set()
    for lang, own in docs.items():
        terms = [term for term, n in own.items() if n >= least]
        groups = {source: n for (of, source), n in counts.items() if of == lang}

        def shares(n: Counter) -> dict[str, int]:
            total = sum(n[term] for term in terms) + len(terms)
            return {term: 1 + 10**9 * (n[term] + 1) // total for term in terms}

        shared = {source: shares(n) for source, n in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for source, p in shared.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in terms), other) for other, q in shared.items() if other != source]
            marked = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in terms if groups[source][t] and p[t] > whole[t]]
            for part, listed in (("pair", pairs), ("term", marked)):
                ranked = sorted(listed, key=lambda item: (-item[0], item[1].encode()))
                found |= {(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(ranked) if part == "pair" or k < top}
    return found


@pytest.mark.parametrize("groups, terms", [(32, 8192), (2, 7)])
def test_source_divergence(spark, monkeypatch, groups, terms):
    """Blocks of any size add up to the same; sources without words or name take part."""
    monkeypatch.setattr(divergence, "GROUPS", groups)
    monkeypatch.setattr(divergence, "TERMS", terms)
    random = np.random.default_rng(6)
    rows: list[tuple] = [("en" if k % 3 else "de", f"s{k % 7}", " ".join(f"{'aBé漢d'[i % 5]}{'xyz'[i % 3]}" * (i % 4 + 1) + "-1" for i in random.integers(0, 60 - k % 7, 30))) for k in range(120)]
    rows += [(None, "s1", "lone words"), (None, None, None), ("", "", "ONE"), ("en", None, "123 !"), ("en", "s9", None), rows[0]]
    found = source_divergence(spark.createDataFrame(rows, "lang string, source string, text string"), top_terms=5).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_divergence(rows, 3, 5)
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
