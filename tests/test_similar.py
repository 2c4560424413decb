"""The most similar text against a comparison of all pairs, on made-up names."""

from __future__ import annotations

import random

from bazaar.functions.text import plain_text
from bazaar.operators.similar import most_similar


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_same_as_comparing_all_pairs(spark):
    rng = random.Random(5)
    letters = "aabcdé 𝒳"

    def name(longest: int) -> str:
        return "".join(rng.choices(letters, k=rng.randint(1, longest)))

    known = {(group, name(14)): rng.randint(1, 3) for group in "xy" for _ in range(60)}
    texts = {(group, name(18)) for group in "xyz" for _ in range(60)} | {("x", "b" * 300), ("y", "q")}
    for group, text in list(known)[:80]:
        at = rng.randrange(len(text) + 1)
        texts.add((group, text[:at] + rng.choice(letters) + text[at + rng.randint(0, 1) :]))
    expected = {}
    for group, text in texts:
        ranked = [(edits(text, other), -weight, other) for (place, other), weight in known.items() if place == group]
        if ranked:
            expected[group, text] = (min(ranked)[2], min(ranked)[0])
    given = spark.createDataFrame(sorted(texts), "group string, text string")
    lists = spark.createDataFrame([(*key, weight) for key, weight in known.items()], "group string, known string, weight long")
    found = most_similar(given, lists).collect()
    assert {(r.group, r.text): (r.known, r.distance) for r in found} == expected and len(found) == len(expected)
    assert {distance for _, distance in expected.values()} > {0, 1, 2, 4}


def test_plain_text(spark):
    rows = [("  SÃO\t Paulo\n",), ("são paulo",), ("",), (" ́ ",), (None,)]
    plain = spark.createDataFrame(rows, "city string").select(plain_text("city")).collect()
    assert [r[0] for r in plain] == ["sao paulo", "sao paulo", "", "", None]
