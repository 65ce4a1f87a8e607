"""Spelling variants in small made-up texts, held against a comparison of all pairs of words."""

import random
from collections import Counter

from cairn.llm.spelling import spelling_variants


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted([a, b], key=len, reverse=True)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_match_all_pairs(spark):
    pick = random.Random(4)
    words = ["".join(pick.choices("abé", k=pick.choice([4, 5, 6, 7]))) for _ in range(250)] + ["letter", "leter", "lettter", "lettér", "x" * 3000, "x" * 2999]
    lines = [" ".join(w.title() if i % 3 else w for i, w in enumerate(pick.choices(words, k=40))) for _ in range(60)] * 2
    lines += ["letter-letter,letter\nLETTER ÉCOLE école école, École"] * 3 + [None, "", "12 34", "x" * 3000 + " " + "x" * 2999] * 3
    table = spark.createDataFrame([(t, "w", 1) for t in lines], "text string, word string, n int").repartition(3)
    counts = Counter("".join(c.lower() if c < "\x80" else c if c.isalpha() else " " for c in t or "").replace("-", " ").replace(",", " ") for t in lines)
    n = Counter()
    for text, times in counts.items():
        for word in text.split():
            n[word] += times * (len(word) >= 5 and not word.isdigit())
    n = {w: k for w, k in n.items() if k >= 3}
    form, expected = {}, []
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and one_apart(v, w)] for w in n}
    for word in n:
        best = min(near[word], key=lambda v: (-n[v], v), default=None)
        form[word] = best if best and n[best] >= 2 * n[word] else None
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        expected.append((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    assert sorted(map(tuple, spelling_variants(table).collect()), key=str) == sorted(expected, key=str)
    assert sum(w != r for w, _, r, *_ in expected) > 30 and any(f != r for _, f, r, *_ in expected if f)
    assert spelling_variants(table.where("n = 2")).collect() == []
