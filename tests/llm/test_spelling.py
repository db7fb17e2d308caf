"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

from chatlens.llm import spelling


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_groups_equal_comparing_all_words(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abeéÿ", k=rng.randint(4, 8))) for _ in range(300)]
    drawn = [rng.choice(words[:rng.choice((5, 60, 300))]) for _ in range(9000)]
    # A chain of forms.
    drawn += ["bbbbb"] * 3 + ["bbbbbb"] * 8 + ["bbbbbbb"] * 20 + ["bbbbbbbb"] * 50
    texts = [" ".join(w.capitalize() if i % 7 == 0 and w[0] < "z" else w for i, w in enumerate(drawn[k::9])) for k in range(9)]
    docs = spark.createDataFrame([(t.replace(" ", "2-"),) for t in texts] + [(None,), ("",)], "text string")
    found = {r.word: r for r in spelling.group_spellings(docs).collect()}

    counts = {w: n for w, n in Counter(drawn).items() if n >= 3 and len(w) >= 5}
    near = {w: [x for x in counts if _one_edit(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    assert any(form.values()) and any(form[f] for f in form.values() if f)
    assert {w: (r.n, r.n_near, r.form, r.form_n, r.root) for w, r in found.items()} == {
        w: (counts[w], len(near[w]), form[w], counts.get(form[w]), root(w)) for w in counts}


def test_only_ascii_letters_are_lower_cased(spark):
    docs = spark.createDataFrame([("ÉCOLES écoles " * 3,)], "text string")
    assert {r.word for r in spelling.group_spellings(docs).collect()} == {"Écoles", "écoles"}
    assert spelling.group_spellings(docs.limit(0)).count() == 0


def test_no_join_collects_words_on_the_driver(spark, capsys):
    # Small enough for Spark to choose a broadcast by itself.
    words = spark.createDataFrame([("spelling", 9), ("speling", 3)], "word string, n long")
    pairs = spelling.near_words(words)
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [(p.a.word, p.b.word) for p in pairs.collect()] == [("speling", "spelling")]
