"""Small corpora for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " ", "\n\n", "a", "one two", "x" * 3000, "word " * 400, "é ß ü ✓ 漢字 \U0001f600 z",
       "line\n\nline\n line \nother", "A b\tc\x0bd\x0ce\rf", "a b\x1cc", "# $ % | < >"]


def words(rng, n, vocabulary=400):
    return [f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n)]


def corpus(seed=1, n=60):
    """Random texts, exact and near copies, odd texts, repeated rows, null ids and sources."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = words(rng, rng.choice([3, 12, 60, 150]))
        rows.append([i, " ".join(text), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None])])
        for _ in range(rng.choice([0, 0, 1, 4])):
            near = list(text)
            for _ in range(rng.choice([0, 1, 2])):
                near[rng.randrange(len(near))] = f"new{rng.random()}"
            rows.append([1000 + len(rows), rng.choice([" ", "  ", "\n"]).join(near), "en", rng.choice("abc")])
    rows += [[5000 + i, text, "en", "b"] for i, text in enumerate(ODD)]
    rows += [rows[3], rows[3], [None, "no id here", "en", "a"], [None, rows[5][1], None, None],
             [7, "the id of another row", "de", "c"]]
    rng.shuffle(rows)
    return [tuple(r) + (None if r[1] is None else len(r[1]),) for r in rows]
