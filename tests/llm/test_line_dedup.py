from collections import defaultdict

from deskpulse.llm.line_dedup import drop_widespread_lines
from tests.llm.rows import SCHEMA, corpus


def test_lines_on_many_sites_stay_in_one_document(spark):
    rows = [(d, None if t is None else "\n".join(t.split(" ")), lang, s, n) for d, t, lang, s, n in corpus()]
    norm = lambda line: " ".join(line.replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ").replace("\t", " ").split(" ")).strip(" ")
    sites, home = defaultdict(set), {}
    for doc_id, text, _, source, _ in rows:
        for line in map(norm, (text or "").split("\n")):
            if line:
                sites[line].add(source or "")
                if doc_id is not None:
                    home[line] = min(home.get(line, doc_id), doc_id)
    want = []
    for doc_id, text, *_ in rows:
        drop = lambda x: norm(x) and len(sites[norm(x)]) >= 3 and home.get(norm(x)) != doc_id
        want.append((doc_id, None if text is None else "\n".join(x for x in text.split("\n") if not drop(x))))
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "line")
    out = drop_widespread_lines(docs, min_sites=3)
    assert sorted(((r.doc_id, r.text) for r in out.collect()), key=str) == sorted(want, key=str)
    assert sum(r.n_dropped for r in out.collect()) > 0
    assert all(r.text is None or r.n_chars == len(r.text) for r in out.collect())


def test_few_sites_have_boilerplate_too(spark):
    rows = [(i, f"own line {i}\nshared by all\nshared by two {i // 2}", "en", f"site{i}", None) for i in range(6)]
    out = drop_widespread_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in out} == {
        i: text if i == 0 else text.replace("shared by all\n", "") for i, text, *_ in rows}


def test_empty_table(spark):
    assert drop_widespread_lines(spark.createDataFrame([], SCHEMA)).collect() == []
