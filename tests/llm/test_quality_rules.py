import re
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from deskpulse.llm.quality_rules import binomial_tail, keep_good_documents, quality_verdicts
from tests.llm.rows import SCHEMA, corpus


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_counts_equal_brute_force(spark):
    rows = corpus() + [(i, t, "en", "a", 0) for i, t in enumerate(
        ["a b c d e a b c d e f", "x x x x x x x", "b\nb\n\n b\nb", "1 2 3 4 5 6 1 2 3 4 5 1 2 3 4"], 9000)]
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    got = quality_verdicts(spark.createDataFrame(rows, SCHEMA), labels).collect()
    have = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got)
    assert have == Counter((d, *brute_counts(t)) for d, t, *_ in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed)   # one label proves no cutoff


def test_binomial_tail_is_exact(spark):
    cases = [(0, 5), (3, 40), (12, 300), (0, 1), (39, 40)]
    got = spark.createDataFrame(cases, "k long, n long").select(
        binomial_tail(F.col("k"), F.col("n"), 0.05).alias("p")).collect()
    for (k, n), r in zip(cases, got):
        assert abs(r.p - sum(comb(n, i) * 0.05**i * 0.95**(n - i) for i in range(k + 1))) < 1e-9


def test_proven_cutoffs_reject_noise_and_keep_good_texts(spark):
    good = [(i, " ".join(f"word{i}x{k}" for k in range(20)), "en", "a", None) for i in range(3000)]
    bad = [(10_000 + i, " ".join(f"w{i}x{k}###" for k in range(20)), "en", "a", None) for i in range(50)]
    docs = spark.createDataFrame(good + bad, SCHEMA).withColumnRenamed("n_chars", "n_words")
    labels = spark.createDataFrame([(d, int(d < 10_000), 0) for d, *_ in good + bad],
                                   "doc_id long, quality int, toxic int")
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(3000))


def test_three_hundred_good_texts_prove_a_cutoff_in_each_language(spark):
    docs, labels = [], []
    for lang in ("en", "de", "fr", "es"):
        for i in range(340):
            docs.append((len(docs), " ".join(f"word{i}x{k}{'###' * (i >= 310)}" for k in range(20)), lang, "a", None))
            labels.append((len(labels), int(i < 310), 0))
    labels_table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = keep_good_documents(spark.createDataFrame(docs, SCHEMA), labels_table)
    assert {r.doc_id for r in kept.collect()} == {d for d, good, _ in labels if good}


def test_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_verdicts(spark.createDataFrame([], SCHEMA), labels).collect() == []
