"""Quality rules whose cutoffs come with a bound on wrongly rejected documents.

A few measures of each text grow with noise: symbols, capitals, repeated lines,
repeated phrases.  A cutoff on a measure is used for a language only if labelled
documents show that it rejects few good ones: with ``K`` of ``N`` good documents
above the cutoff, the exact binomial chance of so few, were the true rate above
the limit, must stay below the error level after Bonferroni's correction for the
measures and languages.  A measure's cutoffs are tested from the loosest to the
strictest until one fails, which needs no correction for their number, and the
last that passed is used.  Without enough labelled documents (about 300 good ones
in each of four languages) none passes, and the measure rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.tables import BLANK, staged, table

PHRASE = 5                 # words of a window that counts as repeated
FALSE_REJECTS = 0.02       # limit on the share of good documents that one measure may reject
ERROR_LEVEL = 0.05         # chance that any of the limits is broken

#: Measures and the cutoffs that are tried for each, strictest first.
MEASURES = {
    "symbol_share": (0.05, 0.1, 0.15, 0.2, 0.3),
    "capital_share": (0.3, 0.4, 0.5, 0.7),
    "mark_share": (0.1, 0.15, 0.2, 0.3),
    "dup_line_share": (0.2, 0.3, 0.5),
    "repeat_share": (0.1, 0.15),
}


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, phrase: int = PHRASE) -> Column:
    """Words that stand in a window of ``phrase`` words found twice or more in the text.

    Windows are hashed to 64 bits.  Their start replaces the lowest bits of the
    hash, so that one sort of plain numbers brings equal windows together; two
    different windows would have to share all other bits to be taken as equal.
    """
    def starts(hashes: Column) -> Column:
        windows = F.transform(
            F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (phrase - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, phrase)]))
        span = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(hashes))))
        return _let(span, lambda m: _let(
            F.sort_array(F.transform(windows, lambda x, i: x.bitwiseAND(-m).bitwiseOR(i.cast("long")))),
            lambda marks: F.sort_array(F.transform(
                F.filter(marks, lambda x, i:
                         (F.get(marks, i + 1).bitwiseXOR(x) < m) & (F.get(marks, i + 1).bitwiseXOR(x) >= 0)
                         | (F.get(marks, i - 1).bitwiseXOR(x) < m) & (F.get(marks, i - 1).bitwiseXOR(x) >= 0)),
                lambda x: x.bitwiseAND(m - 1)))))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(
            F.lit(phrase).cast("long"), F.coalesce(F.get(at, i + 1) - x, F.lit(phrase).cast("long"))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(starts(h), covered))


def text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that all rules are made of; a null text has no words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that repeat an earlier
    line), ``n_repeat_words`` (words in repeated five-word windows),
    ``n_capitals`` (A to Z) and ``n_marks`` (exclamation and question marks).
    """
    text = F.coalesce("text", F.lit(""))

    def count_of(chars: str) -> Column:
        return F.length(text) - F.length(F.translate(text, chars, ""))

    words = F.array_remove(F.split(text, BLANK), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\n\x0b\x0c\r", "")) > 0)
    counted = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                             repeated_words(w).alias("n_repeat_words")))
    counts = {
        "_words": counted,
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")),
        "n_symbols": count_of("#*$%&|<>"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_capitals": count_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_marks": count_of("!?"),
        "_lines": F.size(F.split(text, "\n")),
    }
    out = docs.withColumns({k: v if k == "_words" else v.cast("long") for k, v in counts.items()})
    return out.withColumns({"n_words": F.col("_words.n_words"),
                            "n_repeat_words": F.col("_words.n_repeat_words")}).drop("_words")


def with_measures(counted: DataFrame) -> DataFrame:
    """Add the measures that cutoffs apply to, and ``base_failed``.

    A text fails the base rule with fewer than 10 words, or with over a fifth
    of its words in repeated phrases.
    """
    def share(count: str, of: str) -> Column:
        return F.col(count) / F.greatest(F.col(of), F.lit(1))

    return counted.withColumns({
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "mark_share": share("n_marks", "word_chars"),
        "dup_line_share": share("n_dup_lines", "_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "base_failed": (F.col("n_words") < 10)
        | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20),
    })


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The chance of at most ``k`` hits in ``n`` draws with hit rate ``p``, summed term by term.

    Terms are kept as logarithms, so that large samples don't underflow.
    """
    none = n * F.log(F.lit(1 - p))
    start = F.struct(none.alias("term"), none.alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + F.log(F.lit(p / (1 - p)))
        high, low = F.greatest(term, acc["total"]), F.least(term, acc["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1)))).otherwise(
        F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(steps, start, add)["total"])


def learn_cutoffs(measured: DataFrame, labels: DataFrame, limit: float = FALSE_REJECTS,
                  error: float = ERROR_LEVEL) -> DataFrame:
    """The strictest proven cutoff of each measure, one row per language.

    ``measured`` has ``doc_id``, ``lang`` and the measures; ``labels`` has
    ``doc_id`` and ``quality`` (1: good).  A cutoff is null where none is
    proven.  A null language is a stratum of its own (empty text).
    """
    good = (labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
            .where("quality = 1").select("doc_id"))
    tried = [(m, c) for m, cutoffs in MEASURES.items() for c in cutoffs]
    above = [F.count_if(F.col(m) > c).alias(f"above_{i}") for i, (m, c) in enumerate(tried)]
    counts = (measured.where("not base_failed").join(good, "doc_id")
              .groupBy(F.coalesce("lang", F.lit("")).alias("stratum"))
              .agg(F.count("*").alias("n"), *above))
    tests = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(c).alias("cutoff"),
                               F.col(f"above_{i}").alias("k")) for i, (m, c) in enumerate(tried)])
    strata = F.count("*").over(Window.partitionBy())
    # A stricter cutoff has at least as many good documents above it.  So where one passes, all
    # looser ones pass too, and the strictest that passes is where the tests in order end.
    level = F.lit(error) / (F.col("strata") * len(MEASURES))
    proven = (counts.withColumn("strata", strata)
              .select("stratum", "n", "strata", F.explode(tests).alias("t"))
              .where((F.col("t.k") < F.col("n") * limit)
                     & (binomial_tail(F.col("t.k"), F.col("n"), limit) <= level)))
    return proven.groupBy("stratum").agg(
        *[F.min(F.when(F.col("t.measure") == m, F.col("t.cutoff"))).alias(f"max_{m}")
          for m in MEASURES])


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``: false if the base rule failed or a measure exceeds its cutoff."""
    over = F.lit(False)
    for m in MEASURES:
        over = over | F.coalesce(F.col(m) > F.col(f"max_{m}"), F.lit(False))
    joined = measured.join(cutoffs, F.coalesce(F.col("lang"), F.lit("")) == F.col("stratum"), "left")
    # One condition over both sides of the join: split up, its part on the counts would be
    # pushed below them and the costly counts would run once more for the filter.
    return joined.withColumn("kept", F.greatest(F.col("base_failed").cast("int"), over.cast("int")) == 0)


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts, measures and verdict of every document, without its text.

    Rows are kept one for one, repeated ones too; a null text has no words and
    so fails the base rule.
    """
    light = text_counts(docs.select("doc_id", "lang", "text")).drop("text")
    measured = staged(with_measures(light), "measures")
    return apply_cutoffs(measured, staged(learn_cutoffs(measured, labels), "cutoffs"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged.

    Counting costs far more than storing, so the rows are written once with their
    measures, which first give the cutoffs and then the verdicts.
    """
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "doc_id", "lang", "text")
    measured = staged(with_measures(text_counts(own)).drop("text"), "measures")
    return apply_cutoffs(measured, staged(learn_cutoffs(measured, labels), "cutoffs")).where("kept").select("_row.*")


def quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts over the whole ``documents`` table."""
    verdicts = quality_verdicts(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                           "n_repeat_words", "base_failed", "kept")
