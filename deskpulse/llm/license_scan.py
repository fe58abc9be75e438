"""Find licence notices through a positional index of their rarest words.

The index maps the words of known notices to where they stand in them.  A file's
licence words are looked up, the rarest in the corpus first of all: only a few
anchor words of each notice, those with the highest inverse document frequency,
can propose a match.  Each proposes a place where the notice would begin; places
on which anchors agree are verified word by word, and the notice's key phrases
must be there.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import table
from deskpulse.llm.tokens import text_chunks

#: Phrases that are reported wherever their words stand consecutively.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Notices in common use: label, wording, key phrases that must be present.
NOTICES = (
    ("agpl-3.0", "GNU Affero General Public License version 3", ("affero general public license",)),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license", "2 0")),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met", ("source and binary forms",)),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License",
     ("creative commons attribution", "4 0")),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("cc by nc", "4 0")),
    ("cc0-1.0", "CC0 1.0 Universal Public Domain Dedication", ("cc0 1 0",)),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3",
     ("gnu general public license", "version 3")),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted", ("with or without fee",)),
    ("mit", "Released under the MIT License", ("mit license",)),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files", ("hereby granted free of charge",)),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license", "2 0")),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     ("free and unencumbered software",)),
)

ANCHORS = 3       # rarest words of a notice that can propose a match
DRIFT = 2         # words that may be missing or added between an anchor and the notice's start
COVERAGE = 0.75   # share of a notice's words that must be in place

#: Words over lower-cased UTF-8: digits, letters a-z and all other than ASCII characters.
find_words = re.compile(rb"[0-9a-z\x80-\xff]+").findall


def text_words(text: str) -> list[bytes]:
    return find_words(text.encode("utf-8", "surrogatepass").lower())


class NoticeIndex:
    """Postings of anchor words: where they stand in which template."""

    def __init__(self, frequency: dict[bytes, int], n_docs: int, phrases=PHRASES, notices=NOTICES):
        self.templates = [(label, text_words(words), [text_words(words)], True) for words, label in phrases]
        self.templates += [(label, text_words(words), [text_words(k) for k in keys], False)
                           for label, words, keys in notices]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)

        def idf(word: bytes) -> float:
            return math.log((n_docs + 1) / (frequency.get(word, 0) + 1))

        for t, (_, words, _, exact) in enumerate(self.templates):
            # Every place of an exact phrase has each of its words, so one anchor finds them all.
            rarest = sorted(set(words), key=lambda w: (-idf(w), w))[:1 if exact else ANCHORS]
            for place, word in enumerate(words):
                if word in rarest:
                    self.postings[word].append((t, place))
        self.anchors = set(self.postings)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], dict[str, float]]:
        """Places of exact phrases with their labels, and each notice's best share of words in place."""
        places, found = [], {}
        if self.anchors.isdisjoint(words):
            return places, found
        starts = defaultdict(set)
        for i, word in enumerate(words):
            if word in self.anchors:
                for t, place in self.postings[word]:
                    starts[t].add(i - place)
        for t, proposed in starts.items():
            label, template, keys, exact = self.templates[t]
            for start in sorted(proposed):
                if exact:
                    if start >= 0 and words[start:start + len(template)] == template:
                        places.append((start, label))
                    continue
                low = max(0, start - DRIFT)
                here = words[low:max(0, start + len(template) + DRIFT)]
                if all(any(here[i:i + len(k)] == k for i in range(len(here))) for k in keys):
                    share = sum(w in words[max(0, start + i - DRIFT):max(0, start + i + DRIFT + 1)]
                                for i, w in enumerate(template)) / len(template)
                    if share >= COVERAGE:
                        found[label] = max(share, found.get(label, 0.0))
        return places, found


def word_frequencies(docs: DataFrame) -> tuple[dict[bytes, int], int]:
    """In how many documents each word of the notices stands, and the number of documents."""
    vocabulary = {w for words, _ in PHRASES for w in text_words(words)} | {
        w for _, words, _ in NOTICES for w in text_words(words)}

    def count(batches):
        seen: Counter = Counter()
        for _, texts in text_chunks(batches):
            for text in texts:
                seen.update(vocabulary.intersection(text_words(text)))
            seen[b""] += len(texts)
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.binary()),
                                          "n": pa.array(list(seen.values()), pa.int64())})

    # One row for each word of the notices, however large the corpus is.
    rows = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(r["word"]): r["n"] for r in rows.collect()}
    return found, found.pop(b"", 0)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in every text; a null text has no words.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of the fixed phrases),
    ``first_word`` and ``last_word`` (the smallest and largest start of these,
    null without any), ``base_labels`` and ``labels`` (with those of notices;
    sorted, joined by commas, empty without any) and ``score``, the largest
    share of a phrase's or notice's words found in place.
    """
    index = NoticeIndex(*word_frequencies(docs))

    def scan(batches):
        for rows, texts in text_chunks(batches):
            out = defaultdict(list)
            for text in texts:
                words = text_words(text)
                places, notices = index.scan(words)
                base, starts = {label for _, label in places}, [start for start, _ in places]
                out["n_words"].append(len(words))
                out["n_base"].append(len(places))
                out["first_word"].append(min(starts, default=None))
                out["last_word"].append(max(starts, default=None))
                out["base_labels"].append(",".join(sorted(base)))
                out["labels"].append(",".join(sorted(base | set(notices))))
                out["score"].append(1.0 if base else max(notices.values(), default=0.0))
            kinds = {"base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}
            yield pa.RecordBatch.from_pydict(
                {"doc_id": rows.column("doc_id")} | {k: pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items()})

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double")


def license_query(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    return scan_licenses(table(spark, folder, "documents"))
