import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from deskpulse.llm import tokens
from deskpulse.llm.packing import pack_documents
from deskpulse.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files
from deskpulse.llm.tokens import WordEncoder, tokenizer_path
from tests.llm.rows import ODD, SCHEMA, corpus

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
HARD = ["it's We'LL 'tis don't", "a  b\n\n c   d  \n x", "naïve Straße ÅNGSTRÖM İstanbul ΣΑΣ",
        "<|endoftext|> in a text", "x²½ 12345 a1b2 _under_score", "...!!! (a) [b] `c` {d} ~e 'f'", "é ́x",
        "tab\tb\r\nc\x1cd\x85e", "日本語 mixed テキスト", " lead and trail  "]


def library(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_the_library_on_whole_texts(name):
    rng = random.Random(5)
    parts = ["the", " ", "  ", "\n", "'s", "'", "é", "Word", "42", "#", ",", " ", "\t", "ß", "漢", "-", "<|endoftext|>"]
    texts = [t or "" for t in ODD] + HARD + ["".join(rng.choices(parts, k=30)) for _ in range(500)]
    ids = library(name)
    for text, got in zip(texts, WordEncoder(tokenizer_path(name)).encode(texts)):
        assert np.frombuffer(got, "<u4").tolist() == ids(text), text


@pytest.mark.parametrize("name", FILES)
def test_words_with_any_latin_letter_get_the_ids_of_the_library(name):
    letters = [chr(c) for c in range(0x180) if chr(c).isalpha()]
    texts = [form.format(c) for c in letters for form in ("{0}", "a{0}b", "A {0}{0}re", "{0}.")]
    ids = library(name)
    assert [np.frombuffer(x, "<u4").tolist() for x in WordEncoder(tokenizer_path(name)).encode(texts)] == [
        ids(t) for t in texts]


def test_words_are_not_encoded_again_when_the_first_memory_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 2)
    encoder = WordEncoder(tokenizer_path(FILES[0]))
    first = encoder.encode(["one two three, four"])
    encoder.tokenizer = encoder.model = None
    assert encoder.encode(["one two three, four"]) == first


@pytest.mark.parametrize("largest", [2, 300, 50_000, 2**32])
def test_packed_ids_come_back(largest):
    rng = np.random.default_rng(1)
    for n in (0, 1, 127, 128, 129, 5000):
        ids = (largest ** rng.random(n)).astype(np.uint64).clip(0, 2**32 - 1)
        words, offsets = pack_ids(ids)
        assert unpack_ids(words, offsets, n).tolist() == ids.tolist()
        assert len(offsets) == -(-n // 128)


def test_token_files_hold_every_document_in_order(spark, scratch):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "shard")
    write_token_files(docs, os.path.join(scratch, "tokens"), tokenizer_path(FILES[0]))
    got = [tuple(r) for r in read_token_files(spark, os.path.join(scratch, "tokens")).collect()]
    ids = library(FILES[0])
    coded = [(d, np.array(ids(t) + [2], "<u4")) for d, t, *_ in rows]
    assert sorted(((d, n, c) for d, _, n, c in got), key=str) == sorted(
        ((d, len(x), zlib.crc32(x.tobytes())) for d, x in coded), key=str)
    got.sort(key=lambda r: r[1])
    assert [r[1] for r in got] == np.cumsum([0] + [r[2] for r in got])[:-1].tolist()
    known = [r[0] for r in got if r[0] is not None]
    assert known == sorted(known) and got[0][0] is None


def test_packing_is_gapless_and_tight(spark):
    rows = corpus(n=150)
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "length")
    got = pack_documents(docs, tokenizer_path(FILES[1]), capacity=256).collect()
    ids = library(FILES[1])
    want = []
    for doc_id, text, *_ in rows:
        x = np.array(ids(text) + [0], "<u4")
        want += [(doc_id, i, s, len(x[s:s + 256]), zlib.crc32(x[s:s + 256].tobytes()))
                 for i, s in enumerate(range(0, len(x), 256))]
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == np.cumsum([0] + [n for _, n in held])[:-1].tolist()
        assert sum(n for _, n in held) <= 256
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / 256 + 1


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    assert pack_documents(docs, tokenizer_path(FILES[1])).collect() == []
    write_token_files(docs, os.path.join(scratch, "none"), tokenizer_path(FILES[0]))
    assert read_token_files(spark, os.path.join(scratch, "none")).collect() == []
