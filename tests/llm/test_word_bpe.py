"""Byte-pair encoding against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
import tokenizers

from hisaab.llm import word_bpe

SCHEMA = "doc_id long, text string, ids int, decoded int"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    rng = random.Random(1)
    signs = [*"aAbB'sStT1 2Σσİéß́\x1c\x85\n.,!漢😀 ", "<|endoftext|>", "<|startoftext|>", "'ll", "ing", "The"]
    return [None, "", " \n ", "The end.", "The end.", "a" * 5000, "ab" * 700 + " " + "the cat " * 3000,
            *("".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(3000))]


def test_same_ids_and_text_as_the_library(spark, path, tmp_path):
    rows = list(enumerate(made_up_texts()))
    spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    library = tokenizers.Tokenizer.from_file(path)
    expected = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(decoded.encode()).hexdigest()))
    got = word_bpe.encoded_documents(spark, str(tmp_path), path)
    assert sorted(map(tuple, got.collect())) == expected


def test_words_get_the_same_ids_whatever_was_met_before(path):
    vocabulary = word_bpe.read_vocabulary(path)
    texts = [t or "" for t in made_up_texts()[:500]]
    together = word_bpe.Encoder(vocabulary).encode(texts)
    encoder = word_bpe.Encoder(vocabulary)
    assert [encoder.encode([t])[0] for t in texts] == together


def test_words_in_use_are_merged_once(path, monkeypatch):
    """Each text has the same word with other signs, and a new word; few words are kept."""
    monkeypatch.setattr(word_bpe, "KEPT", 200)
    encoder, merged, rng = word_bpe.Encoder(word_bpe.read_vocabulary(path)), [], random.Random(2)
    merge = encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda words: merged.extend(words) or merge(words))
    library = tokenizers.Tokenizer.from_file(path)
    for _ in range(300):
        text = f"often{rng.choice('.,!?')} " + "".join(rng.choices("abcdefghij", k=12))
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert merged.count(b"often") == 1
    assert len(encoder.merged.ids) + len(encoder.merged.older) < 60


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        word_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_no_documents(spark, path):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert word_bpe.encode_documents(nothing, word_bpe.read_vocabulary(path)).count() == 0
