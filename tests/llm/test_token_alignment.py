"""Token alignment against a plain version that looks at whole texts."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from hisaab.llm import token_alignment
from hisaab.llm.common import byte_letters

SCHEMA = "doc_id long, text string, pair int, row int"


def made_up_texts():
    rng = random.Random(1)
    signs = [*"aAb'sSt12é́ß\x00\x1c\x85\n\t.,!漢😀 ▁", "  ", " the", " ing", " Wort", " <s>", "<0x0A>", "<|endoftext|>", "</s>"]
    return [None, "", " ", "The end.", "The end.", " \n x  y ", "a" * 4000, "the cat " * 2000, "one▁two three",
            "The cat.\nThe dog\nsat", "\nThe cat", " The cat", "The\n cat \nsat\n\ndown\n", "▁\nThe", "\n", "the\n'S\n1",
            *("".join(rng.choice(signs[:-10] if i % 3 else signs) for _ in range(rng.randrange(1, 40))) for i in range(1500)),
            *(" ".join(rng.choice(["the", "cat", "sat,", "über", "Straße", "l'été", "x12"]) for _ in range(30))
              for _ in range(50))]


def plain_alignment(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text."""
    folder, letters = os.environ["TOKENIZER_DIR"], byte_letters()
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = lambda i: bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) \
        else second.id_to_piece(i).replace("▁", " ").encode()
    aligned = []
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        bytes_a, bytes_b = [bytes(letters[c] for c in first.id_to_token(i)) for i in a], [*map(shown, b)]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {(" " + text).encode()}:
            aligned.append([])
            continue
        ends = [np.cumsum([*map(len, x)]).tolist() for x in (bytes_a, bytes_b)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        aligned.append([([i for i, e in zip(a, ends[0]) if start < e <= stop], [i for i, e in zip(b, ends[1]) if start < e <= stop])
                        for start, stop in zip([0, *cuts], cuts)])
    counts, highest = {}, {}
    for groups in aligned:
        for pair in {(i, j) for a, b in groups for i in a for j in b}:
            counts[pair] = counts.get(pair, 0) + 1
    for (i, _), n in counts.items():
        highest[i] = max(n, highest.get(i, 0))
    for groups in aligned:
        links = [(i, j) for a, b in groups for i in a for j in b]
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
               sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
               ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def expected(texts):
    return [(i, *row) for i, row in enumerate(plain_alignment(texts))]


def test_words_forgotten_between_texts(expected, monkeypatch):
    monkeypatch.setattr(token_alignment, "KEPT", 100)
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        aligner = token_alignment.Aligner(
            token_alignment.read_vocabulary(os.path.join(folder, "byte_bpe_50k.json")), file.read())
    for text, row in zip(made_up_texts(), expected):
        _, word = aligner.align([text])
        assert "".join(aligner.texts[i] for i in word)[:-1] == row[-1]
        assert aligner.sizes[:, word].sum(axis=1).tolist() == [*row[1:5]]


@pytest.mark.parametrize("most_pairs", [1 << 22, 0])
def test_alignment(docs, expected, most_pairs):
    rows = docs.select("doc_id", "text")
    assert sorted(map(tuple, token_alignment.align_documents(rows, most_pairs=most_pairs).collect())) == expected


def test_report(spark, docs, expected, tmp_path, monkeypatch):
    # Small blocks, so that several are added up.
    monkeypatch.setattr(token_alignment, "BLOCK", 100)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = token_alignment.aligned_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest()) for row in expected]


def test_perfect_hash():
    keys = np.random.default_rng(1).permutation(np.arange(0, 10**9, 9973))
    hashed = token_alignment.PerfectHash(keys)
    assert sorted(hashed.numbers(keys)) == list(range(len(keys)))
    with pytest.raises(KeyError):
        hashed.numbers(np.array([1]))


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(nothing).count() == 0
