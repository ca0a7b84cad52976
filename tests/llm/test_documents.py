"""Operators over documents, on small rows with nulls, empty texts, ties and repeats."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from hisaab.llm import (exact_dedup, language_id, line_dedup, mixing, packing, passage_dedup, sharding,
                        simhash, toxicity)

SCHEMA = "doc_id long, text string, source string, name string, kept int, size int"


def made_up_texts():
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeo") for _ in range(rng.randint(2, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared, long = text(60), text(3000)
    near = long.split()
    near[10] = "changed"
    lines = [text(12) for _ in range(4)]
    return [None, "", " \t\n", "...", "Ab C", "aB c", "É", "é", shared, text(5) + "\n" + shared + "\n" + text(8),
            long, long.upper(), " ".join(near), "\n".join(lines), "x\n" + "\n".join(lines[1:]),
            *(text(rng.randint(1, 90)) for _ in range(25)), "b" * 300, "b" * 300,
            # Made up for the test: a text that holds the vocabulary's added token.
            "one.<|endoftext|>Start <|endoftext|> again<|endoftext|>"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns named like those that the operators make.
    return spark.createDataFrame(
        [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", 1, 1) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return (text or "").encode().lower()


def test_exact_duplicates(docs, texts):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(lowered(t), []).append(i)
    rows = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs).collect()}
    for i, t in texts.items():
        own = groups[lowered(t)]
        assert (rows[i]["keep_id"], rows[i]["group_size"], rows[i]["kept"]) == (max(own), len(own), i == max(own))
        assert bytes(rows[i]["digest"]) == hashlib.sha256(lowered(t)).digest()
    kept = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(map(max, groups.values()))


def test_near_duplicates(docs, texts):
    def expected(text):
        words = lowered(text).split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints, part = {i: expected(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    part[a] = part[b] = min(part[a], part[b])
    rows = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == part


def test_search_keys_meet_within_four_bits():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    changed = prints.copy()
    for i in range(len(prints)):
        for bit in rng.choice(64, 4, replace=False):
            changed[i] ^= np.uint64(1) << np.uint64(bit)
    for a, b in zip(simhash.search_keys(prints), simhash.search_keys(changed)):
        assert (set(a) & set(b)) - {-1}


def test_keys_with_many_fingerprints_are_tiled(spark):
    prints = [(1 << a) | (1 << b) for a in range(20) for b in range(a)]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), tile=8)
    roots = simhash.connected_components(links)
    assert {r["root"] for r in roots.collect()} == {min(prints)} and roots.count() == len(prints) - 1


def test_repeated_passages(docs, texts):
    seen, rows = set(), {r["doc_id"]: r for r in passage_dedup.repeated_passages(docs).collect()}
    for i, t in texts.items():
        data = (t or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        assert rows[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert sum(r["stop"] - r["first"] for r in rows[i]["removed"]) == len(gone)


def test_repeated_lines(docs, texts):
    removed = {r["doc_id"]: r["removed"] for r in line_dedup.repeated_lines(docs).collect()}
    # 13 and 14 share three lines of twelve words; 8 and 9 a line of sixty.
    assert removed[14] == [1, 2, 3] and removed[9] == [1] and 13 not in removed
    kept = {r["doc_id"]: r["text"] for r in line_dedup.delete_repeated_lines(docs).collect()}
    assert kept[14] == "x" and kept[13] == texts[13] and kept[0] is None


def plain_repeated_lines(texts, least):
    """Each document's lines in runs of at least ``least`` words that end before a later copy begins."""
    lines = [(t or "").split("\n") for t in texts]
    runs, removed = {}, [set() for _ in texts]
    for i, own in enumerate(lines):
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                if sum(len(x.split()) for x in own[a:b]) >= least:
                    runs.setdefault(tuple(own[a:b]), []).append((i, a, b))
    for places in runs.values():
        first = places[0]
        for i, a, b in places[1:]:
            if i != first[0] or a >= first[2]:
                removed[i].update(range(a, b))
    return {i: sorted(r) for i, r in enumerate(removed) if r}


def test_repeated_lines_against_all_runs(spark):
    rng = random.Random(5)
    texts = ["a b c\n" * 2 + "a b c", "a b c\n" * 5] + [
        "\n".join(rng.choice(["a b c", "d e", "f", "", "g h i j"]) for _ in range(rng.randrange(9))) for _ in range(25)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r["doc_id"]: r["removed"] for r in line_dedup.repeated_lines(rows, least_words=6).collect()}
    assert removed == plain_repeated_lines(texts, 6) and 0 not in removed


def test_longer_runs_of_lines_leave_no_more_joins(spark):
    """Joins of every doubled length are done once, not again by each later step that reads them."""
    joins = []
    for line in ("a b c", "a"):
        text = "\n".join(f"{line}{i}" for i in range(20))
        found = line_dedup.repeated_lines(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string"), 9)
        joins.append(found._jdf.queryExecution().optimizedPlan().toString().count("Join"))
        assert [r["doc_id"] for r in found.collect()] == [2]
    assert joins[0] == joins[1]


def test_shards_are_even(docs, texts):
    rows = sharding.shard(docs.where("doc_id < 10 or doc_id > 11"), shards=4).collect()
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(len((t or "").encode()) + 1 for i, t in texts.items() if i not in (10, 11))


def test_shards(docs, texts):
    rows = sharding.shard(docs, shards=4).collect()
    assert {r["doc_id"]: r["text_crc32"] for r in rows} == {i: zlib.crc32((t or "").encode()) for i, t in texts.items()}
    for s in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))


def test_packing(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    import tokenizers

    encoder = tokenizers.Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, most=64).collect()
    by_document, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r["piece"], r["offset"])):
        by_document.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for i, t in texts.items():
        ids = encoder.encode(t or "", add_special_tokens=False).ids + [2]
        assert sum(r["length"] for r in by_document[i]) == len(ids)
        for r in by_document[i]:
            own = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4").tobytes()
            assert zlib.crc32(own) == r["ids_crc32"]
    # Hardly more sequences than the tokens fill.
    assert len(by_sequence) <= 1 + 1.03 * sum(r["length"] for r in rows) / 64
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64


@pytest.mark.parametrize("text", ["a  b", "a\n b", "a \n b", " a", "a ", "it's 12 x3\n\n  y", "  x", "", " "])
def test_words_are_tokenized_as_in_the_whole_text(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = packing.Tokenizer(packing.read_vocabulary(path))
    assert tokenizer.ids(text) == np.array(tokenizer.encoding.encode_ordinary(text), "<u4").tobytes()


def test_added_tokens_treat_their_surroundings_as_declared():
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, vocabulary = tokenizers.Tokenizer.from_file(path), packing.read_vocabulary(path)
    # Made-up tokens.
    added = [{"content": "<l>", "lstrip": True}, {"content": "<r>", "rstrip": True},
             {"content": "word", "single_word": True}, {"content": "<l>>"}]
    encoder.add_special_tokens([tokenizers.AddedToken(**t) for t in added])
    tokenizer = packing.Tokenizer(packing.Vocabulary(
        vocabulary.tokens, [t | {"id": encoder.token_to_id(t["content"])} for t in added]))
    for text in ("a  <l>  b", "a  <r>  b", "a word, words", "a <l>> b", "<r> \n <l> <r>", "sword"):
        ids = encoder.encode(text, add_special_tokens=False).ids
        assert tokenizer.ids(text) == np.array(ids, "<u4").tobytes()


def test_mixing(docs, texts):
    rows = mixing.mix(docs).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(r["target"] <= 3 * r["source_size"] and r["epochs"] <= 3 for r in rows)
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(5)).collect())


def test_better_documents_are_taken_more_often(spark):
    rows = [(i, "a b c d", ["x", "y"][i % 2]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    quality = docs.select("doc_id", F.when(F.col("doc_id") % 4 < 2, 2.0).otherwise(0.5).alias("weight"))
    # Source y gets less than it has, so its documents compete.
    taken = [r["doc_id"] % 4 < 2 for r in mixing.mix(docs, quality).where("source = 'y' and epochs > 0").collect()]
    assert sum(taken) > 0.6 * len(taken)


def test_languages(spark):
    learnt = [(i, "the cat and the dog", "en") for i in range(9)] + [(i, "le chat et le chien", "fr") for i in range(9)]
    model = language_id.train(spark.createDataFrame(learnt, "doc_id long, text string, lang string"))
    assert model.predict(["the dog", "LE CHIEN", None, "12 .", ""])[0] == ["en", "fr", "und", "und", "und"]


def test_scores_do_not_depend_on_other_texts(spark):
    learnt = [(i, "my cat and my dog", "en") for i in range(9)] + [(i, "mon chat et mon chien", "fr") for i in range(9)]
    model = language_id.train(spark.createDataFrame(learnt, "doc_id long, text string, lang string"))
    texts = ["my dog", "mon", "dog", "", "my  chien"]
    together = model.predict(texts)
    alone = [model.predict([t]) for t in texts]
    assert together[0] == [k for (k,), _ in alone] and together[1].tolist() == [s[0] for _, s in alone]
    assert model.predict(["my dog " * 100_000])[0] == ["en"]


def test_pipeline(spark, tmp_path):
    """Made-up documents: copies, near copies, texts without a letter, missing languages."""
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choice("abcdeo") for _ in range(5)) for _ in range(n))
    texts = [text(300) for _ in range(40)]
    rows = [(i, t, "en" if i % 2 else None, "s") for i, t in enumerate(texts)]
    rows += [(100, texts[0].upper(), "en", "s"), (101, texts[1] + " end", "en", "s"), (102, "12 .", "en", "s"), (103, None, "en", "s")]
    schema = "doc_id long, text string, lang string, source string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    stage = corpus_pipeline.identify_languages(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert {r["lang"] for r in stage.collect()} == {"en"} and stage.count() == len(rows) - 2
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {100, *range(1, 40)}


def test_unlabelled_documents_keep_their_place(spark):
    docs = spark.createDataFrame([(1, "the dog", None), (2, "12 .", None), (3, None, None), (4, "é", None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_toxicity(spark):
    # Made-up labels: documents that hold the word "nasty" are toxic.
    rows = [(f"plain words here {i % 5}. " * 3 + (f"{i} nasty {i * i}. " if i % 3 == 0 else ""), int(i % 3 == 0))
            for i in range(90)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    score, worst = model.score("All is well. Such a nasty day. Good night.")
    assert score > 0.5 and worst == "Such a nasty day."
    assert model.score("All is well. Good night.")[0] < 0.5 and model.score(None)[0] == 0
    assert model.score("All is well. " * 10_000)[0] < 0.5


def test_long_clean_documents_are_not_toxic():
    model = toxicity.SentenceModel({"odd ": 2.0, "nasty ": 9.0})
    for clean in ("All is well. ", "An odd day. "):
        score, worst = model.score(clean * 10_000)
        assert score < 0.5 and worst is None
        score, worst = model.score(clean * 10_000 + "A nasty day.")
        assert score > 0.5 and worst == "A nasty day."


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, exact_dedup.drop_exact_duplicates, simhash.near_duplicates,
    simhash.drop_near_duplicates, passage_dedup.repeated_passages, line_dedup.repeated_lines, sharding.shard,
    packing.pack_documents, mixing.mix, mixing.mix_documents])
def test_empty_tables(nothing, operator):
    assert operator(nothing).count() == 0
