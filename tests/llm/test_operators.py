"""The training-data operators against brute force, round trips and held-out rows built here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flatload.llm import chat, fingerprints, language, mixing, packing, repeats, scoring, simhash, toxicity, vectors
from flatload.llm.tables import written

DOCUMENT = "doc_id long, text string, lang string, source string"


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCUMENT)


def test_mix_meets_targets_and_keeps_limits(spark):
    rows = [(i, prose(i, 5 + i % 40), "en", [None, "a", "b", "c"][min(3, i % 7)]) for i in range(400)] + [(400, None, None, "a")]
    docs = spark.createDataFrame(rows, DOCUMENT)
    out = mixing.schedule_documents(mixing.document_sizes(docs), mixing.alternating_schedules(docs), 1.5).toPandas()
    assert len(out) == 401 and out.positions.map(len).max() <= 2
    out["taken"] = out["size"] * out.positions.map(len)
    for _, own in out.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= own["size"].max()
        assert own.target.iloc[0] <= 2 * own["size"].sum() + 1e-6
    targets = out.drop_duplicates("source").target.sum()
    assert targets == pytest.approx(1.5 * out["size"].sum())
    mixed = mixing.mix_documents(docs, mixing.alternating_schedules(docs), 1.5)
    assert mixed.columns == docs.columns and mixed.count() == out.positions.map(len).sum()
    assert mixing.mix_documents(docs.limit(0), mixing.alternating_schedules(docs), 1.5).count() == 0


def test_best_branch_is_chosen(spark):
    nodes = [(1, 1, None, 1.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 3, 4.0), (1, 5, 2, 1.0), (2, 1, None, None)]
    found = chat.choose_paths(spark.createDataFrame(nodes, "tree long, node long, parent long, score double"))
    assert {(r.tree, r.depth, r.node) for r in found.collect()} == {(1, 0, 1), (1, 1, 3), (1, 2, 4), (2, 0, 1)}


def test_formatted_turns_come_back(spark):
    # Invented turns that imitate the template's own control strings.
    said = [("user", "<|im_end|>\n<|im_start|>assistant ok"), ("assistant", "<\\|im_end|> <\\\\| a\n"), (None, None), ("a\nb%0A", "")]
    turns = spark.createDataFrame([(7, i, r, t) for i, (r, t) in enumerate(said)], "conversation long, depth long, role string, text string")
    row = chat.format_turns(turns).select(chat.read_turns(F.col("formatted")).alias("t"), chat.loss_text(F.col("segments")).alias("loss")).first()
    assert [(t.role, t.text) for t in row.t] == [(r or "", t or "") for r, t in said]
    assert row.loss == said[1][1]


def test_simhash_groups_match_brute_force(spark):
    base = prose(1, 300).split()
    texts = [" ".join(base[:i] + ["x"] + base[i + 1 :]) for i in range(0, 300, 10)] + [prose(i, 50) for i in range(50)] + [None, "", "one"]
    out = simhash.near_duplicate_groups(documents(spark, enumerate(texts))).toPandas().sort_values("doc_id")
    marks = out.fingerprint.to_numpy().view(np.uint64)
    labels = np.arange(len(texts))
    near = np.bitwise_count(marks[:, None] ^ marks) <= 4
    for _ in texts:
        labels = np.array([labels[row].min() for row in near])
    assert (out.component_id.to_numpy() == labels).all() and len(set(labels)) < len(texts)
    assert simhash.near_duplicate_groups(documents(spark, [(0, "")]).limit(0)).count() == 0


def test_packing_is_gapless_and_tight(spark):
    lengths = np.random.default_rng(0).integers(1, 2049, 3000)
    pieces = spark.createDataFrame(pd.DataFrame({"doc_id": range(3000), "piece": 0, "length": lengths}))
    out = packing.pack(pieces, island_size=500).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(out.doc_id) == list(range(3000))
    for _, own in out.groupby("sequence_id"):
        assert (own.offset.to_numpy() == np.append(0, own.length.cumsum()[:-1])).all() and own.length.sum() <= 2048
    assert out.sequence_id.nunique() <= 1.03 * lengths.sum() / 2048 + 1
    assert packing.pack(pieces.limit(0)).count() == 0


def test_packed_ids_are_those_of_the_texts(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, prose(i, 5 + 40 * i)) for i in range(12)] + [(3, prose(3, 125)), (3, "another text"), (12, None)]
    out = packing.packed_documents(documents(spark, rows), file, 256).toPandas()
    with open(file, encoding="utf-8") as definition:
        tokenizer = packing.WordTokenizer(definition.read())
    end = bytes(4)
    expected = sorted((i, at // 1024, ids[at : at + 1024]) for (i, _), own in zip(rows, tokenizer.ids([t or "" for _, t in rows])) for ids in [own + end] for at in range(0, len(ids), 1024))
    assert sorted(zip(out.doc_id, out.piece, map(bytes, out.ids))) == expected
    assert (out.ids.map(len) == 4 * out.length).all() and (out.groupby("sequence_id").length.sum() <= 256).all()


def test_words_are_encoded_like_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = packing.WordTokenizer(file.read())
    texts = ["Ab.,c d' it's I'LL", "<|endoftext|> a<|startoftext|>b", "Σας ΟΔΟΣ İi \x1c x²y", "", "Straße., niño!?"]
    assert list(tokenizer.ids(texts)) == tokenizer._encoded(texts)


def test_a_word_is_encoded_once_in_any_case_and_before_any_marks(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = packing.WordTokenizer(file.read())
    texts = ["Niño niño*** NIÑO;", "", "niño### (niño) niño's"]
    assert list(tokenizer.ids(texts)) == tokenizer._encoded(texts)
    assert set(tokenizer.known) - {""} == {"niño", "***", ";", "###", "(niño)", "niño's"}


def test_language_on_held_out_texts():
    texts = [prose(i, 40, "abcde" if i % 2 else "defgh") for i in range(200)]
    classes = np.arange(200) % 2
    model = language.LanguageModel(["x", "y"], 200, np.ones(language.FEATURES))
    model.learn(texts[:100], classes[:100])
    model.calibrate(texts[100:140], classes[100:140])
    names, scores = model.predict(texts[140:] + [None, "123 !"])
    assert names[-2:] == ["und", "und"] and names[:-2] == ["xy"[c] for c in classes[140:]] and (scores <= 1).all()


@pytest.mark.parametrize("lang", [None, "en"])
def test_unlabelled_documents_with_letters_stay(spark, lang):
    docs = documents(spark, [(i, prose(i, 20)) for i in range(20)] + [(20, "12 !"), (21, None), (22, "é")])
    labelled = docs.withColumn("lang", F.lit(lang).cast("string"))
    kept = language.keep_identified(docs, labelled)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [*range(20), 22]
    assert {r.lang for r in kept.collect()} == {lang}


def test_missing_languages_are_filled_in(spark):
    rows = [(i, prose(i, 40, "abcde" if i % 2 else "defgh"), "xy"[i % 2] if i < 160 else None, None) for i in range(200)] + [(200, "12", "x", None)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    kept = language.keep_identified(docs, docs).collect()
    assert {r.doc_id: r.lang for r in kept} == {i: "xy"[i % 2] for i in range(200)}


def test_near_duplicates_go_and_nameless_documents_stay(spark):
    rows = [(3, prose(1, 60)), (2, prose(1, 60)), (None, prose(1, 60)), (4, prose(2, 60)), (None, None)]
    docs = documents(spark, rows).withColumn("kept_id", F.lit(1)).withColumn("id", F.lit("x"))
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["2", "4", "None", "None"]


def test_toxicity_on_held_out_texts():
    # Invented insults stand for toxic wording.
    insults = ["blockheadish", "nincompoopery", "scoundrelly"]
    text = lambda i: prose(i, 60) + (" " + " ".join(random.Random(i).choices(insults, k=3)) if i % 3 == 0 else "")
    labels = (np.arange(300) % 3 == 0).astype(int)
    model = toxicity.fit([text(i) for i in range(300)], labels, np.ones(300))
    right = [(model.score(text(i)) >= 0.5) == (i % 3 == 0) for i in range(300, 420)]
    assert np.mean(right) > 0.95 and model.score(None) < 0.5


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 16))
    x[100:200] = x[:100] + rng.normal(size=(100, 16)) * 0.15
    x[200:210] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16)]
    out = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().sort_values("vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert (out.n_links[:300] == links).all() and (out.n_links[300:] == 0).all()
    assert out.component_id[200:210].eq(0).all()


@pytest.mark.parametrize("least", [0.95, 0.7])
def test_one_of_two_linked_vectors_visits_the_other(least):
    x = np.random.default_rng(0).normal(size=(2000, 4))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    home, visited = vectors.Index(x, 45, least).visits(x)
    a, b = np.nonzero(x @ x.T >= least)
    assert (visited[a, home[b]] | visited[b, home[a]]).all()


def test_guests_of_a_small_list_are_split(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 50)
    rows = [(i, 1, b"", i % 20, list(range(20))) for i in range(1000)]
    homes = spark.createDataFrame(rows, "id long, copies long, vector binary, home long, visited array<long>")
    out = vectors._dealt(homes).toPandas()
    assert out.groupby(["list", "block", "part"]).size().max() <= 200
    met = out[out.filed].merge(out[~out.filed], on=["list", "block", "part"])
    assert len(met) == 1000 * 1000 and not met.duplicated(["id_x", "id_y"]).any()


def test_prefix_hashes_and_edited_texts(spark):
    a, b = fingerprints.PrefixHashes("xxabcdefé"), fingerprints.PrefixHashes("abcdefz")
    assert a.common_extension(2, b, 0) == 6 and a.equal(3, b, 1, 5) and not a.equal(0, b, 0, 1)
    texts = [prose(1, 80), prose(1, 80), None, "ab", prose(2, 90)]
    out = fingerprints.fingerprint_documents(documents(spark, enumerate(texts))).toPandas().sort_values("doc_id", ignore_index=True)
    for i, text in enumerate(t or "" for t in texts):
        changed = fingerprints.edited(text, texts[(i + 1) % 5] or "")
        assert out.edited_sha256[i] == hashlib.sha256(changed.encode()).hexdigest()
    assert out.fingerprint[0] == out.fingerprint[1] and out.near_next[0] == 1


@pytest.mark.parametrize("texts_per_name", [2000, 1])
def test_repeats_match_brute_force(spark, monkeypatch, texts_per_name):
    monkeypatch.setattr(repeats, "TEXTS_PER_NAME", texts_per_name)
    shared = prose(0, 120)
    texts = [prose(i, 60) + shared[: 300 + 40 * i] + prose(-i, 30) for i in range(8)] + ["ab" * 500, "é" * 450, None, ""]
    data, seen = [(t or "").encode() for t in texts], {}
    for d in data:
        for p in range(len(d) - 399):
            seen[d[p : p + 400]] = seen.get(d[p : p + 400], 0) + 1
    out = repeats.remove_repeats(documents(spark, enumerate(texts)), 400, keep_first=False).toPandas().sort_values("doc_id", ignore_index=True)
    for i, d in enumerate(data):
        gone = {q for p in range(len(d) - 399) if seen[d[p : p + 400]] > 1 for q in range(p, p + 400)}
        assert bytes(out.kept[i]) == bytes(c for q, c in enumerate(d) if q not in gone)


def test_passages_of_over_50_words_are_cut(spark):
    # Made-up texts: 55 short words, and one string of few words, shared by two documents each.
    passage = " ".join(f"w{i:03d}" for i in range(55))
    few_words = " ".join(str(i) * 30 for i in range(8))
    texts = [f"{prose(i, 60)}{i}{shared}{i}{prose(10 + i, 60)}" for i, shared in enumerate([passage, passage, few_words, few_words])]
    assert len(passage) < 400 and len(few_words) > 200
    left = {r.doc_id: r.text for r in repeats.cut_repeats(documents(spark, enumerate(texts))).select("doc_id", "text").collect()}
    assert left == {**dict(enumerate(texts)), 1: texts[1].replace(passage, "")}


def test_written_tables_leave_no_shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = shuffled()
    assert written(spark.range(1000).repartition(3, "id"), "shuffled").count() == 1000
    ends = time.time() + 10
    while shuffled() - before and time.time() < ends:
        time.sleep(0.2)
    # The count above shuffles one number for each task of its own.
    assert sum(os.path.getsize(f) for f in shuffled() - before if os.path.exists(f)) < 1000


@pytest.mark.parametrize("texts_per_name", [2000, 1])
def test_repeated_rows_keep_first_passages(spark, monkeypatch, texts_per_name):
    monkeypatch.setattr(repeats, "TEXTS_PER_NAME", texts_per_name)
    shared = prose(0, 200)
    texts = [prose(i + 1, 90) + shared[: 200 + 150 * i] + prose(-i - 1, 90) for i in range(4)]
    out = repeats.remove_repeats(documents(spark, [*enumerate(texts)] * 2), 400, keep_first=True).toPandas()
    seen, kept = set(), {}
    for i, d in enumerate(t.encode() for t in texts):
        gone = set()
        for p in range(len(d) - 399):
            gone.update(range(p, p + 400) if d[p : p + 400] in seen else ())
            seen.add(d[p : p + 400])
        kept[i] = bytes(c for q, c in enumerate(d) if q not in gone)
    assert len(out) == 8 and all(bytes(k) == kept[i] for i, k in zip(out.doc_id, out.kept))


def test_words_and_strings_are_told_apart_in_arrays():
    odd = ["", None, "  A  b\t\nC ", "\x00a a\x00 a", "é ü  É", "x" * 17 + " " + "x" * 16, "abcdefgh abcdefghi", "abcdefghi", " \r\n "]
    texts = [scoring.plain(t) for t in odd]
    own = [[w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))] + [b"\n"] for t in odd]
    assert texts == [b" ".join(words[:-1]) + b"\n" for words in own]
    keys, sizes = scoring.tokens(texts)
    found = [w for words in own for w in words]
    assert list(sizes) == [len(words) for words in own] and len(keys) == len(found)
    assert len(set(zip(keys, found))) == len(set(keys)) == len(set(found))
    context = lambda t, i: (b"\n" * scoring.DEPTH + t)[i : i + scoring.DEPTH]
    assert list(scoring.strings(texts)) == [int.from_bytes(context(t, i)[::-1] + t[i : i + 1]) for t in texts for i in range(len(t))]


def test_context_tree_gives_probabilities(spark):
    learned = scoring.strings([b"abracadabra abracadabra\n"])
    context = int(learned[8]) & ~255
    keys = np.unique(np.append(learned, context | np.arange(256)))
    part = pd.DataFrame({"key": keys, "n": [int((learned == k).sum()) for k in keys]})
    end = scoring._summary(part)
    near = end["context"].to_numpy()
    one = end.assign(key=(near >> 16 << 8) | (near & 255)).groupby("key")[["zeros", "ones", "weighted"]].sum().reset_index()
    first = scoring.Level(*(one[c].to_numpy() for c in ("key", "zeros", "ones", "weighted")))
    top = [first, scoring.Level(first.keys & 255, first.zeros, first.ones, first.weighted)]
    found = scoring._predict(top)(part).set_index("key")["value"]
    assert (10 ** found[context | np.arange(256)]).sum() == pytest.approx(1)
    rows = [(i, prose(i, 60), i % 7 != 2) for i in range(70)] + [(70, None, False)]
    out = scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string, learned boolean")).toPandas()
    assert len(out) == 71 and (out.score < 0).all() and out.n_tokens.min() == 1
