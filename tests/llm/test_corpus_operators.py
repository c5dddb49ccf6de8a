"""Corpus operators on small made-up tables: against brute force, by exact round trips, and on odd rows."""

import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (contamination, identifiers, languages, licences, line_chunks, neighbours, packing,
                         similar_texts, token_files, toxicity)
from tessera.llm.tokens import Encoder, share_tokenizer

ODD = [(1, None), (2, ""), (3, " \n "), (4, "12 !!"), (5, "one"), (5, "one"), (6, "word " * 30_000)]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, wordless, repeated and very long texts, with columns that clash with internal names."""
    return spark.createDataFrame(ODD, SCHEMA).withColumns({"k": F.lit("x"), "n": F.lit(None).cast("int")})


def _texts(seed: int, n: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(400)}" for _ in range(words)) for _ in range(n)]


def test_similar_texts_match_brute_force(spark):
    rng = random.Random(3)
    texts = _texts(1, 30, 60)
    for base in texts[:6]:
        for _ in range(6):
            words = base.split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(60)] = "new"
            texts.append(" ".join(words))
    rows = list(enumerate([*texts, None, "", "a b", "A b"]))
    sets = {i: {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set()
            for i, t in rows}
    lowest = {i: i for i in sets}
    for _ in sets:  # passes until labels settle
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    lowest[a] = min(lowest[a], lowest[b])
    found = similar_texts.similarity_classes(spark.createDataFrame(rows, SCHEMA), 4, 85).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {i: (len(sets[i]), lowest[i]) for i in sets}
    assert len(set(lowest.values())) < len(sets)


def test_similar_texts_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK_SHINGLES", 100)
    base = _texts(2, 1, 60)[0].split()
    rows = [(k, " ".join([*base[:-1], f"end{k}"])) for k in range(12)]
    found = similar_texts.similarity_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["component_id"] for r in found} == {0}


def test_odd_rows_have_defined_results(spark, odd, tmp_path):
    assert similar_texts.similarity_classes(odd).count() == len(ODD)
    assert {(r[0], r[1]) for r in languages.predict_languages(odd, languages.Model(["en"])).collect()} == {
        (1, "und"), (2, "und"), (3, "und"), (4, "und"), (5, "en"), (6, "en")}
    assert all(r["weight"] == 0 for r in toxicity.score_texts(odd, ({}, 1.0, 0.0)).collect())
    assert licences.licence_statements(odd).count() == 0
    assert identifiers.personal_data(odd).count() == 0
    kept = line_chunks.without_repeated_chunks(odd)
    assert kept.columns == [*odd.columns, "removed_words"] and kept.count() == len(ODD)
    assert sorted((r["doc_id"], r["text"]) for r in kept.where("text is not null").collect()) == sorted(ODD[1:])
    pieces = packing.pack_documents(odd).collect()
    assert {r["doc_id"] for r in pieces} == {1, 2, 3, 4, 5, 6}
    token_files.write_token_files(odd, f"{tmp_path}/tokens")
    assert token_files.read_token_digests(spark, f"{tmp_path}/tokens").count() == len(ODD)
    benchmark = spark.createDataFrame([(1, None), (2, "too short"), (3, "word word word word word")], "item_id long, text string")
    assert [r["doc_id"] for r in contamination.contaminated(odd, benchmark).collect()] == [6]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (similar_texts.similarity_classes(docs), line_chunks.without_repeated_chunks(docs),
                   packing.pack_documents(docs), identifiers.personal_data(docs), licences.licence_statements(docs),
                   neighbours.nearest_neighbours(vectors, F.lit(True))):
        assert result.count() == 0


def test_repeated_passages_go_and_the_rest_stays(spark):
    long_line = " ".join(f"p{k}" for k in range(60))
    rows = [(1, f"alpha\n{long_line}\nbeta"), (2, f"gamma\n{long_line}"), (3, "short\x01\n\x01marked\n\nend\n"), (4, "beta")]
    found = {r["doc_id"]: r["text"] for r in line_chunks.without_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: rows[0][1], 2: "gamma", 3: rows[2][1], 4: "beta"}


def test_repeated_runs_of_short_lines_go_whole(spark):
    rng = random.Random(5)

    def lines(n: int) -> list[str]:
        return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 12))) for _ in range(n)]

    rows, left, seen = [], {}, []
    for i in range(40):
        above, below, passage = lines(3), lines(3), lines(30)
        rows += [(2 * i, "\n".join(lines(2) + passage + lines(2))), (2 * i + 1, "\n".join(above + passage + below))]
        left[2 * i], left[2 * i + 1] = rows[-2][1], "\n".join(above + below)
        seen.append(len(" ".join(passage).split()))
    rows.append((100, "\n".join(["again and again"] * 40)))
    left[100] = "\n".join(["again and again"] * 14)
    found = line_chunks.without_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == left
    assert [r["removed_words"] for r in sorted(found) if r["doc_id"] % 2] == seen


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 5000])
def test_packed_blocks_round_trip(n):
    ids = np.random.default_rng(n).integers(0, 50_000, n).astype("<u4")
    ids[:n // 40] = 2**32 - 1
    payload = token_files.pack(ids)
    assert np.array_equal(token_files.unpack(payload), ids)
    if n > 1024:
        assert np.array_equal(token_files.unpack_block(payload, 2), ids[2048:3072])


def test_encoder_equals_the_tokenizer_on_whole_texts(spark):
    encoder = Encoder(share_tokenizer(spark).value)
    texts = ["", " a", "a  b", "a\n b", "a \nb", "x\t\ty ", "don't 'the l'eau", "m² 3²", "a.\n\nB c.\nD, e.f", "é—ß...a ...",
             "<|endoftext|> a<|endoftext|> b", "plain words, and more words.", "a\x01, b", "a, ", "a,  b",
             "a,b,c. D),e ,f.\n\nG.\n h.\n", "x.5,y.\nZ ²,a"]
    want = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == want and encoder.encode(texts) == want


def test_packing_covers_every_id_once_with_little_padding(spark):
    rng = random.Random(5)
    rows = [(k, " ".join("token" for _ in range(rng.randrange(1, 3000)))) for k in range(300)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, SCHEMA)).toPandas()
    for key, place in (("doc_id", "start"), ("sequence_id", "offset")):
        ordered = pieces.sort_values([key, place])
        assert (ordered[place] == ordered.groupby(key)["length"].cumsum() - ordered["length"]).all()
    filled = pieces.groupby("sequence_id")["length"].sum()
    assert filled.max() <= 2048 and filled.sum() > 0.97 * 2048 * len(filled)
    assert (pieces.groupby("doc_id")["length"].sum() == pieces.groupby("doc_id")["doc_tokens"].first()).all()


def test_nonnegative_least_squares_is_optimal():
    rng = np.random.default_rng(2)
    a, b = rng.random((12, 30)), rng.normal(size=12)
    x = packing.nonnegative_least_squares(a, b)
    slope = a.T @ (b - a @ x)
    assert (x >= 0).all() and (slope < 1e-6).all() and abs(slope @ x) < 1e-6


def test_neighbours_reach_the_brute_force_ones(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16)).astype("float32")
    vectors[700:900] = vectors[3]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0]), (2004, [None] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                                          F.col("vec_id") % 20 == 0).toPandas()
    near = total = 0
    for query, group in found.groupby("query_id"):
        score = vectors.astype(float) @ vectors[query].astype(float)
        group = group.sort_values("rank")
        assert len(group) == 20 and query not in set(group["vec_id"])
        assert np.allclose(group["score"], score[group["vec_id"]]) and (np.diff(group["score"]) <= 0).all()
        least = np.sort(np.delete(score, query))[-20]
        near, total = near + (group["score"] >= least - 1e-9).sum(), total + 20
    assert len(found) == 75 * 20 and near >= 0.9 * total


def test_reordered_passages_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog while seven green frogs sing old songs"
    words = item.split()
    moved = " ".join(["noise", *words[8:], "between", *words[:8], "noise"])
    docs = spark.createDataFrame([(1, moved), (2, " ".join(words[::-1])), (3, "the quick brown fox ran")], SCHEMA)
    found = contamination.contaminated(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["covered_words"], r["tiles"]) for r in found] == [(1, 9, 16, 2)]


def test_licences_are_named_and_clean_text_is_not(spark):
    docs = spark.createDataFrame([(1, "Intro. Licensed under CC BY-NC 4.0. More."), (2, "I am under the weather"),
                                  (3, "This work is licensed under the GNU General Public License, version 2.")], SCHEMA)
    found = licences.licence_statements(docs).collect()
    assert sorted((r["doc_id"], r["licence"], r["first_word"]) for r in found) == [(1, "CC-BY-NC-4.0", 1), (3, "GPL-2.0", 0)]


@pytest.mark.parametrize("licence, text", [
    ("MIT", "Licensed under the MIT License"), ("ISC", "Released under the ISC licence."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("AGPL-3.0", "It is distributed under the GNU Affero General Public License v3.0"), ("CC-BY-3.0", "Licensed under CC BY 3.0."),
    ("GPL-1.0-or-later", "Licensed under the terms of the GNU General Public License."),
    ("BSD-2-Clause", licences._BSD_2 + " THIS SOFTWARE IS PROVIDED AS IS"),
    ("BSD-3-Clause", licences._BSD_2 + " * " + licences._BSD_3), (None, "Licensed under the Acme License")])
def test_usual_statements_name_their_licence_and_version(licence, text):
    found = licences.Templates(licences.TEMPLATES, 0.8).scan(f"Some words before. {text} And some after it.")
    assert [hit[0] for hit in found] == ([licence] if licence else [])


def test_grammar_weakens_negated_and_reported_insults():
    symbols = toxicity.Symbols({"moron": 2.0})  # made-up lexicon
    plain, negated = symbols.text_score("what a moron"), symbols.text_score("he is not a moron")
    reported, addressed = symbols.text_score("he said moron"), symbols.text_score("you moron")
    assert negated < reported < plain < addressed
    assert symbols.text_score("they will hurt") > 0 == symbols.text_score("it may hurt")


def test_held_out_toxicity_and_languages(spark, data_root):
    found = toxicity.document_toxicity(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    right, n = found.join(labels, "doc_id").agg(F.sum((F.col("predicted") == F.col("toxic")).cast("int")), F.count("toxic")).first()
    assert right >= 0.97 * n
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = languages.document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()


def test_personal_data_is_placed_like_by_plain_patterns(spark):
    # All addresses and numbers are made up for the test.
    text = ("é a@b.co_x@y.z, 1.2.3.4.5.6.7.8 999.1.1.1, 4111 1111-1111 1111 and +1 (988) 555-2485; 007.1.2.3 x@y "
            "12345678901234567890 4111111111111112 +12 a.b%c@mail.example.com")
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = {(r["kind"], r["start"], r["end"]) for r in
             identifiers.personal_data(spark.createDataFrame([(1, text)], SCHEMA)).collect()}
    for kind, pattern in patterns.items():
        want = {(kind, *m.span()) for m in re.finditer(pattern, text) if kind == "email" or
                9 <= len(re.sub(r"\D", "", m[0])) <= 15}
        assert {x for x in found if x[0] == kind} == want
    assert {text[a:b] for kind, a, b in found if kind == "ip"} == {"1.2.3.4", "5.6.7.8", "007.1.2.3"}
    assert {text[a:b] for kind, a, b in found if kind == "card"} == {"4111 1111-1111 1111"}


def test_contexts_of_known_data_give_other_identifiers_away(spark):
    rows = [(k, f"please write to contact user{k}@mail.example.com today") for k in range(30)]
    rows += [(50, "please write to contact agent-7734-x today"), (51, "version build-20240101 of it")]  # made up
    found = identifiers.personal_data(spark.createDataFrame(rows, SCHEMA)).where("kind = 'id'").collect()
    assert [(r["doc_id"], rows[30][1][r["start"]:r["end"]]) for r in found] == [(50, "agent-7734-x")]


def test_trust_is_followed_through_a_chain_of_contexts(spark):
    # All names and numbers are made up for the test.  Each context earns trust only by the word that the last one gave.
    texts, unique = [], iter("".join(x) for x in itertools.product("abcdefgh", repeat=4))
    for k, context in enumerate(["alpha", "beta", "gamma", "delta", "epsilon", "zeta"]):
        words = [f"user{k}{j}@mail.example.com" for j in range(7)]
        words += [f"member-000{k - 1}" if k else "guest1@mail.example.com", f"member-000{k}", f"other-0000{k}"]
        texts += [f"{next(unique)} {context} {word} {next(unique)}" for word in words]
    texts += [f"{next(unique)} build {word} {next(unique)}" for word in ("user00@mail.example.com", *map(str, range(10**8, 10**8 + 9)))]
    texts += ["alpha 12 times"]
    found = identifiers.personal_data(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).where("kind = 'id'").collect()
    want = {f"member-000{k}" for k in range(6)} | {f"other-0000{k}" for k in range(6)}
    assert {texts[r["doc_id"]][r["start"]:r["end"]] for r in found} == want


def test_checksums_are_of_little_endian_ids(spark, tmp_path):
    encoder = Encoder(share_tokenizer(spark).value)
    token_files.write_token_files(spark.createDataFrame([(7, "two words"), (3, "one")], SCHEMA), f"{tmp_path}/t")
    found = sorted(tuple(r) for r in token_files.read_token_digests(spark, f"{tmp_path}/t").collect())
    end, start, want = np.array([2], "<u4").tobytes(), 0, []
    for doc_id, text in ((3, "one"), (7, "two words")):
        ids = encoder.encode([text])[0] + end
        want.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert found == want


def test_copies_of_whole_texts_leave_no_fragment(spark):
    text = "\n".join(" ".join(words.split()[:k % 9 + 1]) for k, words in enumerate(_texts(8, 30, 9)))
    docs = spark.createDataFrame([(1, text), (2, text), (3, f"new\n{text}")], SCHEMA).withColumn("n_chars", F.length("text").cast("long"))
    kept = corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()
    assert {r["doc_id"]: r["text"] for r in kept} == {1: text, 3: "new"}


@pytest.mark.parametrize("labels", [[], ["a"], ["a", "b"], ["a", "b", "c", "d", "e"]])
def test_short_messages_stay_however_many_languages(spark, labels):
    letters = ["abcd", "efgh", "ijkl", "mnop", "qrst"]
    rng = random.Random(2)
    rows = [(20 * y + k, " ".join("".join(rng.choices(letters[y], k=5)) for _ in range(6)), labels[y] if labels else None)
            for y in range(max(1, len(labels))) for k in range(20)]
    docs = spark.createDataFrame([*rows, (900, "12 !!", None), (901, "uvwxyz zyxwvu vwxzuy", None)], f"{SCHEMA}, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {r[0] for r in rows} | ({901} if len(labels) < 2 else set())


def test_numbers_are_no_letters(spark):
    rows = [(k, t) for k, t in enumerate(["½ ² Ⅳ", "一", "12½", "a½b"])]
    found = languages.predict_languages(spark.createDataFrame(rows, SCHEMA), languages.Model(["en"])).collect()
    assert [r["lang_pred"] for r in sorted(found)] == ["und", "en", "und", "en"]


def test_nothing_is_toxic_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words here"), (2, None), (3, "others")], SCHEMA)
    for rows, toxic in (([], False), ([(1, 0)], False), ([(1, 1)], True)):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        found = toxicity.score_texts(docs, toxicity.fit_grammar(docs, labels, F.lit(True))).collect()
        assert [r["score"] >= 0.5 for r in found] == [toxic] * 3


def test_pipeline_keeps_one_of_repeated_rows_and_handles_an_empty_table(spark, tmp_path):
    schema = f"{SCHEMA}, lang string, source string, n_chars long"
    texts = _texts(9, 8, 60)
    rows = [(k, t, None, "s", len(t)) for k, t in enumerate(texts)]
    rows += [rows[0], rows[0], (1, "zz other text with the same id", None, "s", 30), (None, texts[2], None, "s", 9), (20, None, None, None, None)]
    for name, table, ids in (("some", rows, set(range(8))), ("none", [], set())):
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(table, schema).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        pieces = corpus_pipeline.run(spark, folder).collect()
        assert {r["doc_id"] for r in pieces} == ids
        assert sum(r["length"] for r in pieces) == sum({r["doc_id"]: r["doc_tokens"] for r in pieces}.values())
