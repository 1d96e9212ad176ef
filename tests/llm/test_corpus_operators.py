"""Token counts, secrets, licence notices, mixing and the stages' treatment of whole tables."""

import os
import random
import string

import pytest
from pyspark.sql import functions as F

from txpulse.llm import contamination, licenses, mixing, quality_rules, secrets, simhash
from txpulse.llm.token_counts import PieceCounter, TokenTree, edited_text, read_ranks, token_tree, tree_tokens


def test_edited_counts_equal_counts_of_the_new_text():
    counter, rng = PieceCounter(read_ranks()), random.Random(6)
    signs = "ab 'sre \n\t12é,."
    for _ in range(3000):
        tree = TokenTree("".join(rng.choice(signs) for _ in range(rng.randint(0, 60))), counter, rng.choice([1, 5, 400]))
        for _ in range(3):
            start = rng.randint(0, len(tree.text) + 1)
            tree.edit(start, start + rng.randint(0, 8), "".join(rng.choice(signs) for _ in range(rng.randint(0, 6))))
            assert tree.tokens == len(counter.encoding.encode_ordinary(tree.text))
            if rng.random() < 0.5:
                tree = TokenTree(tree.text, counter, tree.leaf_chars, tree.to_store())


def test_an_edit_of_a_stored_tree_encodes_only_its_surroundings(spark, tmp_path):
    docs = spark.createDataFrame([(0, "word and text " * 5000), (1, ""), (2, None)], "doc_id long, text string")
    ranks, path = read_ranks(), str(tmp_path / "trees")
    docs.withColumn("tree", token_tree(spark, F.col("text"), ranks)).write.parquet(path)
    edits = F.array(F.struct(F.lit(30000).alias("start"), F.lit(30004).alias("end"), F.lit("new").alias("text")))
    edited = edited_text(spark, F.col("text"), F.col("tree"), edits, ranks)
    rows = spark.read.parquet(path).select("doc_id", tree_tokens(F.col("tree")).alias("before"), edited.alias("e"))
    rows = rows.withColumn("after", tree_tokens(F.col("e.tree"))).orderBy("doc_id").collect()
    encode = PieceCounter(ranks).encoding.encode_ordinary
    assert rows[0].e.n_encoded < 10 and rows[0].before == len(encode("word and text " * 5000))
    assert [r.after for r in rows] == [len(encode(r.e.text)) for r in rows]
    assert rows[1].e == rows[2].e and rows[1].before == rows[2].before == 0 and rows[1].e.text == "new"


def test_random_keys_near_sensitive_words_are_found():
    # This key is made up for the test.
    key = "Zk83hQpL0vWx92TbNsYq7RmE"
    text = f"the signing key of the service is {key} and nothing else"
    assert secrets.find_secrets(text) == [("novel", text.index(key), text.index(key) + len(key))]
    assert secrets.find_secrets("the key is configuration_repository_2 as always") == []
    assert secrets.redact(f"a password={key}, b") == "a [REDACTED], b"


def _made_up_key(length, seed=3):
    """Random characters as in base64; made up for the test."""
    return "".join(random.Random(seed).choices(string.ascii_letters + string.digits + "+/", k=length))


@pytest.mark.parametrize("length", [24, 40, 500])
def test_a_repeated_key_is_found_at_every_place(length):
    key = _made_up_key(length)
    assert secrets.redact(f"signing key: {key}\nsigning key: {key}\n") == "signing key: [REDACTED]\n" * 2
    assert key not in secrets.redact(f'signing_key={key}\n"key": "{key}"\n')


def test_long_keys_are_found_to_their_end():
    key = _made_up_key(2000)
    assert secrets.redact(f"key: {key} end") == "key: [REDACTED] end"
    # A part that another pattern finds doesn't hide the rest.
    key = key[:900] + "0123456789abcdef" * 2 + key[900:]
    assert secrets.redact(f"key: {key} end") == "key: " + "[REDACTED]" * 3 + " end"


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\\n", "\n    "])
def test_every_line_of_a_private_key_is_found(line_break):
    lines = [_made_up_key(64, seed) for seed in range(25)] + ["q8Zr5w=="]
    lines[7] = "".join(c for c in lines[7] if not c.isdigit()).ljust(64, "Q")
    text = line_break.join(["notes", "-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----", "more notes"])
    clean = secrets.redact(text)
    assert not any(line.strip("=") in clean for line in lines)
    assert clean.startswith("notes") and clean.endswith("-----END PRIVATE KEY-----" + line_break + "more notes")


def test_licence_notices(spark):
    texts = ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and more.",
             "Redistribution and use in source and binary forms, with or without modification, are permitted.",
             "permission is hereby refused", None, ""]
    rows = licenses.scan_licenses(spark.createDataFrame([(t, "kept") for t in texts], "text string, words string"))
    assert [r.notice_labels for r in rows.collect()] == [["mit"], ["bsd"], [], [], []]
    assert rows.columns[:2] == ["text", "words"] and rows.first().score == 1.0


def test_notices_with_a_changed_word_are_found(spark):
    """Any one word outside the key phrase can differ."""
    texts, labels = [], []
    for t in licenses.NOTICES:
        inside = range(t.phrase_place, t.phrase_place + len(t.phrase.split()))
        for i in set(range(len(t.words))) - set(inside):
            texts.append(" ".join(["some", *t.words[:i], "changed", *t.words[i + 1:], "text"]))
            labels.append([t.label])
    rows = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string"), names=[])
    assert [r.notice_labels for r in rows.collect()] == labels


def test_versions_and_variants_are_told_apart(spark):
    gnu = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
           "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
           "version.")
    bsd = ("Redistributions in binary form must reproduce the above notice in the documentation and/or other materials "
           "provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"")
    third = ("Neither the name of the holder nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission.")
    texts = {gnu.format("program", "General", 2): "gpl-2.0", gnu.format("program", "General", 3): "gpl-3.0",
             gnu.format("library", "Lesser General", "2.1"): "lgpl-2.1", gnu.format("program", "Affero General", 3): "agpl-3.0",
             bsd.format(""): "bsd-2-clause", bsd.format(third): "bsd-3-clause"}
    # A word that is rare in the corpus stands in some files at many places.
    texts |= {"affero endorse lesser " * 50 + text: label for text, label in texts.items()}
    rows = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string"), names=[],
                                  notices=licenses.VERSIONS).collect()
    assert [r.notice_labels for r in rows] == [[label] for label in texts.values()]


def test_budget_goes_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 1000), ("b", "z", 5000)], "top string, leaf string, tokens long")
    got = {r.leaf: r.budget for r in mixing.leaf_budgets(leaves, ["top", "leaf"], 1000, 1).collect()}
    assert got == pytest.approx({"x": 100, "y": 400, "z": 500})
    got = {r.leaf: r.budget for r in mixing.leaf_budgets(leaves, ["top", "leaf"], 4000, 1).collect()}
    assert got == pytest.approx({"x": 100, "y": 1000, "z": 2900})
    got = {r.leaf: r.budget for r in mixing.leaf_budgets(leaves, ["top", "leaf"], 9e9, 2).collect()}
    assert got == pytest.approx({"x": 200, "y": 2000, "z": 10000})
    got = mixing.leaf_budgets(leaves, ["top", "leaf"], 1000, 1, {"top": {"a": 3.0}, "leaf": {"y": 0.0}}).collect()
    assert {r.leaf: r.budget for r in got} == pytest.approx({"x": 100, "z": 900})


def test_mixture_reaches_each_leafs_budget(spark):
    rng = random.Random(5)
    rows = [(i, "x" * 4 * rng.randint(1, 50), "big" if i % 4 else "small", i, "old") for i in range(2000)]
    rows += [(None, None, "big", 0, ""), (7, "", "small", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, cut int, epochs string")
    mixed = mixing.mix_sources(docs, {"source": F.col("source")}, budget_share=0.8)
    assert mixed.columns == docs.columns
    total = sum(len(r[1] or "") // 4 for r in rows)
    used = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.length("text") / 4 * F.col("epochs")).alias("n")).collect()}
    assert all(0 <= n - 0.4 * total < 50 for n in used.values())
    assert mixing.mix_sources(docs.where("false"), {"source": F.col("source")}).count() == 0
    renamed = mixing.mix_sources(docs.withColumnRenamed("epochs", "Epochs"), {"source": F.col("source")}, budget_share=0.8)
    assert renamed.columns == mixed.columns and renamed.count() == mixed.count()


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(3, text, 1), (1, text, 2), (2, text.upper(), 3), (1, text, 2), (9, "alone", 4), (None, "alone", 5), (None, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_id int")
    assert {r.row_id for r in simhash.keep_one_of_each(docs).collect()} == {2, 4, 6}
    assert simhash.keep_one_of_each(docs).count() == 3
    assert simhash.keep_one_of_each(docs.where("false")).count() == 0


def test_stages_keep_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "one two three", 13, "a"), (None, None, None, "b"), (2, "", 0, "c")],
                                 "doc_id long, text string, n_chars int, row_key string")
    items = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    kept = contamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.row_key for r in kept.collect()} == {"b", "c"}
    assert contamination.contamination_report(docs, items.where("false")).agg(F.sum("n_hit")).first()[0] == 0
    assert sorted(map(str, secrets.redact_secrets(docs).collect())) == sorted(map(str, docs.collect()))
    assert quality_rules.apply_quality_rules(docs, docs.where("false")).count() == 3
    assert quality_rules.apply_quality_rules(docs.where("false"), docs).count() == 0


def test_large_benchmarks_are_joined_in_slices(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k l m")], "doc_id long, text string")
    items = spark.createDataFrame([(i, t) for i, t in enumerate(["a b c", "k l", "m", "x y", "d e f g h i j k l m n"])],
                                  "item_id long, text string")
    whole, sliced = (contamination.contamination_report(docs, items, slice_chars=n).collect() for n in (1 << 20, 70))
    assert whole == sliced and whole[0]["n_hit"] == 13 and whole[0]["items"] == ["0", "1", "2", "4"]


def test_texts_without_any_known_language_stay(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "слова", None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4}


def test_missing_languages_are_filled(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    texts = {"en": "the house and the garden of this old town ", "ru": "старый дом и сад этого города "}
    rows = [(i, texts[lang] * (1 + i % 5), lang) for i in range(40) for lang in texts]
    rows += [(100, texts["en"], None), (101, texts["ru"], None), (102, texts["ru"], "en"), (103, "1 2", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == len(rows) - 1
    assert {r.doc_id: r.lang for r in kept.where("doc_id >= 100").collect()} == {100: "en", 101: "ru", 102: "ru"}


def test_pipeline_stages(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, folder)
        assert out.columns[:len(columns)] == columns
        out.write.parquet(f"{tmp_path}/{i}")
        fewer = spark.read.parquet(f"{tmp_path}/{i}")
        assert 0 < fewer.count() <= docs.count(), name
        docs = fewer
