"""The trained models on held-out rows of invented languages and styles."""

import random

from pyspark.sql import functions as F

from txpulse.llm import language, quality_net

SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ei", "der"], "cc": ["ção", "nh", "os", "é"]}


def _prose(rng, parts, n):
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, _prose(rng, SYLLABLES[name], rng.randint(3, 60)), name) for i in range(300)
            for name in [rng.choice(list(SYLLABLES))]]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, "12 + 3 = 15", "cc"), (None, "katomira", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train_language_network(docs.where("doc_id < 200"), rows_per_language=60)
    out = language.identify_language(docs, network).select("*", "language.lang", "language.score").toPandas()
    out.columns = [*out.columns[:4], "found", "score"]
    tested = out[(out.doc_id >= 200) & (out.doc_id < 900)]
    assert (tested.found == tested.lang).mean() > 0.97
    assert set(out[out.doc_id >= 900].found) == {"und"} and out.score.between(0, 1).all()


def test_without_labels_every_language_is_unknown(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    network = language.train_language_network(docs)
    assert network is None
    assert language.identify_language(docs, network).first().language.lang == "und"


def test_quality_of_held_out_texts(spark):
    """Junk decorates some of its words with symbols; good texts don't."""
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words, good = _prose(rng, SYLLABLES["aa"], rng.randint(10, 200)).split(), i % 4 > 0
        if not good:
            words = [w + rng.choice(["%%%", "$$$", ""]) for w in words]
        rows.append((i, " ".join(words), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality_net.train_quality_network(docs.where("doc_id < 250"))
    odd = spark.createDataFrame([(1000, None, None), (1001, "", None)], docs.schema)
    out = docs.union(odd).withColumn("score", quality_net.quality_score(network, F.col("text"))).toPandas()
    tested = out[(out.doc_id >= 250) & (out.doc_id < 1000)]
    assert ((tested.score >= 0.7) == (tested.quality == 1)).mean() > 0.95
    assert out.score.between(0, 1).all()


def test_one_kind_of_label_gives_its_side(spark):
    docs = spark.createDataFrame([(1, "good text", 1), (2, "fine text", 1)], "doc_id long, text string, quality int")
    network = quality_net.train_quality_network(docs)
    assert docs.select(quality_net.quality_score(network, F.col("text")).alias("s")).first().s > 0.9
    assert quality_net.train_quality_network(docs.where("false")).bias[0] < 0
