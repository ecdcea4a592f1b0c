import os

from pyspark.sql import functions as F

from marquee.llm import toxicity as tx
from marquee.llm.queries import toxicity_scores


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").where("toxic is not null")
    found = toxicity_scores(spark, root).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    assert len(found) > 500 and sum(r.toxic for r in found) > 50
    assert sum(r.toxic != r.predicted for r in found) <= 0.03 * len(found)  # some labels are wrong


def test_finds_the_offending_sentence(spark):
    # Made-up documents: "blarg" stands for an insult.
    texts = [("All is well today. The sky is blue, you word%d. Bye." % k + (" You blarg!" if k % 2 else ""), k % 2) for k in range(60)]
    docs = spark.createDataFrame([(k, t, 9.0) for k, (t, _) in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(k, y) for k, (_, y) in enumerate(texts)] + [(0, None), (None, 1), (999, 1)], "doc_id long, toxic int")
    model = tx.learn(docs, labels)
    new = [(1, "Fine words here. such a BLARG, really. The end."), (2, "Fine words. " * 3000), (3, None), (4, ""), (5, "...")]
    made = spark.createDataFrame(new + [new[0]], "doc_id long, text string")
    got = {r.doc_id: r for r in tx.score(made, model).collect()}
    r = got[1]
    assert r.score > 0.5 and new[0][1][r.worst_start:r.worst_start + r.worst_length] == " such a BLARG, really"
    assert got[2].score < 0.5 and [got[k].score for k in (3, 4, 5)] == [0, 0, 0]
    assert sorted(x.doc_id for x in tx.keep_clean(made, model).collect()) == [2, 3, 4, 5]


def test_long_texts_without_marks(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = tx.learn(docs, labels)
    by_label = {0: [], 1: []}
    for r in docs.join(labels, "doc_id").where("toxic is not null and quality = 1 or toxic = 1").orderBy("doc_id").select("text", "toxic").collect():
        if r.text and (model.score(r.text)[0] >= 0.5) == bool(r.toxic):
            by_label[r.toxic].append(r.text)
    plain = lambda text: " ".join(tx.SENTENCE.findall(text))
    for k in range(0, 1000, 200):
        clean = [plain(t) for t in by_label[0][k:k + 200]]
        text = " ".join(clean)
        assert len(text) > 100_000 and model.score(text)[0] < 0.5
        toxic = by_label[1][k // 200]
        _, start, length, _ = model.score(toxic)
        bad = toxic[start:start + length]
        score, start, length, _ = model.score(" ".join([*clean[:100], plain(bad), *clean[100:]]))
        assert score > 0.5


def test_length_alone_is_not_toxic():
    # Made-up words: "blarg" stands for an insult, "blah" for a word that toxic texts have only a little more often.
    model = tx.ToxicityModel(tx.BACKGROUND, {"=blarg": 12.0, "=blah": 4.0})
    plain = "Fine words here. " * 100_000
    faint = ("Fine words here. " * 99 + "Fine blah here. ") * 1000
    assert model.score(plain)[0] < 0.01 and model.score(faint)[0] < 0.2
    for text in (plain, faint):
        score, start, length, _ = model.score(text + "You blarg!" + text)
        assert score > 0.9 and (start, length) == (len(text) - 1, len(" You blarg"))
    assert model.score("A blah day. " * 200)[0] > 0.5  # faint signs close together do add up


def test_fitting_leaves_long_clean_texts_clean():
    # Made-up documents: "blarg" stands for an insult.
    examples = [("All is well, word%d. Bye." % k + (" You blarg!" if k % 2 else ""), k % 2) for k in range(60)]
    model = tx.fit(examples + [("Fine words. " * 2500, 0)] * 5)
    assert model.score("Fine words. " * 100_000)[0] < 0.01 and model.score("You blarg!")[0] > 0.5


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = tx.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert tx.score(docs, model).first().score < 0.01
    assert tx.score(docs.where(F.lit(False)), model).collect() == []
