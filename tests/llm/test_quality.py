"""The quality model: accuracy on documents it did not see, its parts against direct calculations, and odd rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lakeforge.llm import quality, queries
from lakeforge.llm.quality import QualityModel, document_statistics, learn_quality, score_quality
from lakeforge.llm.word_hashes import WordHasher, white_space_words
from lakeforge.sources.tables import load_table


def test_quality_of_held_out_documents(spark, tables):
    found = queries.document_quality(spark, tables)
    assert found.count() == load_table(spark, tables, "documents").count()
    labels = load_table(spark, tables, "labels").select("doc_id", "quality")
    wrong = found.join(labels, "doc_id").where("held_out").groupBy("quality").agg(F.avg((F.col("predicted") != F.col("quality")).cast("int"))).collect()
    assert len(wrong) == 2 and all(share <= 0.1 for _, share in wrong)


def made_up_rows():
    """Plain sentences, and sentences full of symbols or of one word, for this test only."""
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("abcdefgh"), rng.integers(2, 8)))
    for i in range(300):
        words = [word() for _ in range(rng.integers(5, 60))]
        text = " ".join(words) + "." if i % 3 else " ".join(w + "#$%" for w in words) if i % 2 else (words[0] + " ") * len(words)
        yield i, text, int(i % 3 > 0)


def test_weights_are_those_of_a_ridge_fit_over_all_rows(spark):
    df = spark.createDataFrame(list(made_up_rows()), "doc_id long, text string, quality int").repartition(4)
    labelled = document_statistics(df).join(df.select("doc_id", "quality"), "doc_id")
    model = learn_quality(labelled)
    rows = labelled.toPandas()
    x, y = model.features(np.stack(rows["statistics"]).astype(float)), rows["quality"].to_numpy()
    damping = np.diag(np.append(np.full(quality.FEATURES, quality.RIDGE * len(y)), 1e-9))
    assert np.allclose(model.weights, np.linalg.solve(x.T @ x + damping, x.T @ y), atol=1e-6)
    got = score_quality(document_statistics(df), model).join(df, "doc_id").where("predicted <> quality").count()
    assert got <= 3


def test_features_approximate_a_gaussian_kernel(monkeypatch):
    monkeypatch.setattr(quality, "FEATURES", 20_000)
    points = np.random.default_rng(3).normal(size=(20, 5))
    x = QualityModel(np.zeros(5), np.ones(5), np.zeros(1)).features(points)[:, :-1]
    distance = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    assert np.allclose(x @ x.T, np.exp(-distance / 10), atol=0.04)


def test_isotonic_levels_rise_and_fit_best():
    rng = np.random.default_rng(5)
    score, n = np.arange(30) / 10, rng.integers(1, 9, 30).astype(float)
    good = rng.binomial(n.astype(int), np.linspace(0.1, 0.9, 30)).astype(float)
    at, level = quality._isotonic(score, n, good)
    assert (np.diff(at) >= 0).all() and (np.diff(level) >= 0).all()
    fit = np.interp(score, at, level)
    upper = [min(max(good[i:j].sum() / n[i:j].sum() for i in range(k + 1)) for j in range(k + 1, 31)) for k in range(30)]  # the min-max formula
    assert np.allclose(fit, upper)


def test_statistics_and_odd_rows(spark):
    texts = ["One one two.\nOne one two.\nEnd!", None, "", "é" * 9]
    rows = quality.statistics(pa.array(texts), white_space_words(), WordHasher(b"\n\r"))
    assert rows.shape[0] == 4 and np.isfinite(rows).all() and (rows[1] == rows[2]).all()
    assert np.isclose(np.expm1(rows[0][1]), 7) and np.isclose(rows[0][-1], 2 / 3)
    long = "a b\n" * 700_000  # longer than the pieces that statistics are read in
    assert np.isclose(np.expm1(quality.statistics(pa.array([long]), white_space_words(), WordHasher(b"\n\r"))[0][1]), 1_400_000)

    docs = spark.createDataFrame([(1, texts[0], "x"), (1, texts[0], "x"), (2, None, None), (None, "", "y")], "doc_id long, text string, statistics string")
    found = document_statistics(docs)
    untaught = learn_quality(found.withColumn("quality", F.lit(None).cast("int")))
    assert [r.score for r in score_quality(found, untaught).collect()] == [0.5] * 4
    one_label = learn_quality(found.withColumn("quality", F.lit(1)))
    assert all(0.9 < r.score <= 1 for r in score_quality(found, one_label).where("doc_id IS NOT NULL").collect())
    assert score_quality(found.limit(0), one_label).count() == 0
