"""Languages and toxicity: accuracy on documents that the models did not see, and odd rows."""

from pyspark.sql import functions as F

from lakeforge.llm import queries
from lakeforge.llm.language_mix import identify_languages, learn_languages
from lakeforge.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from lakeforge.sources.tables import load_table


def test_languages_of_held_out_documents(spark, tables):
    found = queries.document_languages(spark, tables).join(load_table(spark, tables, "documents").select("doc_id", "lang"), "doc_id").where("held_out")
    right, n = found.agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert n > 100 and right >= 0.98 * n


def test_mixed_and_odd_texts(spark):
    known = [("the cat and the dog went to the house with them", "en"), ("der hund und die katze gingen mit ihnen zu dem haus", "de")]
    models = learn_languages(spark.createDataFrame([(i, *known[i % 2]) for i in range(20)], "doc_id int, text string, lang string"))
    mixed = f"{known[0][0]} " * 3 + f"{known[1][0]} " * 2
    docs = spark.createDataFrame([(1, known[1][0]), (2, None), (3, ""), (4, "12 + 3 …"), (5, mixed), (5, mixed)], "doc_id int, text string")
    rows = identify_languages(docs, models).collect()
    assert [(r.doc_id, r.lang_pred) for r in rows] == [(1, "de"), (2, "und"), (3, "und"), (4, "und"), (5, "en"), (5, "en")]
    assert set(rows[4].languages) == {"en", "de"} and 0.5 < rows[4].score < 0.7
    nothing = learn_languages(docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang")))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.limit(0), models).count() == 0


def test_toxic_words_in_disguise(spark):
    # made-up insults and clean words, for this test only
    rows = [(i, f"you zorgling number {i} go away" if i % 2 else f"a kind zorgle word number {i} to you", i % 2) for i in range(200)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "doc_id int, text string, toxic int"))
    texts = ["what a Zorgling", "z0rgl1ng!", "zоrgling", "a fine zorgle", "a fine day", "", None]  # the third has a Cyrillic letter
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.predicted for r in score_toxicity(docs, lexicon).collect()] == [1, 1, 1, 0, 0, 0, 0]
    assert all(0 <= r.score <= 1 for r in score_toxicity(docs, Lexicon({})).collect())
    assert learn_lexicon(spark.createDataFrame([], "doc_id int, text string, toxic int")).weights == {}
