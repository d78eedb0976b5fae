"""Credentials in texts. All keys and passwords here are made up for the test."""

from pyspark.sql import functions as F

from lakeforge.llm.secret_scan import find_secrets, mask_live, mixed_words, scan, span_list

LIVE, COPIED = "q7Zk29LmPx04TtB8vRw1", "b65d7fddbf50d1e5c4aa1290"


def test_spans():
    assert [s[:3] for s in find_secrets("é PassWord = 'abcdef' token=abc")] == [("assign", 2, 20)]
    assert [s[:3] for s in find_secrets("token=token: abcdefgh")] == []  # the first match takes the second keyword
    assert [s[:3] for s in find_secrets(f"api_key: {COPIED}")] == [("assign", 0, 33), ("hex", 9, 33)]
    assert [s[:3] for s in find_secrets("xAKIA" + "A1" * 8 + " AKIA123")] == [("access", 1, 21)]


def test_owners_tell_examples_from_live_keys(spark):
    rows = [(i, f"secret={COPIED}", f"s{i}") for i in range(3)] + [(3, f"say token = {LIVE}, twice {LIVE}; secret={COPIED}", "s0"), (4, None, None), (5, "", "s1"), (5, "password=hunter2", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = scan(docs)
    spans = {(r.doc_id, r.spans) for r in found.select("doc_id", span_list(F.col("secrets")).alias("spans")).collect()}
    assert (4, "") in spans and (5, "assign:0:16") in spans and len(spans) == 7
    verdicts = {s.verdict for r in found.where("doc_id = 3").collect() for s in r.secrets}
    assert verdicts == {"live", "example"}
    masked = {(r.doc_id, r.text) for r in mask_live(docs, found).collect()}
    assert (3, f"say token = <secret>, twice <secret>; secret={COPIED}") in masked and (4, None) in masked and (0, f"secret={COPIED}") in masked
    assert scan(docs.limit(0)).count() == 0


def test_live_values_are_masked_wherever_they_stand(spark):
    rows = [(1, f"token={LIVE}. password=hunter2, secret: sunshine", "a"), (2, f"x{LIVE}y and hunter2, not hunter22; sunshine", "b"), (None, "api_key=tiger77", "c")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    assert {r.text for r in mask_live(docs, scan(docs)).collect()} == {
        "token=<secret>. password=<secret>, secret: <secret>", "x<secret>y and <secret>, not hunter22; sunshine", "api_key=<secret>"}


def test_value_of_a_single_owner_is_live_in_however_many_documents(spark):
    rows = [(i, f"secret={COPIED}", "s") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    assert {s.verdict for r in scan(docs).collect() for s in r.secrets} == {"live"}
    assert {r.text for r in mask_live(docs, scan(docs)).collect()} == {"secret=<secret>"}
    shared = spark.createDataFrame([*rows, (99, f"secret={COPIED}", "t")], docs.schema)
    assert {s.verdict for r in scan(shared).collect() for s in r.secrets} == {"example"}


def test_live_values_are_found_without_their_keyword(spark):
    rows = [(1, f"token={LIVE}. password=hunter2", "a"), (2, f"é ({LIVE}), then hunter2. and secret=sunshine; sunshine hunter22 b4", "b"),
            *((i, f"secret={COPIED}", f"s{i}") for i in range(3, 6)), (6, f"see {COPIED}x {LIVE}{LIVE}", "c"), (7, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    spans = {r.doc_id: r.spans for r in scan(docs).select("doc_id", span_list(F.col("secrets")).alias("spans")).collect()}
    assert spans[2] == "copy:3:23,copy:31:38,assign:44:59" and spans[1] == "assign:0:27,assign:28:44"
    assert spans[7] == "" and "copy" not in spans[3] + spans[6]


def test_words_that_could_be_values():
    text = "plain 123456 abc123 -x9y8z7w6- token=abc123 a1b2 " + "q" * 100_000 + " 9" + "r" * 8
    expected = [(13, 19, "abc123"), (21, 29, "x9y8z7w6"), (len(text) - 9, len(text), "9rrrrrrrr")]
    assert mixed_words(text, find_secrets(text)) == expected
