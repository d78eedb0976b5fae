"""Piece ids against the sentencepiece library, and exact round trips."""

import os
import random

import sentencepiece

from lakeforge.llm.piece_codec import PieceCodec, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_ids_as_the_library():
    with open(MODEL, "rb") as f:
        model = f.read()
    codec, library = PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(2)
    texts = ["", " ", "  a  b   c", "\n\t x", "日本語 123", "a" * 300, "\U0001F600 ñandú  über", " " * 30 + "z", "the cat sat on the mat"]
    texts += ["".join(rng.choice("abcdehilnorst  ,.éß0129") for _ in range(50)) for _ in range(800)]
    encoded = [ids.tolist() for ids in codec.encode(texts)]
    assert encoded == [library.encode(t) for t in texts]
    assert [codec.decode(ids) for ids in encoded] == texts


def test_a_word_is_encoded_once_whatever_signs_stand_beside_it():
    encoded = []

    class Watched(PieceCodec):
        def encode_words(self, words):
            encoded.extend(words)
            return super().encode_words(words)

    with open(MODEL, "rb") as f:
        model = f.read()
    text = "cat cat, cat. cat!? cat\ncat; (cat)"
    [ids] = Watched(model).encode([text])
    assert ids.tolist() == sentencepiece.SentencePieceProcessor(model_proto=model).encode(text)
    assert sorted(w for w in encoded if "cat" in w) == ["cat", "▁cat"]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 50_000), (3, "a▁b"), (None, "x")], "doc_id long, text string")
    rows = encode_pieces(docs, MODEL).collect()
    assert [(r.doc_id, r.round_trip) for r in rows] == [(1, True), (2, True), (3, True), (3, False), (None, True)]
    assert rows[0].piece_ids == [] and rows[2].n_pieces == len(rows[2].piece_ids)
    assert encode_pieces(docs.limit(0), MODEL).count() == 0
