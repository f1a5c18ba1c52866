"""The encoder and decoder against the sentencepiece library."""

import os
from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm.jobs import piece_model
from starload.llm.sentence_pieces import decoded, encoded, loaded

# Invented texts: runs of spaces, control characters, marks that look like special ids, characters outside the model.
ODD = ["", " ", "   a  b ", "\u2581x", "a\r\n\tb\x00", "<s> </s> <0x0A> <unk>", "\U0001f600\u0301e\u0e01\U0001f9ff", "();\r\n\r\n",
       "ab(" * 3000, "a" * 20_001, " " * 20_001, "\U0001f9ff" * 3000, "word and words, " * 500]


@pytest.fixture(scope="module")
def model():
    return piece_model()


def library_ids(pieces, text):
    return array("I", pieces.library.encode(text, add_bos=True, add_eos=True)).tobytes()


def test_odd_texts(model):
    pieces = loaded(model)
    for text in ODD:
        ids = library_ids(pieces, text)
        assert pieces.encode(text) == ids
        assert pieces.decode(ids) == pieces.library.decode(list(array("I", ids)))


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \u2581\n\r;)(/*abcdefghinorst"), st.characters(codec="utf-8")), max_size=60))
def test_any_text(text):
    pieces = loaded(piece_model())
    assert pieces.encode(text) == library_ids(pieces, text)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 260), st.integers(0, 31_999)), max_size=12))
def test_any_ids(ids):
    pieces = loaded(piece_model())
    assert pieces.decode(array("I", ids).tobytes()) == pieces.library.decode(ids)


def test_tables(spark, model):
    pieces = loaded(model)
    rows = [(i, t, f"own {i}") for i, t in enumerate([*ODD, None, "twice", "twice"])]
    docs = spark.createDataFrame(rows, "id long, text string, ids string")
    ids = encoded(docs.drop("ids"), model)
    assert {r.id: bytes(r.ids) for r in ids.collect()} == {i: library_ids(pieces, t or "") for i, t, _ in rows}
    assert {r.id: r.text for r in decoded(ids, model).collect()} == {i: (t or "").replace("\u2581", " ") for i, t, _ in rows}
    assert encoded(docs, model).columns == ["id", "ids"]  # a column of that name gives way
    assert encoded(docs.limit(0), model).count() == 0
