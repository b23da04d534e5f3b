"""The rebuilt SentencePiece codec against the original library."""

from __future__ import annotations

import io
import os

import pytest
import sentencepiece

from chainyard.llm import sentencepiece_codec as codec

ODD = ["", " ", "  a  b\n c ", "x", "▁ a▁b", "naïve 東京 \U0001f600\x01", "<s> </s> <unk> <0x41>", "a" * 5000, "\t \t", " x　y"]


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_original_library(spark, sf001):
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    data = open(model_file(), "rb").read()
    own, original = codec.Codec(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    ids = own.encode(texts)
    assert [i.tolist() for i in ids] == original.encode(texts)
    assert [own.decode(i.tolist()) for i in ids] == [original.decode(i.tolist()) for i in ids]


def test_every_row_comes_back(spark):
    rows = [(i, t, 1) for i, t in enumerate([*ODD, None, "x"])] + [(None, "x", 1), (1, " ", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = codec.encoded_documents(docs, model_file()).collect()
    assert len(got) == len(rows) and all(len(r.ids) == r.n_tokens for r in got)
    assert {r.doc_id for r in got if not r.round_trip} == {4}  # it has the space marker itself
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert codec.encoded_documents(empty, model_file()).count() == 0


def test_a_differing_word_is_found_in_any_text(spark, tmp_path):
    """User-defined pieces aren't supported, and only the last text has one."""
    model = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(["some plain words", "more words to learn from"] * 20), model_writer=model, vocab_size=50,
        model_type="bpe", user_defined_symbols=["<sep>"], remove_extra_whitespaces=False, minloglevel=2,
    )
    (tmp_path / "small.model").write_bytes(model.getvalue())
    docs = spark.createDataFrame([(i, "plain words") for i in range(20)] + [(20, "plain <sep> words")], "doc_id long, text string")
    encoded = codec.encoded_documents(docs.coalesce(1), str(tmp_path / "small.model"))
    with pytest.raises(Exception, match="original library"):
        encoded.collect()
