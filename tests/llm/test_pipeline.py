"""The corpus pipeline over small documents made up for this test, and over an empty table."""

from __future__ import annotations

import os

import numpy as np
import tiktoken

import corpus_pipeline
from cohortkit.llm import tokens
from cohortkit.sources.storage import materialize

FIELDS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_on_odd_documents(spark):
    plain = [f"Report {i} says that the {i % 7} gardens near river {i * i} were open on most days of the year {i}." for i in range(200)]
    texts = {i: text for i, text in enumerate(plain)}
    long_piece = "a long word follows here: " + "ab" * 100_000 + "."
    texts |= {300: plain[5], 301: None, 302: "", 303: "Home | News | Login", 304: long_piece}
    texts |= {305: "Please call Ann on +1 (415) 555-0132 or write to ann@example.com about it."}  # made-up data
    rows = [(i, text, None if i % 50 == 3 else "en", None if i % 50 == 4 else f"s{i % 3}", None) for i, text in texts.items()]
    docs, kept = spark.createDataFrame(rows, FIELDS), []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""), "stage")
        kept.append({row["doc_id"]: row for row in docs.collect()})
        assert docs.columns == corpus_pipeline.COLUMNS or len(kept) == len(corpus_pipeline.STAGES)
    clean, single, private, mixed, encoded = kept
    assert set(clean) == set(texts) - {301, 302, 303}
    assert set(single) == set(private) == set(clean) - {300}
    assert "555-0132" not in private[305].text and "ann@" not in private[305].text
    assert [i for i in single if private[i].text != single[i].text] == [305]
    assert mixed and set(encoded) == set(mixed) <= set(private)
    content = tokens.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=tokens.SPLIT, mergeable_ranks=tokens.parse_ranks(content), special_tokens={})
    for i, row in encoded.items():
        assert row.intact and np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(mixed[i].text)


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], FIELDS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_encoder_forgets_by_size(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 1000)
    monkeypatch.setattr(tokens, "TOGETHER_CHARS", 10)
    monkeypatch.setattr(tokens, "SLICE_CHARS", 5)
    sizes = []

    def encode(pieces: list[str]) -> list[bytes]:
        sizes.append(sum(map(len, pieces)))
        return [piece.encode() for piece in pieces]

    encoder = tokens.Remembering(str.split, encode)
    texts = [f"w{i} x{i} w{i // 2}" for i in range(200)]
    assert [found.decode() for found in encoder(texts)] == ["".join(text.split()) for text in texts]
    assert encoder.size < 2000 and max(sizes) < 20


def test_encoder_keeps_recurring_pieces(monkeypatch):
    monkeypatch.setattr(tokens, "SLICE_CHARS", 5)
    met = []

    def encode(pieces: list[str]) -> list[bytes]:
        met.extend(pieces)
        return [piece.encode() for piece in pieces]

    encoder = tokens.Remembering(str.split, encode, limit=2000)
    assert [*encoder(f"often w{i}" for i in range(100))][-1] == b"oftenw99"
    assert met.count("often") == 1 and len(encoder.known) + len(encoder.older) < 20
