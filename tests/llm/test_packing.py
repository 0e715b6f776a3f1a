"""Packed sequences hold every token once, along the curve."""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers import Tokenizer

from marquee.llm import packing, tokens
from marquee.llm.tokens import Encoder, vocabulary_path
from tests.llm.made_up import documents, odd_rows, prose


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path())


def encoded(text: str | None) -> bytes:
    return np.array([*library().encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()


def test_encoder_equals_the_library(medium_root, spark):
    encoder = Encoder(vocabulary_path())
    texts = [t for _, t in odd_rows()] + [" a", "a ", " \n a", "\n", " ", "x\n\n y", "it's  we'll,don't", "a, b. c.", "１２ ３ 四", "a\x1cb \x85 c", "<|endoftext|>", "a.\n.b"]
    texts += [r.text for r in spark.read.parquet(f"{medium_root}/documents.parquet").select("text").collect()]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids == encoded(text) == encoder.encode([text])[0], repr(text)[:80]


def test_encoder_looks_up_each_distinct_piece_once():
    class Counted(dict):
        asked = 0

        def get(self, *args):
            self.asked += 1
            return super().get(*args)

    encoder, text = Encoder(vocabulary_path()), "the same words again & again!! " * 500
    encoder.encode([text])
    encoder.known = Counted(encoder.known)
    assert encoder.encode([text] * 20) == [encoded(text)] * 20
    assert encoder.known.asked < 50


def test_encoder_cuts_off_punctuation():
    encoder = Encoder(vocabulary_path())
    texts = ["so what?!? she's 'here', isn't' a_b_ x'. é## 12.. |<| ...", "what... here### she; so_ é,, x&'s"]
    assert encoder.encode(texts) == [encoded(t) for t in texts]


def test_encoder_forgets(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_PIECES", 300)
    encoder, texts = Encoder(vocabulary_path()), [prose(i, 200) for i in range(30)]
    assert encoder.encode(texts) == [encoded(t) for t in texts]
    encoder.rest()
    assert encoder.encode(texts[::-1]) == [encoded(t) for t in texts[::-1]]


def check_pieces(rows: list[tuple], pieces: list, length: int) -> None:
    """Pieces rebuild every document, and sequences are full and without gaps but for few."""
    starts, sequences = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length and 0 < p.length <= length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        starts.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, bytes(p.ids)))
    found = sorted((k[0] is None, k[0] or 0, len(v), b"".join(x for _, x in sorted(v))) for k, v in starts.items())
    wanted = {}
    for i, text in rows:
        ids = encoded(text)
        wanted.setdefault((i, len(ids) // 4), []).append(ids)
    assert sum(len(x[3]) for x in found) == sum(len(x) for v in wanted.values() for x in v)
    for key, texts in wanted.items():
        if len(texts) == 1:
            assert b"".join(x for _, x in sorted(starts[key])) == texts[0]
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= length


def test_every_token_once(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    pieces = packing.pack(docs, vocabulary_path()).collect()
    check_pieces([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], pieces, packing.SEQUENCE_TOKENS)
    held = {}
    for p in pieces:
        held[p.sequence_id] = held.get(p.sequence_id, 0) + p.length
    assert sum(n < packing.SEQUENCE_TOKENS for n in held.values()) <= spark.sparkContext.defaultParallelism


def test_odd_rows_and_no_rows(spark):
    check_pieces(odd_rows(), packing.pack(documents(spark, odd_rows()), vocabulary_path(), 64).collect(), 64)
    assert packing.pack(documents(spark, []), vocabulary_path()).count() == 0


def test_sequences_are_their_pieces_in_order(spark):
    pieces = packing.pack(documents(spark, odd_rows()), vocabulary_path(), 128)
    whole = {r.sequence_id: bytes(r.ids) for r in packing.sequences(pieces).collect()}
    for p in pieces.collect():
        assert whole[p.sequence_id][4 * p.offset:4 * (p.offset + p.length)] == bytes(p.ids)


def test_hilbert_key_steps_to_neighbours():
    side = np.arange(8)
    cells = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    order = packing.hilbert_key(cells, 3)
    assert sorted(order) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(order)], axis=0)).sum(axis=1) == 1).all()


def test_similar_texts_are_neighbours():
    """Texts with one vocabulary lie closer on the curve than texts with different ones."""
    encoder, directions = Encoder(vocabulary_path()), packing._directions()
    places = lambda texts: np.stack([packing._place(np.frombuffer(x, "<u4"), directions) for x in encoder.encode(texts)])
    own = places([prose(i, 400) for i in range(10)])
    other = places([" ".join(f"{i * j} zebra crossing" for j in range(200)) for i in range(10)])
    assert np.linalg.norm(own - own.mean(0), axis=1).mean() < np.linalg.norm(own - other, axis=1).mean()
