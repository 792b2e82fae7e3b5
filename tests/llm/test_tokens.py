"""Token files, packing and encoding against plain encoding of each text."""

import os
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from ratewise.llm import packing, token_files
from ratewise.llm.encoding import ChunkIds

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_ids(text, end):
    return [*Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("text", ["Don't STOP, now.", "Straße ÉCOLE. été", "<|endoftext|> <|ENDOFTEXT|>", "a.b,c., 1,5. ΣΑΣ. İI", "日本語。 ½ x y \x1c z", "H\u0331a J\u030c T\u0308 W\u030a, Y\u030a E\u0301t I\u0307"])
def test_chunks_encode_like_whole_texts(text):
    assert ChunkIds(FILE).encode(text.encode()) == array("I", plain_ids(text, 0)[:-1]).tobytes()


def test_token_files_return_every_document_in_order(spark, corpus, odd_rows, scratch):
    token_files.write_token_files(corpus(odd_rows), f"{scratch}/t", FILE, end_id=2)
    tokens = token_files.read_token_files(spark, f"{scratch}/t")
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.token_ids) for r in tokens.collect()), key=key) == sorted(((i, plain_ids(t, 2)) for i, t in odd_rows), key=key)
    places = token_files.stream_positions(tokens).orderBy("start").collect()
    at = 0
    for r in places:
        assert r.start == at
        at += r.n_tokens
    assert [r.doc_id for r in places] == [None, 1, 2, 3, 4, 4, 4, 5, 6, 7]


def test_packing_places_every_piece_without_gaps(corpus, odd_rows):
    pieces = packing.encode_pieces(corpus(odd_rows), FILE, end_id=0, capacity=64)
    rows = packing.place(pieces, 64).collect()
    expected = [(i, k // 64, ids[k : k + 64]) for i, t in odd_rows for ids in [plain_ids(t, 0)] for k in range(0, len(ids), 64)]
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert sorted(((r.doc_id, r.piece, array("I", r.ids).tolist()) for r in rows), key=key) == sorted(expected, key=key)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, [*places[1:], (sum(n for _, n in places), 0)], strict=True))
        assert sum(n for _, n in places) <= 64


def test_plan_equals_best_fit_one_by_one():
    counts = {60: 7, 33: 5, 30: 9, 21: 4, 10: 13, 3: 40, 1: 2}
    free = []
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        fits = [i for i, f in enumerate(free) if f >= length]
        best = min(fits, key=lambda i: free[i]) if fits else len(free)
        free[best:] = free[best:] or [64]
        free[best] -= length
    slots = packing.plan_slots(counts, 64)
    assert 1 + max(first + (last - start - 1) // each for _, start, last, first, each, _ in slots) == len(free)


def test_empty_tables(spark, corpus, scratch):
    assert packing.place(packing.encode_pieces(corpus([]), FILE, 0, 64), 64).count() == 0
    token_files.write_token_files(corpus([]), f"{scratch}/t", FILE, end_id=2)
    assert token_files.stream_positions(token_files.read_token_files(spark, f"{scratch}/t")).count() == 0
