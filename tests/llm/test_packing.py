import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rollcall.llm.packing import best_two_fit, byte_ids, packed_digests, token_pieces
from tests.llm.texts import ODD, documents, sentence

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")


def test_plan_places_every_piece_once_and_wastes_little():
    rng = random.Random(5)
    counts = {size: rng.randint(1, 1 + 2000 // size) for size in rng.sample(range(1, 101), 60)}
    plan, bins, ranks = best_two_fit(counts, 100), defaultdict(list), defaultdict(list)
    for size, first, pieces, each, first_bin, offset in plan:
        ranks[size] += range(first, first + pieces)
        for k in range(pieces):
            bins[first_bin + k // each].append((offset + k % each * size, size))
    assert {size: sorted(r) for size, r in ranks.items()} == {size: list(range(n)) for size, n in counts.items()}
    for held in bins.values():
        at = 0
        for offset, size in sorted(held):
            assert offset == at
            at += size
        assert at <= 100
    assert len(bins) <= -(-sum(s * n for s, n in counts.items()) // 100) + 2


def test_two_pieces_replace_the_shortest_when_they_fit_better():
    # Greedily 6 + 3 leaves one token free; 2 + 2 instead of 3 fills the bin.
    plan = best_two_fit({6: 1, 3: 1, 2: 2}, 10)
    assert {size: first_bin for size, _, _, _, first_bin, _ in plan} == {6: 0, 2: 0, 3: 1}


@needs_tokenizer
def test_workers_may_keep_what_they_encoded(spark):
    with open(TOKENIZER, "rb") as file:
        tokenizer = file.read()
    byte_ids(tokenizer, 10).of("some words")
    assert byte_ids(tokenizer, 10).chunks
    rows = documents(spark, [*ODD, (1, sentence(random.Random(3), 5000))])
    kept, let_go = [sorted(map(str, packed_digests(rows, tokenizer_file=TOKENIZER, keep=keep).collect())) for keep in (True, False)]
    assert kept == let_go


@needs_tokenizer
def test_pieces_hold_the_tokenizer_ids(spark):
    rng = random.Random(8)
    texts = ["it's  two\n\n spaces \x1c \xa0 and\u2003more ", "a<|endoftext|> b", sentence(rng, 900), "x" * 3000, "\ud83d\ude00 １２ ²"]
    texts = [t.encode("utf-16", "surrogatepass").decode("utf-16") for t in texts]
    rows = [*ODD, *enumerate(texts)]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    got = defaultdict(dict)
    for r in token_pieces(documents(spark, [r for r in rows if r[0] is not None]), 100, tokenizer_file=TOKENIZER).collect():
        assert len(r.ids) == 4 * r.length <= 400 and (r.piece == 0 or r.length == 100)
        got[r.doc_id][r.piece] = bytes(r.ids)
    for doc_id, text in rows:
        if doc_id is not None:
            ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
            assert b"".join(v for _, v in sorted(got[doc_id].items())) == ids.tobytes()


@needs_tokenizer
def test_sequences_have_no_gaps(spark):
    rng = random.Random(9)
    rows = [*ODD, *[(k, sentence(rng, rng.randint(1, 60))) for k in range(300)]]
    placed = packed_digests(documents(spark, rows), 128, TOKENIZER).collect()
    bins = defaultdict(list)
    for r in placed:
        bins[r.sequence_id].append((r.offset, r.length))
    for held in bins.values():
        assert [o for o, _ in sorted(held)] == [sum(n for _, n in sorted(held)[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 128
    assert len(bins) <= -(-sum(r.length for r in placed) // 128) + 1
    assert {r.ids_crc32 for r in placed if r.doc_id == 902} == {zlib.crc32(bytes(4))}
    assert packed_digests(documents(spark, []), 128, TOKENIZER).count() == 0
