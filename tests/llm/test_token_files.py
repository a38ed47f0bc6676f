import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rollcall.llm.token_files import TokenFile, pack_ids, read_token_files, stored_token_digests, token_file, unpack_ids, write_token_files
from tests.llm.texts import ODD, documents, sentence

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 31, 32])
def test_packed_ids_take_so_many_bits_and_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 5001).astype("<u4")
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-5001 * bits // 8)
    for first, count in ((0, 5001), (777, 100), (5000, 1), (40, 0)):
        assert (unpack_ids(packed, bits, first, count) == ids[first : first + count]).all()


def test_file_gives_any_document_and_any_span():
    rng = np.random.default_rng(2)
    docs = [rng.integers(0, 50_000, n).astype("<u4") for n in (3, 0, 150_000, 1)]
    file = TokenFile(token_file([None, -1, 7, 8], [d.tobytes() for d in docs], 16, (2, 0)) + b"\n")
    assert [file.document(k).tolist() for k in range(4)] == [d.tolist() for d in docs]
    assert file.read(65_530, 70_000).tolist() == np.concatenate(docs)[65_530:135_530].tolist()
    assert file.doc_ids.tolist() == [-1, -1, 7, 8] and file.nameless.tolist() == [True, False, False, False]
    with pytest.raises(ValueError):
        TokenFile(b"no token file")


@needs_tokenizer
def test_corpus_comes_back_in_order(spark, tmp_path):
    rng = random.Random(3)
    rows = [*ODD, *[(k, sentence(rng, rng.randint(0, 90))) for k in range(300)]]
    rng.shuffle(rows)
    tokenizer, at = Tokenizer.from_file(TOKENIZER), 0
    write_token_files(documents(spark, rows), f"{tmp_path}/small", 0, TOKENIZER, file_ids=700)
    stored = read_token_files(spark, f"{tmp_path}/small").orderBy("start").collect()
    assert len(list((tmp_path / "small").glob("part-*"))) > 8
    texts = {doc_id: text for doc_id, text in rows}
    assert [r.doc_id for r in stored] == sorted((r[0] for r in rows), key=lambda k: (k is not None, k))
    for r in stored:
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.start, r.n_tokens, bytes(r.ids)) == (at, len(ids), ids.tobytes())
        at += len(ids)


@needs_tokenizer
def test_digests_and_empty_table(spark, tmp_path):
    [row] = stored_token_digests(documents(spark, [(5, None)]), f"{tmp_path}/one", 0, TOKENIZER).collect()
    assert tuple(row) == (5, 0, 1, zlib.crc32(bytes(4)))
    assert stored_token_digests(documents(spark, []), f"{tmp_path}/none", 0, TOKENIZER).count() == 0
