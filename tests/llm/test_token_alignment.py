import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm.token_alignment import SCORED_ROWS, Aligner, _scored_batches, alignment_report
from tests.llm.texts import ODD, documents, sentence

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="TOKENIZER_DIR names no tokenizers")


@pytest.fixture(scope="module")
def aligner():
    return Aligner(*[open(path, "rb").read() for path in FILES])


def groups_of(aligner, text):
    """Groups of ids, by encoding the whole text on each side and walking over both."""
    if not text:
        return []
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids
    b = aligner.b.encode(text, num_threads=1)
    whole = (" " + text).encode()
    if any(b"".join(spelt[k] for k in ids) != whole for spelt, ids in ((aligner.bytes_a, a), (aligner.bytes_b, b))):
        return []
    groups, left, right, ahead = [], [], [], 0
    b = b[::-1]
    for k in a:
        left.append(k)
        ahead += len(aligner.bytes_a[k])
        while ahead > 0 and len(aligner.bytes_b[b[-1]]) <= ahead:
            right.append(b.pop())
            ahead -= len(aligner.bytes_b[right[-1]])
        if ahead == 0:
            groups.append((left, right))
            left, right = [], []
    return groups


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def test_spans_give_the_tokens_of_the_whole_text(aligner):
    assert aligner.divisible
    rng = random.Random(1)
    parts = ["word", "It's", "l'été", "naïve", "übermäßig", "12345", "½", "ﬁ", "é", "!?", ");", "x", "中文", "😀", "<s>", "<|endoftext|>", "<0x41>", "\x1c", "\x00"]
    gaps = [" ", " ", " ", "", "  ", "    ", "\n", "\n\n", "\n ", " \n", "\t", "\r\n", "\r", "\xa0", " ", " \t  "]
    texts = []
    for _ in range(4000):
        text = "".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randint(1, 9)))
        texts.append(rng.choice(["", "", " ", "\n", "  "]) + text)
    for text, found in zip(texts, aligner.texts(texts), strict=True):
        assert (found.groups if found else "") == written(groups_of(aligner, text)), repr(text)


def test_report_equals_plain_counting(spark, aligner):
    rng = random.Random(2)
    rows = [*ODD, (1, "a ▁ b"), (2, " "), *[(k, sentence(rng, rng.randint(1, 60), "aeinrst' ,.")) for k in range(10, 200)]]
    groups = [(doc_id, groups_of(aligner, text)) for doc_id, text in rows]
    links = Counter((a[-1], b[-1]) for _, found in groups for a, b in found)
    highest = Counter()
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    expected = [
        (
            doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found),
            hashlib.sha256(written(found).encode()).hexdigest() if found else "",
            sum(links[a[-1], b[-1]] == highest[b[-1]] for a, b in found), sum(links[a[-1], b[-1]] for a, b in found),
        )
        for doc_id, found in groups
    ]
    got = [tuple(row) for row in alignment_report(documents(spark, rows), *FILES).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert not groups[len(ODD)][1]


def test_links_are_scored_a_few_rows_at_a_time():
    n = 2 * SCORED_ROWS + 1
    direct, others = pa.array([[k % 3] * (k % 4) for k in range(n)], pa.list_(pa.int32())), pa.array([[7]] * n, pa.list_(pa.int64()))
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), direct, others], ["doc_id", "direct", "others"])
    counts = np.arange(3), np.array([10, 20, 30]), np.array([7]), np.array([5])
    found = list(_scored_batches(iter([batch]), counts, (np.array([0, 1, 1]), np.array([1]))))
    assert [part.num_rows for part in found] == [SCORED_ROWS, SCORED_ROWS, 1]
    rows = [tuple(row.values()) for part in found for row in part.to_pylist()]
    assert rows == [(k, 1 + k % 4 * (k % 3 > 0), 5 + k % 4 * 10 * (k % 3 + 1)) for k in range(n)]


def test_empty_table(spark):
    assert alignment_report(documents(spark, []), *FILES).count() == 0
