"""All addresses and numbers in these tests are made up."""

import hashlib
import re

from rollcall.llm.personal_data import mask_personal_data, personal_data_report
from tests.llm.texts import ODD, documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ROWS = [
    (1, "a@b.c%d@e.f 1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4 0000255.1.1.1"),
    (2, "\U0001f600 x@y.zz \U0001f600 +1 (415) 555-2671; 4111 1111 1111 1111, 4111 1111 1111 1112"),
    (3, "1" * 20_000 + " " + "a" * 20_000 + "@"),
    (4, "+49 1512 3456 7890 12 4111-1111-1111-1111+1 2025550123"),
    (5, " ".join(f"u{i}@m.org" for i in range(700))),
    (6, "a@@b.c a@b.c.d.@x.y x@y"),
    (7, "+4111111111111111"),
]


def valid(kind, value):
    digits = [int(c) for c in re.sub("[^0-9]", "", value)]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    spans = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


def test_formats_match_a_plain_search(spark):
    rows = [*ROWS, *[r for r in ODD if r[0]]]
    found = {r.doc_id: r for r in personal_data_report(documents(spark, rows)).collect()}
    for doc_id, text in rows:
        assert found[doc_id].spans == expected(text)
        assert found[doc_id].base_sha256 == hashlib.sha256(expected(text).encode()).hexdigest()
    assert personal_data_report(documents(spark, [])).count() == 0


def test_learnt_contexts_find_unseen_identifiers(spark):
    rows = [(k, f"please write to bob{k}@mail.org now") for k in range(6)]
    # "of the" stands before an address now and then, but before ordinary words far more often.
    rows += [(10 + k, f"one of the ann{k}@mail.org " + "one of the others " * 9) for k in range(6)]
    rows += [(30, "Please write  to bob9[at]mail.org now"), (31, "one of the 43 others")]
    found = {r.doc_id: r.spans for r in personal_data_report(documents(spark, rows)).collect()}
    assert found[30] == "email:17:33"
    assert found[31] == ""


def test_masks_cover_spans_and_leave_the_rest(spark):
    docs = documents(spark, [*ROWS, *ODD])
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[2] == "\U0001f600 <EMAIL> \U0001f600 <PHONE>; <CARD>, 4111 1111 1111 1112"
    assert texts[901] is None and texts[904] == "one"
    assert masked.count() == docs.count()
