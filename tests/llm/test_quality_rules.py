import random
import re
from collections import Counter

from rollcall.llm.quality_rules import default_rules, in_order, judge_quality, with_measures
from tests.llm.texts import ODD, documents, sentence


def expected(text):
    text = text or ""
    words, seen, copies = re.findall(r"[^ \t-\r]+", text), set(), 0
    for line in text.split("\n"):
        if re.search(r"[^ \t-\r]", line):
            copies += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(covered)


def test_measures_match_a_plain_count(spark):
    rng = random.Random(4)
    rows = [(k, "\n".join(sentence(rng, rng.randint(0, 9), "ab#") for _ in range(rng.randint(1, 30)))) for k in range(60)]
    rows += [r for r in ODD if r[0]]
    found = {r.doc_id: r for r in judge_quality(documents(spark, rows)).collect()}
    for doc_id, text in rows:
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_order_changes_no_verdict_and_puts_rejecting_rules_first(spark):
    rng = random.Random(6)
    clean = ". ".join(sentence(rng, 9) for _ in range(12))
    docs = documents(spark, [(1, clean), (2, clean.replace(" ", "%% ")), (3, clean.upper()), (4, clean.replace(" ", "| "))])
    found = {r.doc_id: r.rejected_by for r in judge_quality(docs).collect()}
    assert found == {1: None, 2: "symbols", 3: "capitals", 4: "symbols"}
    backwards = judge_quality(docs, default_rules()[::-1]).collect()
    assert {r.doc_id for r in backwards if r.kept} == {1}
    assert in_order(with_measures(docs), default_rules()[::-1])[0].name == "symbols"
    assert judge_quality(documents(spark, [])).count() == 0
