import random

import numpy as np

from rollcall.llm.quality import held_out_quality, keep_good_documents
from rollcall.llm.toxicity import held_out_toxicity
from tests.llm.texts import ODD, documents, sentence

LABELS = "doc_id bigint, quality int, toxic int"


def made_corpus(rng, rude_of_ten=1):
    """Made-up documents: a tenth, or more, hold rude words; an eighth are littered with symbols."""
    rows, labels = [], []
    for k in range(900):
        toxic, poor = k % 10 < rude_of_ten, k % 8 == 0
        parts = [sentence(rng, 12) for _ in range(rng.randint(3, 12))]
        if toxic:
            parts[rng.randrange(len(parts))] += " " + rng.choice(["rudeword", "rudewords", "nastything"])
        text = ". ".join(parts) + "."
        rows.append((k, text.replace(" ", "### ") if poor else text))
        labels.append((k, int(not poor), int(toxic)))
    return rows, labels


def accuracy(found, labels, column):
    truth = {r[0]: r[column] for r in labels}
    held = [r for r in found if r.held_out and r.doc_id in truth]
    return len(held), np.mean([r.predicted == truth[r.doc_id] for r in held])


def test_held_out_documents_are_scored_well(spark):
    rows, labels = made_corpus(random.Random(2))
    docs = documents(spark, [*rows, *ODD])
    table = spark.createDataFrame([*labels, (901, None, None), (902, 1, 0), (5000, 1, 1)], LABELS)
    toxic = held_out_toxicity(docs, table).collect()
    held, right = accuracy(toxic, labels, 2)
    assert held > 200 and right > 0.97
    texts = dict(rows)
    for r in toxic:
        assert 0 <= r.score <= 1
        if r.doc_id in texts and labels[r.doc_id][2] and r.sentences:
            assert any("rude" in texts[r.doc_id][s.start : s.end] or "nasty" in texts[r.doc_id][s.start : s.end] for s in r.sentences)
    quality = held_out_quality(docs, table).collect()
    held, right = accuracy(quality, labels, 1)
    assert held > 120 and right > 0.95
    assert len(toxic) == len(quality) == len(rows) + len(ODD)
    kept = keep_good_documents(docs, table)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {r.doc_id for r in quality if r.score > 0.9 and r.doc_id is not None}


def test_without_labels_nothing_is_toxic(spark):
    docs, none = documents(spark, ODD), spark.createDataFrame([], LABELS)
    assert {r.predicted for r in held_out_toxicity(docs, none).collect()} == {0}
    assert {r.score for r in held_out_quality(docs, none).collect()} == {0.5}
    assert held_out_toxicity(documents(spark, []), none).count() == held_out_quality(documents(spark, []), none).count() == 0


def test_toxic_documents_are_found_when_they_are_the_majority(spark):
    rows, labels = made_corpus(random.Random(3), rude_of_ten=7)
    found = held_out_toxicity(documents(spark, rows), spark.createDataFrame(labels, LABELS)).collect()
    held, right = accuracy(found, labels, 2)
    assert held > 200 and right > 0.95
