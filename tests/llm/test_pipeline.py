"""The stages of the corpus pipeline, one after the other, on documents made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, document string, leader int"


def stored(spark, folder, documents, labels, items):
    spark.createDataFrame([(*row, "another column", 1) for row in documents], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_what_it_is_for(spark, tmp_path):
    pick = random.Random(11)
    text = lambda n, letter="w": [f"{letter}{pick.randrange(2000)}" for _ in range(n)]
    rows, labels = [], []
    for k in range(900):
        words = text(60)
        if k % 6 == 0:
            words[::12] = [pick.choice(["nasty", "vile"]) for _ in words[::12]]
        rows.append((k, " ".join(words)))
        labels.append((k, int(k % 6 == 0)))
    passage, item, original = " ".join(text(60, "p")), text(40, "b"), text(100, "c")
    near = [*original[:50], "changed", *original[51:]]
    edited = ["changed" if k % 4 == 3 else w for k, w in enumerate(item)]
    rows += [
        (1001, f"{' '.join(text(30))}\n{passage}"),
        (1002, f"{' '.join(text(30))}\n{passage}\nlast"),
        (1003, passage),
        (1004, " ".join(original)),
        (1005, " ".join(near)),
        (1006, " ".join(text(30) + edited + text(30))),
        (1007, None),
        (1008, ""),
        (None, "without an id"),
        (1009, "x" * 100_000),
    ]
    source = stored(spark, tmp_path, rows, labels, [(1, " ".join(item)), (2, None)])
    found = corpus_pipeline.run(spark, source).collect()
    kept = {r.doc_id: r for r in found}
    assert len(found) == len(kept)
    assert sum(k % 6 == 0 for k in kept if k is not None and k < 1000) <= 5
    assert sum(k % 6 != 0 for k in kept if k is not None and k < 1000) >= 740
    assert {1001, 1002, 1004, 1007, 1008, 1009, None} == {k for k in kept if k is None or k > 1000}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    left = rows[901][1].removesuffix(f"\n{passage}\nlast") + "\nlast"
    for k, want in [(1001, rows[900][1]), (1002, left), (1007, ""), (1008, "")]:
        assert kept[k].ids == library.encode(want, add_special_tokens=False).ids


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_an_empty_corpus_stays_empty(spark, tmp_path, labels):
    assert corpus_pipeline.run(spark, stored(spark, tmp_path, [], labels, [])).count() == 0
