"""All stages of the corpus pipeline in turn, on a small table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from basketlens.plans.inputs import read_table


def test_pipeline_keeps_single_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_table(spark, folder, "documents")
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in pieces}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert kept and kept < set(texts)

    # No two kept documents are exact copies, and none quotes a whole benchmark item.
    assert len({texts[i] for i in kept}) == len(kept)
    items = [r.text for r in read_table(spark, folder, "benchmark").where(F.length("text") > 80).collect()]
    assert not [i for i in kept for item in items if item in texts[i]]

    # Each document's pieces follow each other without a gap, and so do the pieces in a sequence.
    for order, place in ((("doc_id", "start"), "start"), (("sequence_id", "offset"), "offset")):
        ends: dict[int, int] = {}
        for r in sorted(pieces, key=lambda r: [r[c] for c in order]):
            assert r[place] == ends.get(r[order[0]], 0)
            ends[r[order[0]]] = r[place] + r.length
        assert place == "start" or max(ends.values()) <= 4096
