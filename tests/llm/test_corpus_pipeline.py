"""The corpus pipeline on the whole small tables."""

from __future__ import annotations

import corpus_pipeline
from linkflow.llm import contamination, pieces


def test_every_stage_takes_effect(spark, sf01):
    docs, benchmark = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "benchmark"))
    rows = corpus_pipeline.run(spark, sf01)
    assert rows.columns == ["doc_id", "pieces", "n_pieces", "exact"]
    kept = rows.join(docs, "doc_id").select("doc_id", "text", "pieces", "exact", pieces.decoded(rows["pieces"]).alias("back")).collect()
    assert 0.5 * docs.count() < len(kept) == rows.count() < docs.count()
    assert all(r.exact and r.back == (r.text or "") for r in kept)
    texts = [" ".join((r.text or "").split()) for r in kept]
    assert len(set(texts)) == len(texts)
    assert contamination.contaminated(docs.join(rows, "doc_id", "left_semi"), benchmark).isEmpty()
