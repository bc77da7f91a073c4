"""The corpus pipeline on made-up documents, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, documents, prose, tmp_path):
    item = prose(60, 900)
    clean = [prose(150, s) for s in range(60)]
    first = clean[0].split()
    texts = {i: t for i, t in enumerate(clean)} | {
        100: clean[0],                                                    # an exact copy
        101: " ".join([*first[:75], "changed", *first[76:]]),             # a near one
        102: "too short", 103: None, 104: "",
        105: f"{item} {prose(100, 901)}",                                 # holds a benchmark item
        106: f"{prose(150, 902)}\n{clean[1]}",                            # repeats a line of another text
    }
    docs = documents(list(texts.values()), list(texts))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, str(tmp_path))
        if name != "packing":
            assert left.columns == docs.columns
            left = spark.createDataFrame(left.collect(), docs.schema)
        seen[name] = {r["doc_id"]: r for r in left.collect()}
    assert set(texts) - set(seen["quality rules"]) == {102, 103, 104}
    assert {100, 101}.isdisjoint(seen["near duplicates"]) and 105 in seen["near duplicates"]
    assert seen["line dedup"][106]["text"] == prose(150, 902)
    assert set(seen["decontamination"]) == {*range(60), 106} == set(seen["packing"])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == set(seen["packing"])
