"""Passages of benchmark items in texts that the tests make up."""

from __future__ import annotations

from cardscreen.llm import decontamination as d


def test_passages_are_found_and_cut(spark, documents, prose):
    item, short = prose(20, 1), "Only FOUR words here"
    texts = [f"Intro. {item.upper()}! End", f"{item}\n{prose(30, 2)}", " ".join(item.split()[:12]), None, "",
             f"so: only, four... WORDS here?! {' '.join(item.split()[3:16])}", prose(5000, 3) + " " + item]
    items = spark.createDataFrame([(1, item), (2, short), (2, item), (3, None), (None, "one word"), (4, "?")],
                                  "item_id long, text string")
    for block in (d.BLOCK_CHARS, 10):  # a small block takes a pass for each item
        found = d.find_passages(documents(texts), items, block_chars=block)
        rows = {r["doc_id"]: r for r in found.collect()}
        assert [rows[i]["n_hit"] for i in range(7)] == [20, 20, 0, 0, 0, 17, 20]
        assert rows[0]["items"] == ["1", "2"] and rows[5]["items"] == ["1", "2"] and rows[3]["items"] == []
        left = {r["doc_id"]: r["text"] for r in d.without_passages(found).collect()}
        assert left[0] == "Intro. ! End" and left[1] == "\n" + prose(30, 2) and left[5] == "so: "
        assert left[2] == texts[2] and left[3] is None


def test_no_benchmark(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_words"] for r in d.find_passages(documents(["two words", None]), nothing).collect()] == [2, 0]
