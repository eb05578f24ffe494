"""The corpus pipeline keeps columns, drops what each stage should, and stands odd rows."""

import corpus_pipeline


def test_stages(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "s", 0), (-3, "word " * 30_000, "en", "s", 0)],
                                docs.schema)
    docs, sizes = docs.union(odd), {}
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, sf001)
        if name != "token ids":
            assert made.columns == docs.columns
        made.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        sizes[name] = docs.count()
        if name in ("toxicity", "repeated lines", "near-duplicates"):
            assert docs.where("doc_id < 0").count() == 3
    assert sizes["near-duplicates"] <= sizes["repeated lines"] <= sizes["toxicity"] < 1003
    assert docs.where("size(token_ids) > 0 AND decoded = ''").count() == 0


def test_copies_leave_no_fragment(spark):
    """Exact and lightly edited copies go whole; a document that only shares lines loses these."""
    text = "Short one.\n\n\nA line of more than twenty characters.\n\t\nEnd."
    lines = [" ".join(f"word{line}x{i}" for i in range(40)) + "." for line in range(6)]
    edited = [*lines[:2], lines[2].replace("word2x20", "changed"), lines[3], lines[4].replace("word4x5", "other"), lines[5]]
    docs = spark.createDataFrame([
        (1, text), (2, text), (3, "\n\n"), (4, text + "\nA new line"), (5, "\n".join(lines)), (6, "\n".join(edited)),
        (7, lines[0] + "\nOnly here.")], "doc_id long, text string")
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, "")
    assert {r["doc_id"]: r["text"].strip() for r in docs.collect()} == {
        1: text, 3: "", 4: "A new line", 5: "\n".join(lines), 7: "Only here."}
