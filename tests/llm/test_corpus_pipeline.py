"""The stages keep clean documents and their columns, on odd rows too."""

from __future__ import annotations

from corpus_pipeline import STAGES


def test_stages(spark, tmp_path):
    """All texts, and the credential in one of them, are made up."""
    passage = " ".join(f"question{i}" for i in range(20))
    clean = ["the cat and the dog of the house " + " ".join(f"{w}{i}" for i in range(30)) for w in ("alpha", "beta", "gamma")]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(clean)]
    rows += [(10, clean[0] + " end", "en", "s", 1), (11, None, None, None, None), (12, "123 ...", "en", "s", 7), (13, "so " + passage, "en", "s", 9)]
    rows += [(14, clean[1].replace("beta", "delta") + ' token = "abcdef12345"', None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    empty, columns = docs.limit(0), docs.columns
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
        assert stage(spark, empty, str(tmp_path)).count() == 0
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {0, 1, 2, 14}
    assert kept[0] == clean[0] and kept[14].endswith("[secret]\"")
    placed = STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in placed.collect()} == set(kept)
