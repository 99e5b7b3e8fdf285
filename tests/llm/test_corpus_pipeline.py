from zlib import crc32

import corpus_pipeline
from tests.llm.rows import ODD, documents

#: Insults and passages made up for the test.
LEAK = "which of these four rivers is the longest one on the whole continent"


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    body = " ".join(words[:60])
    texts = [body, body + " ", body.replace("wa", "we", 1), f"{' '.join(words[60:90])} {LEAK}", " ".join(words[90:120])]
    toxic = [f"{words[i]} nitwit {words[i + 1]} {words[i + 3]}" for i in range(120, 160)]
    clean = [f"{words[i]} {words[i + 1]} {words[i + 2]} {words[i + 5]}" for i in range(160, 200)]
    documents(spark, [*texts, *ODD, *toxic, *clean]).write.parquet(str(tmp_path / "documents.parquet"))
    first = len(texts) + len(ODD)
    labels = [(first + i, int(i < len(toxic))) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    given = [text or "" for text in [*texts, *ODD, *toxic, *clean]]
    assert all(r.text_crc32 == r.decoded_crc32 == crc32(given[r.doc_id].encode()) for r in rows)
    found = {r.doc_id: r.n_pieces for r in rows}
    odd = [5, 8, 9, 10, 11, 13, 14]
    assert sorted(found) == sorted([1, 4, *found.keys() & {5, 6, 7}, *odd[1:], *range(first + 40, first + 80)])
    assert len(found.keys() & {5, 6, 7}) == 1 and found[4] > 0
