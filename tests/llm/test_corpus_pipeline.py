"""The whole pipeline on a small made-up corpus with one planted case per stage."""

import random

import corpus_pipeline


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(20)
    prose = lambda n: " ".join(f"w{rng.randrange(9000)}" for _ in range(n))
    docs = [[i, prose(rng.randrange(80, 300)), "en", "s", 0] for i in range(160)]
    insults = ["vile", "rotten", "hateful"]  # made-up insults for the test
    labels = []
    for i in range(0, 80):
        toxic = i % 4 == 0
        if toxic:
            docs[i][1] += " " + " ".join(rng.choices(insults, k=5))
        labels.append((i, 1, int(toxic)))
    docs[90][1] = docs[91][1] + " extra"
    item, passage = prose(40), prose(70)
    docs[100][1] += " " + item
    for i in (110, 111, 112):
        docs[i][1] += " " + passage + " " + prose(30)
    docs += [[200, None, None, None, None], [201, "", "en", "s", 0]]
    spark.createDataFrame([tuple(d) for d in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids, columns = [], kept.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).persist()
        assert kept.columns == columns
        ids.append({r["doc_id"] for r in kept.select("doc_id").collect()})
    every = {d[0] for d in docs}
    toxic = {i for i, _, t in labels if t}
    assert ids[0] == every - toxic
    assert ids[1] == ids[0] - {91}
    assert ids[2] == ids[1]
    assert ids[3] == ids[2] - {100}
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert passage in texts[110] and passage not in texts[111] and passage not in texts[112]
    assert all(texts[i] == d[1] for i, d in enumerate(docs[:160]) if i in texts and i not in (111, 112))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == ids[3]
