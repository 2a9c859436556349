"""The corpus pipeline from end to end, on small documents made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, _id string, _sha string, _found string, _dropped string, score double, toxic_spans string, row int, id int"
KINDS = [a + b for a in "bcdfglmnprst" for b in ("ana", "elo", "iru", "ota", "umi")]


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(KINDS, k=words))


def tables(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], 1, int("vile" in (r[1] or ""))) for r in rows if r[0] is not None and r[0] < 100]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(500, 30)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_keep_clean_documents_with_all_their_columns(spark, tmp_path):
    insult = " you vile rotten vermin "  # made up, to be learned as toxic
    texts = {i: prose(i) + (insult + prose(i + 1000, 5) if i % 3 == 0 else "") for i in range(100)}
    texts |= {i: prose(i) for i in range(100, 120)}
    texts |= {200: prose(100), 201: prose(101) + " end", 202: prose(7, 40) + " " + prose(500, 30), 203: prose(8, 30) + insult * 3, 204: None, 205: ""}
    nameless = [prose(300), prose(300), prose(301), prose(301) + " end", prose(102) + " end"]
    extra = ("x", "y", "z", "w", 0.75, "spans", 5, 6)
    rows = [(i, t, "web", *extra) for i, t in texts.items()] + [(None, t, None, *extra) for t in nameless]
    folder = tables(spark, tmp_path, rows)

    docs = spark.read.parquet(folder + "/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), name.replace(" ", "-"))
        assert docs.columns == columns
    kept = docs.collect()
    assert all(tuple(r)[3:] == extra for r in kept)
    ids = {r.doc_id for r in kept}
    assert ids - {None, 204, 205} == {i for i in range(100) if i % 3} | set(range(101, 120)) | {200}
    assert len(ids & {204, 205}) == 1  # a missing text equals an empty one
    assert sorted(r.text[:20] for r in kept if r.doc_id is None) == sorted(prose(i)[:20] for i in (300, 301))
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} <= ids


def test_pipeline_of_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [])).count() == 0
