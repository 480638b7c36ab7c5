"""A small corpus made up for the test goes through all stages of the pipeline."""

import random

import corpus_pipeline
from .samples import prose


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rng = random.Random(8)
    clean = {i: prose(i, 80) for i in range(400)}
    toxic = {i: f"{prose(i, 40)} {rng.choice(['vilefool', 'rottenswine'])} {prose(i + 1, 30)}" for i in range(400, 480)}
    copies = {i: clean[i % 20] for i in range(500, 560)}
    items = {i: prose(9000 + i, 30) for i in range(5)}
    leaks = {600 + i: f"{prose(i + 7000, 40)} {item} {prose(i + 8000, 40)}" for i, item in items.items()}
    texts = clean | toxic | copies | leaks
    rows = [(i, text, "en", "web" if i % 3 else "books") for i, text in texts.items()]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string"),
              "labels": ([(i, int(i in toxic)) for i in [*range(0, 400), *toxic]], "doc_id long, toxic int"),
              "benchmark": (list(items.items()), "item_id long, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    kept, left = {}, spark.read.parquet(str(tmp_path / "documents.parquet"))
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, left, str(tmp_path)).write.parquet(str(tmp_path / "out" / str(number)))
        left = spark.read.parquet(str(tmp_path / "out" / str(number)))
        kept[name] = [r.doc_id for r in left.select("doc_id").collect()]
    assert sorted(kept["toxicity"]) == sorted(texts.keys() - toxic.keys())
    assert len(kept["near_duplicates"]) == len(kept["toxicity"]) - len(copies)
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == leaks.keys()
    assert set(kept["mixing"]) <= set(kept["decontamination"]) and max(map(kept["mixing"].count, kept["mixing"])) <= 2
    assert sorted(kept["sharding"]) == sorted(kept["mixing"])
    assert {r.shard for r in left.select("shard").distinct().collect()} == set(range(8))
    whole = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in whole.collect()) == sorted(kept["sharding"])
