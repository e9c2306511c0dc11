"""Each stage of the corpus pipeline on documents with nulls, empty texts, repeats and clashing columns, and on none."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from crateflow.llm.mixing import plan_for, train_domain_model

#: Names that the operators use inside.
CLASHES = ("doc", "shares", "mass", "row", "passages", "fp", "component_id", "key", "times")


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, root):
    real = spark.read.parquet(f"{root}/documents.parquet")
    first = real.orderBy("doc_id").limit(3)
    rows = [(9001, None), (9002, ""), (9003, " \n "), (None, None), (None, "a few words without a number"), (9004, "word " * 30_000)]
    odd = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text"))
    return real.unionByName(first).unionByName(odd, allowMissingColumns=True).withColumns({c: F.lit("clash") for c in CLASHES}).cache()


@pytest.mark.parametrize("name, stage", P.STAGES, ids=[name for name, _ in P.STAGES])
def test_stage(spark, docs, root, name, stage):
    out = stage(spark, docs, root)
    rows = out.collect()
    if name == "encoding":
        assert {"doc_id", "token_ids"} <= {*out.columns} and len(rows) == docs.count()
    else:
        assert out.columns == docs.columns and out.dtypes == docs.dtypes
        assert 0 < len(rows) <= docs.count()
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.select("doc_id").collect()}
    empty = stage(spark, docs.limit(0), root)
    assert empty.columns == out.columns and empty.count() == 0


def test_stages_take_effect(spark, docs, root):
    kept = {name: stage(spark, docs, root) for name, stage in P.STAGES[:3]}
    assert kept["quality rules"].filter("doc_id in (9001, 9002, 9003)").isEmpty()
    unique = kept["near duplicates"].filter("doc_id is not null")
    assert unique.count() == unique.select("doc_id").distinct().count() < docs.filter("doc_id is not null").count()
    assert kept["repeated passages"].count() == docs.count()


def test_mixing_brings_toxic_text_to_its_target(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = train_domain_model(docs, labels)
    good, _, toxic = range(3)
    plan = plan_for(model, model.posteriors(docs), P.MIX_WEIGHTS, ("toxic",))
    assert plan.steps
    assert plan.reached[toxic] / (plan.reached[good] + plan.reached[toxic]) == pytest.approx(P.MIX_WEIGHTS["toxic"], rel=0.01)
