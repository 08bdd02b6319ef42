"""The quality model learns from every labelled document it may see."""

import pytest

import corpus_pipeline
from callboard.llm import quality


@pytest.fixture
def learned_from(monkeypatch):
    """How many examples each model was learned from."""
    counts, pairs = [], quality.preference_pairs

    def noted(examples):
        counts.append(examples.count())
        return pairs(examples)

    monkeypatch.setattr(quality, "preference_pairs", noted)
    return counts


def corpus(spark, n):
    """Made-up documents for the test, every other one good."""
    docs = spark.range(n).selectExpr("id as doc_id", "if(id % 2 = 0, 'A calm sentence, number ' || id, '#' || id || '!!') as text")
    return docs, docs.selectExpr("doc_id", "if(doc_id % 2 = 0, 1, 0) as quality")


def test_no_label_is_left_out(spark, learned_from):
    quality.learn_quality(*corpus(spark, 21_000))
    assert learned_from == [21_000]


def test_the_quality_stage_leaves_out_held_out_labels_alone(spark, learned_from, tmp_path):
    docs, labels = corpus(spark, 27_000)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    assert learned_from == [docs.where(~quality.held_out()).count()]
    assert learned_from[0] > 20_000


@pytest.mark.parametrize("good, poor", [(3000, 400), (400, 3000), (5, 1)])
def test_every_example_is_in_a_pair_of_each_round(spark, good, poor):
    # made-up features: the first component tells good documents apart, the second poor ones
    examples = spark.range(good + poor).selectExpr(
        "id", f"if(id < {good}, array(double(id), 0d), array(0d, double(id))) as x", f"id < {good} as good")
    pairs = quality.preference_pairs(examples, rounds=2).where("won = 1").selectExpr("x[0] as better", "-x[1] as worse")
    assert pairs.count() == 2 * max(good, poor)
    for side, n in (("better", good), ("worse", poor)):
        met = pairs.groupBy(side).count()
        assert met.count() == n
        assert met.where("count < 2").count() == 0
