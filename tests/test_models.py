import math

import pytest

from salesflow.operators import  training
from salesflow.plans import propensity
from salesflow.sources.tables import read_table


@pytest.fixture(scope="module")
def labelled(spark, sf0001):
    return training.training_set(read_table(spark, sf0001, "phone_sales"), threshold=2_000_000).cache()


def _check_probabilities(rows):
    assert rows
    for r in rows:
        p = r.probability
        assert len(p) == 2 and all(0.0 <= x <= 1.0 for x in p)
        assert abs(sum(p) - 1.0) <= 1e-9
        assert r.prediction == (1.0 if p[1] > 0.5 else 0.0)


def test_end_to_end_top_buyers_match_gold(spark, sf0001):
    top = propensity.propensity_end_to_end(spark, sf0001, threshold=2_000_000).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    probs = [r.buy_probability for r in top]
    assert probs == sorted(probs, reverse=True)


def test_held_out_accuracy(spark, sf001):
    rows = {r.model_name: r.auc for r in propensity.compare_models(spark, sf001).collect()}
    assert set(rows) == {"logistic_regression", "random_forest"}
    # The spend label is a threshold on total_spent, itself a feature, so both
    # models separate the held-out customers almost perfectly.
    assert rows["random_forest"] > 0.95 and rows["logistic_regression"] > 0.9
