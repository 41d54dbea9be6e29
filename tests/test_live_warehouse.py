"""Jobs that build on one another in a lasting warehouse, and the commands that run them."""

import pytest
from creditflow.plans import inputs, models


def test_model_published_from_csv_decides_as_labelled(spark, sf0001):
    decided = models.publish_model_from_csv(spark, sf0001)
    usable = inputs.history(spark, sf0001).dropna(subset=["salary", "loan_amount", "period", "target"])
    assert decided.count() == usable.count()
    assert decided.where("target = decision").count() >= 0.9 * usable.count()
