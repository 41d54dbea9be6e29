"""Parameters of the model jobs."""

from creditflow.operators.model import Coefficients
from creditflow.plans import models


def test_messages_are_scored_with_given_coefficients(spark, sf0001):
    everyone, nobody = (models.score_messages_sql(spark, sf0001, Coefficients(0.0, 0.0, 0.0, intercept)) for intercept in (1.0, -1.0))
    approved = everyone.where("decision = 1").count()
    assert approved > 0 and everyone.where("decision = 0").isEmpty()
    assert nobody.where("decision = 0").count() == approved and nobody.where("decision = 1").isEmpty()


def test_unlabelled_applications_have_no_target(spark, sf0001):
    labelled, plain = (models.synthesize_applications(spark, sf0001, n=50, labelled=given) for given in (True, False))
    assert plain.columns == labelled.columns[:-1] and labelled.columns[-1] == "target"
    assert labelled.drop("target").exceptAll(plain).isEmpty()
