from repayflow.plans import loan_features
from repayflow.plans.sql import load
from tests.compare import assert_matches


def test_dues_features_matches_sql(spark, sf001):
    n = assert_matches(loan_features.dues_features(spark, sf001), load("dues_features"), sf001, ["lan"])
    assert n > 100


def test_contact_features_matches_sql(spark, sf001):
    n = assert_matches(loan_features.contact_features(spark, sf001), load("contact_features"), sf001, ["lan"])
    assert n > 100
