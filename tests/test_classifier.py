"""The learned detector beats the majority-class baseline on held-out domains."""

import os

from pyspark.sql import functions as F

from stacklens.operators import classifier, labels
from stacklens.sources import read_captures, read_labels, read_rules


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    caps, rules = read_captures(spark, folder), read_rules(spark, folder)
    resolved = labels.label_resolution(read_labels(spark, folder), rules)
    tokens = classifier.evidence_tokens(caps).cache()
    pairs = classifier.training_pairs(tokens, resolved).cache()
    held_out = F.pmod(F.xxhash64("domain"), F.lit(5)) == 0
    techs = sorted(r.technology for r in pairs.select("technology").distinct().collect())
    model = classifier.fit(pairs.where(~held_out), techs)
    test = classifier.pair_probability(model, pairs.where(held_out)).collect()
    assert len(test) > 50
    correct = sum((r.probability >= 0.5) == (r.label == 1.0) for r in test)
    positives = sum(r.label == 1.0 for r in test)
    baseline = max(positives, len(test) - positives)
    assert correct > baseline


def test_labels_without_a_rule_are_learned(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    caps, rules = read_captures(spark, folder), read_rules(spark, folder)
    domains = [r.domain.lower().rstrip(".") for r in caps.where("error is null and status = 200 and domain is not null").limit(6).collect()]
    # Labels made up for the test, for a technology that no rule names.
    made_up = [(d, "Unlisted Builder", n % 2 == 0) for n, d in enumerate(sorted(set(domains)))]
    resolved = spark.createDataFrame(made_up, "domain string, technology string, present boolean")
    found = classifier.learned_stack_classifier(caps, rules, resolved)
    assert {r.technology for r in found.select("technology").distinct().collect()} == {"Unlisted Builder"}


def test_held_out_verdicts_beat_the_commoner_one(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rules = read_rules(spark, folder)
    resolved = labels.label_resolution(read_labels(spark, folder), rules)
    found = classifier.evaluate(read_captures(spark, folder), rules, resolved).collect()
    assert sum(r.n_present + r.n_absent for r in found) >= 1000
    assert sum(r.tp + r.n_absent - r.fp for r in found) > sum(max(r.n_present, r.n_absent) for r in found)
    assert all((r.recall is None) == (r.n_present == 0) and (r.precision is None) == (r.tp + r.fp == 0) for r in found)


def test_training_is_as_wide_as_the_evidence(spark, monkeypatch):
    # pairs made up for the test
    pairs = spark.createDataFrame(
        [("A", 1.0, [3, 900], [0]), ("A", 0.0, [5], []), ("B", 0.0, [3], []), ("B", 1.0, [7], [1])],
        "technology string, label double, buckets array<int>, hints array<int>")
    widths, train = [], classifier.LogisticRegression.fit
    monkeypatch.setattr(classifier.LogisticRegression, "fit", lambda self, data: widths.append(data.first().features.size) or train(self, data))
    model = classifier.fit(pairs, ["A", "B"])
    assert widths == [2 + 5 + 2]  # a bias each, the buckets held, the hints
    assert model.weights.shape == (2, classifier.BUCKETS) and model.weights[0, 900] > 0 > model.weights[0, 5] and not model.weights[1, 900]
