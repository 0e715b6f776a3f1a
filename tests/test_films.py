"""Catalogue and feature jobs against their reference SQL."""

from __future__ import annotations

import pytest

from marquee.plans import films, films_sql
from tests.compare import assert_same_rows, duck

NAMES = ["insert_new_catalog", "catalog_listing", "pending_enrichment", "credit_frequencies", "prune_rare_credits", "attach_rating",
         "film_profile", "credit_vocabulary", "film_features", "ordered_split", "rating_training_set",
         "cluster_training_set", "competition_features", "share_training_set", "share_benchmark_set",
         "mean_share_baseline", "attach_clusters", "rating_libsvm_export"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    assert_same_rows(getattr(films, name)(spark, root), duck(root), getattr(films_sql, name.upper()))


def test_report_keeps_every_film_and_orders_by_accuracy(spark, medium_root):
    report = films.prediction_report(spark, medium_root).collect()
    rated_test = films.rating_training_set(spark, medium_root).where("split = 'test'").count()
    assert len(report) == rated_test
    acc = [r["accuracy"] for r in report if r["accuracy"] is not None]
    assert acc == sorted(acc, reverse=True)
    assert all(r["line"].startswith(r["title"]) and r["line"].endswith("%") for r in report)
