"""Predicted domains: accuracy on works that have one, and corpora with few domains or none."""

from __future__ import annotations

from pyspark.sql import functions as F

from worklens.operators import domains
from worklens.sources import tables


def test_domains_are_predicted_from_other_works(spark, tables_dir):
    works = tables.read_works(spark, tables_dir)
    found = domains.predicted_domains(works).toPandas()
    assert len(found) == works.select("id").distinct().count() and found["predicted_domain"].notna().all()
    assert found["confidence"].between(0, 1).all()
    known = found[found["domain"].notna()].sort_values("confidence")
    right = known["domain"] == known["predicted_domain"]
    half = len(known) // 2
    assert right.mean() >= 0.95 and right[half:].mean() >= right[:half].mean()


def test_few_domains_or_none(spark, tables_dir):
    works = tables.read_works(spark, tables_dir).limit(50)
    without = works.withColumn("primary_topic", F.lit(None).cast(works.schema["primary_topic"].dataType))
    assert domains.predicted_domains(without).isEmpty()
    one = works.where("primary_topic IS NOT NULL").limit(1)
    rows = domains.predicted_domains(one.union(without.join(one.select("id"), "id", "left_anti").select(works.columns)))
    assert rows.where("predicted_domain IS NULL").isEmpty() and rows.select("predicted_domain").distinct().count() == 1
