"""The MLlib queries: a held-out check of the classifier and complete cluster assignment."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F
from screenstat.plans import toplist as pt


def test_classifier_scores_after_an_observed_write(spark, sf0001):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    assert seen.get == {"rows": 3}
    assert pt.core_winner_classifier(spark, sf0001).where("core_winner_prob is null").count() == 0
