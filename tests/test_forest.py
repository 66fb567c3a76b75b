"""Forests on made-up sessions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from keytrace.operators import boosting
from keytrace.operators.models import random_forest


def test_forest_keeps_deep_trees_off_the_exchange(spark, monkeypatch):
    df = spark.range(3000).select(F.col("id").cast("string"), F.round(F.rand(1) * 6).alias("label"), *[F.rand(i).alias(f"x{i}") for i in range(2, 8)])
    df = df.withColumn("label", F.col("label") + F.when(F.col("x2") > 0.5, 6.0).otherwise(0.0)).cache()
    columns = [f"x{i}" for i in range(2, 8)]
    model = random_forest(12)
    monkeypatch.setattr(model.spread, "fit", None)
    rows = model.fit(df, columns).predict(df.withColumn("prediction", F.lit("old"))).toPandas()
    assert ((rows.label - rows.prediction) ** 2).mean() < 0.3 * rows.label.var() and rows.prediction.between(0, 12).all()
    assert random_forest(3).fit(df.limit(0), columns).predict(df.limit(5)).toPandas().prediction.eq(0).all()
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 1000)
    spread = random_forest(2, depth=4).fit(df, columns).predict(df).toPandas()
    assert ((spread.label - spread.prediction) ** 2).mean() < 0.5 * spread.label.var()
