"""How many rows a query moves between tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def moved_rows(df: DataFrame) -> int:
    """Rows written by the exchanges of ``df``, which has to be collected before."""

    def count(plan) -> int:
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            return count(plan.executedPlan())
        if name.endswith("QueryStage"):
            return count(plan.plan())
        found = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        return (found.get().value() if found.isDefined() else 0) + sum(count(children.apply(i)) for i in range(children.size()))

    return count(df._jdf.queryExecution().executedPlan())
