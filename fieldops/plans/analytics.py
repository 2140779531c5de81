"""Model-based jobs: true customer locations and visit outcome prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldops.operators import location as L
from fieldops.operators import outcome_model as M
from fieldops.operators import territories
from fieldops.operators import visits as V
from fieldops.session import work_root
from fieldops.sources.tables import Tables


def customer_location_estimate(spark: SparkSession, base_dir: str, tolerance_m: float = 0.01) -> DataFrame:
    """Each customer's location estimated from check-ins and its shift from the stored one."""
    work_root(spark)
    t = Tables(spark, base_dir)
    return L.customer_location_estimate(V.current_visits(t.visits), t.partners, tolerance_m)


def visit_outcome_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-placed predictions for every labelled visit from a model trained on a split."""
    t = Tables(spark, base_dir)
    return M.visit_outcome_predictions(V.scored_current_visits(t.visits, t.partners))


def stale_customer_locations(spark: SparkSession, base_dir: str, threshold_m: float = 200.0) -> DataFrame:
    """Customers whose stored location is far from the check-in estimate."""
    work_root(spark)
    t = Tables(spark, base_dir)
    current = V.current_visits(t.visits)
    estimates = L.customer_location_estimate(current, t.partners)
    return L.stale_customer_locations(estimates, V.score_visits(current, t.partners), threshold_m)


def rep_daily_travel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rep and day: visits, fixes and metres between consecutive check-ins."""
    return V.rep_daily_travel(V.current_visits(Tables(spark, base_dir).visits))


def sales_territories(spark: SparkSession, base_dir: str, k: int = 12) -> DataFrame:
    """Each tenant's customers divided into ``k`` compact territories."""
    work_root(spark)
    return territories.sales_territories(Tables(spark, base_dir).partners, k)
