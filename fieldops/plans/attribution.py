"""Sales-attribution jobs over a folder of extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fieldops.operators import attribution as R
from fieldops.operators import receivables
from fieldops.operators import visits as V
from fieldops.plans import defaults as D
from fieldops.session import work_root
from fieldops.sources.tables import Tables


def attribute_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every invoice with its order's rep when set, else its own."""
    t = Tables(spark, base_dir)
    return R.attribute_invoices(t.invoices, t.sales_orders)


def attribute_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery with its own rep, else its order's."""
    return R.attribute_deliveries(Tables(spark, base_dir).sales_orders)


def attribute_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment with its collector, else the rep of its first invoice."""
    t = Tables(spark, base_dir)
    return R.attribute_payments(t.payments, R.attribute_invoices(t.invoices, t.sales_orders))


def _activity(t: Tables) -> DataFrame:
    inv = R.attribute_invoices(t.invoices, t.sales_orders)
    return R.employee_activity(t.employees, t.sales_orders, R.attribute_deliveries(t.sales_orders),
                               inv, R.attribute_payments(t.payments, inv))


def employee_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributed orders, deliveries, customer invoices and payments per employee."""
    return _activity(Tables(spark, base_dir))


def documents_by_salesperson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, deliveries and invoices per attributed rep, unattributed as NULL."""
    t = Tables(spark, base_dir)
    return R.documents_by_salesperson(t.sales_orders, R.attribute_deliveries(t.sales_orders),
                                      R.attribute_invoices(t.invoices, t.sales_orders))


def employee_documents(spark: SparkSession, base_dir: str, kind: str = "invoice",
                       employee_ids=(1, 2, 3, 4, 5)) -> DataFrame:
    """The documents of one kind attributed to the given reps."""
    t = Tables(spark, base_dir)
    inv = R.attribute_invoices(t.invoices, t.sales_orders)
    return R.employee_documents(
        kind, employee_ids, current_visits=V.current_visits(t.visits), sales_orders=t.sales_orders,
        deliveries=R.attribute_deliveries(t.sales_orders), invoices=inv,
        payments=R.attribute_payments(t.payments, inv))


def payments_by_rep_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inbound customer payments summed per rep, currency and month."""
    t = Tables(spark, base_dir)
    inv = R.attribute_invoices(t.invoices, t.sales_orders)
    return R.payments_by_rep_month(t.payments, R.attribute_payments(t.payments, inv))


def rep_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employee: visits, fixes, on-site share and attributed document counts."""
    t = Tables(spark, base_dir)
    return R.rep_scorecard(t.employees, V.scored_current_visits(t.visits, t.partners), _activity(t))


def order_visit_match(spark: SparkSession, base_dir: str,
                      window: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Each order with the visit to its customer that preceded it."""
    t = Tables(spark, base_dir)
    return R.order_visit_match(t.sales_orders, V.current_visits(t.visits), window)


def open_receivables(spark: SparkSession, base_dir: str, as_of: dt.date = D.AS_OF_DATE) -> DataFrame:
    """Customer invoices still to be collected, with field rep, amount due and age."""
    work_root(spark)
    t = Tables(spark, base_dir)
    return receivables.open_receivables(t.invoices, t.payments, t.sales_orders, as_of)


def customer_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statement of account per customer with running balance."""
    t = Tables(spark, base_dir)
    return receivables.customer_statements(t.invoices, t.payments)
