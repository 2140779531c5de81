"""Sales attribution: carry the field rep from order to delivery, invoice and payment.

Links always share ``tenant_id``.  An invoice takes its order's rep when the
order has one; a delivery keeps its own rep, else its order's; a payment takes
its collector, else the rep of its *first* invoice only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.functions.ranking import last_before

# Customer invoice and credit-note move types; vendor bills are never counted.
CUSTOMER_MOVE_TYPES = ("out_invoice", "out_refund")

DOCUMENT_KINDS = ("visit", "order", "delivery", "invoice", "payment")


def attribute_invoices(invoices: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Every invoice with the rep of its order when set, else its own."""
    orders = sales_orders.select("tenant_id", F.col("id").alias("order_id"),
                                 F.col("salesperson_employee_id").alias("_order_rep"))
    return (invoices.join(orders, ["tenant_id", "order_id"], "left")
            .select("tenant_id", F.col("id").alias("invoice_id"), "order_id", "move_type",
                    F.coalesce("_order_rep", "salesperson_employee_id")
                    .alias("salesperson_employee_id")))


def attribute_deliveries(sales_orders: DataFrame) -> DataFrame:
    """One row per delivery of an order: its own rep, else the order's.

    Deliveries are nested in their order, so this is a per-row explode with no
    join and no shuffle.
    """
    return (sales_orders
            .select("tenant_id", F.col("id").alias("order_id"),
                    F.col("salesperson_employee_id").alias("_order_rep"),
                    F.explode("deliveries").alias("d"))
            .select("tenant_id", F.col("d.id").alias("delivery_id"), "order_id",
                    F.coalesce("d.salesperson_employee_id", "_order_rep")
                    .alias("salesperson_employee_id")))


def attribute_payments(payments: DataFrame, attributed_invoices: DataFrame) -> DataFrame:
    """Collector, else the attributed rep of the first reconciled invoice."""
    inv = attributed_invoices.select("tenant_id", F.col("invoice_id").alias("_first_invoice"),
                                     F.col("salesperson_employee_id").alias("_invoice_rep"))
    first = payments.withColumn("_first_invoice", F.try_element_at("invoice_ids", F.lit(1)))
    return (first.join(inv, ["tenant_id", "_first_invoice"], "left")
            .select("tenant_id", F.col("id").alias("payment_id"),
                    F.coalesce("collector_employee_id", "_invoice_rep")
                    .alias("salesperson_employee_id")))


def rep_documents(orders: DataFrame | None = None, deliveries: DataFrame | None = None,
                  invoices: DataFrame | None = None, payments: DataFrame | None = None) -> DataFrame:
    """Tagged union of the given attributed documents: (tenant_id, kind, rep, document_id, move_type)."""
    given = [("order", orders, "id"), ("delivery", deliveries, "delivery_id"),
             ("invoice", invoices, "invoice_id"), ("payment", payments, "payment_id")]
    parts = [table.select("tenant_id", F.lit(kind).alias("kind"), "salesperson_employee_id", F.col(key).alias("document_id"),
                          F.col("move_type") if kind == "invoice" else F.lit(None).cast("string").alias("move_type"))
             for kind, table, key in given if table is not None]
    return reduce(DataFrame.unionByName, parts)


def rep_counts(documents: DataFrame) -> DataFrame:
    """How many of ``rep_documents`` each rep has of each kind; vendor bills don't count."""
    is_customer_invoice = (F.col("kind") == "invoice") & F.coalesce(F.col("move_type").isin(*CUSTOMER_MOVE_TYPES), F.lit(False))
    return (documents.where(F.col("salesperson_employee_id").isNotNull())
            .groupBy("tenant_id", F.col("salesperson_employee_id").alias("employee_id"))
            .agg(F.count_if(F.col("kind") == "order").alias("sale_order_count"),
                 F.count_if(F.col("kind") == "delivery").alias("delivery_count"),
                 F.count_if(is_customer_invoice).alias("invoice_count"),
                 F.count_if(F.col("kind") == "payment").alias("payment_count")))


def activity_of_counts(employees: DataFrame, counts: DataFrame) -> DataFrame:
    """Every employee with the sums of its rows in ``counts``, zero when it has none."""
    kinds = ["sale_order_count", "delivery_count", "invoice_count", "payment_count"]
    summed = counts.groupBy("tenant_id", "employee_id").agg(*[F.sum(c).alias(c) for c in kinds])
    return (employees.select("tenant_id", F.col("id").alias("employee_id"))
            .join(summed, ["tenant_id", "employee_id"], "left")
            .select("tenant_id", "employee_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in kinds]))


def employee_activity(employees: DataFrame, sales_orders: DataFrame, deliveries: DataFrame,
                      invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Four document counts per employee, zero when none.

    The documents are tagged and unioned, counted in one aggregate per
    (tenant, rep) with partial aggregation, and only then joined to employees.
    """
    return activity_of_counts(employees, rep_counts(rep_documents(sales_orders, deliveries, invoices, payments)))


def documents_by_salesperson(sales_orders: DataFrame, deliveries: DataFrame,
                             invoices: DataFrame) -> DataFrame:
    """Orders, deliveries and invoices (every move type) per attributed rep;
    unattributed documents form the NULL group."""
    return (rep_documents(sales_orders, deliveries, invoices)
            .groupBy("tenant_id", "kind", "salesperson_employee_id")
            .agg(F.count("*").alias("document_count")))


def employee_documents(kind: str, employee_ids: Iterable[int], *, current_visits: DataFrame | None = None,
                       sales_orders: DataFrame | None = None, deliveries: DataFrame | None = None,
                       invoices: DataFrame | None = None, payments: DataFrame | None = None) -> DataFrame:
    """The documents of one kind whose (attributed) rep is among ``employee_ids``."""
    ids = list(employee_ids)
    if kind == "visit":
        src = current_visits.select("tenant_id", "salesperson_employee_id", F.col("id").alias("document_id"))
    elif kind == "order":
        src = sales_orders.select("tenant_id", "salesperson_employee_id", F.col("id").alias("document_id"))
    elif kind == "delivery":
        src = deliveries.select("tenant_id", "salesperson_employee_id",
                                F.col("delivery_id").alias("document_id"))
    elif kind == "invoice":
        src = (invoices.where(F.col("move_type").isin(*CUSTOMER_MOVE_TYPES))
               .select("tenant_id", "salesperson_employee_id", F.col("invoice_id").alias("document_id")))
    elif kind == "payment":
        src = payments.select("tenant_id", "salesperson_employee_id",
                              F.col("payment_id").alias("document_id"))
    else:
        raise ValueError(f"kind must be one of {DOCUMENT_KINDS}")
    return (src.where(F.col("salesperson_employee_id").isin(*ids))
            .select("tenant_id", F.col("salesperson_employee_id").alias("employee_id"), "document_id"))


def payments_by_rep_month(payments: DataFrame, attributed_payments: DataFrame) -> DataFrame:
    """Exact amounts and counts of inbound customer payments per rep, currency, month."""
    p = (payments.where((F.col("payment_type") == "inbound") & (F.col("partner_type") == "customer")
                        & (F.col("state") != "canceled"))
         .withColumn("month", F.to_date(F.date_trunc("MONTH", F.coalesce("date", "move_date"))))
         .where(F.col("month").isNotNull())
         .select("tenant_id", F.col("id").alias("payment_id"), "currency", "month", "amount"))
    return (p.join(attributed_payments, ["tenant_id", "payment_id"], "left")
            .groupBy("tenant_id", "salesperson_employee_id", "currency", "month")
            .agg(F.sum("amount").cast("decimal(38,2)").alias("amount"),
                 F.count("*").alias("payment_count")))


def rep_scorecard(employees: DataFrame, scored_visits: DataFrame, activity: DataFrame) -> DataFrame:
    """Per employee: visits, visits with a fix, on-site visits and rate, and the
    four attributed document counts."""
    v = (scored_visits.where(F.col("salesperson_employee_id").isNotNull())
         .groupBy("tenant_id", F.col("salesperson_employee_id").alias("employee_id"))
         .agg(F.count("*").alias("visits"), F.count_if("has_fix").alias("with_fix"),
              F.count_if("within_geofence").alias("inside")))
    base = (employees.select("tenant_id", F.col("id").alias("employee_id"))
            .join(v, ["tenant_id", "employee_id"], "left")
            .join(activity, ["tenant_id", "employee_id"], "left"))

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return base.select(
        "tenant_id", "employee_id", z("visits").alias("visits"), z("with_fix").alias("with_fix"),
        z("inside").alias("inside"),
        F.when(z("with_fix") > 0, z("inside") / z("with_fix")).alias("inside_rate"),
        z("sale_order_count").alias("orders"), z("delivery_count").alias("deliveries"),
        z("invoice_count").alias("invoices"), z("payment_count").alias("payments"))


def order_visit_match(sales_orders: DataFrame, current: DataFrame,
                      window: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Every order with the customer's last visit at or before it, if that was
    at most ``window`` earlier, and whether the rep reported an order there.

    Orders and visits of a customer are put in one time line, visits first at
    equal times, so no order is joined to more than one visit.
    """
    visits = (current.where(F.col("partner_id").isNotNull() & F.col("check_in").isNotNull())
              .select("tenant_id", "partner_id", F.col("check_in").alias("_at"), F.lit(0).alias("_kind"), "id",
                      F.struct("id", "salesperson_employee_id", "check_in", "outcome").alias("_visit")))
    orders = sales_orders.select("tenant_id", "partner_id", F.col("date_order").alias("_at"),
                                 F.lit(1).alias("_kind"), "id")
    line = last_before(visits.unionByName(orders, allowMissingColumns=True), ["tenant_id", "partner_id"],
                       F.to_date("_at"), ["_at", "_kind", "id"], F.col("_visit"), "_last")
    recent = F.when(F.col("_last.check_in") >= F.col("_at") - F.lit(window), F.col("_last"))
    return (line.where("_kind = 1").withColumn("_v", recent)
            .select("tenant_id", F.col("id").alias("order_id"), "partner_id", F.col("_v.id").alias("visit_id"),
                    F.col("_v.salesperson_employee_id").alias("visit_rep_id"),
                    F.col("_v.check_in").alias("visit_check_in"),
                    F.when(F.col("_v").isNotNull(), F.col("_v.outcome").eqNullSafe("order_placed")).alias("reported")))
