"""What customers owe: invoices still to be collected and statements of account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.operators.attribution import attribute_invoices

# States of a payment that has been made.
MADE_PAYMENT_STATES = ("in_process", "paid")


def payment_shares(receivables: DataFrame, payments: DataFrame) -> DataFrame:
    """What each payment pays of each invoice it names: (tenant_id, invoice_id, paid).

    Payments come in order of date, then id, and pay their invoices in list
    order, each up to what is still due.  So what a payment can offer its second
    invoice depends on what earlier payments left of the first.  Every pass works
    out all shares from the offers known so far, with running sums per invoice
    and per payment.  Each pass settles at least the next link of every such
    chain, and the result is exact once no offer changes.
    """
    paid_on = F.coalesce("date", "move_date")
    claims = (payments.where((F.col("payment_type") == "inbound") & (F.col("partner_type") == "customer")
                             & F.col("state").isin(*MADE_PAYMENT_STATES) & (F.col("amount") > 0))
              .select("tenant_id", F.col("id").alias("payment_id"), "amount",
                      F.struct(paid_on.isNull().alias("undated"), paid_on.alias("on"), "id").alias("turn"),
                      F.posexplode(F.array_distinct("invoice_ids")).alias("position", "invoice_id"))
              .join(receivables.select("tenant_id", F.col("id").alias("invoice_id"),
                                       F.col("amount_total").alias("owed")), ["tenant_id", "invoice_id"])
              .withColumn("offer", F.col("amount").cast("decimal(28,2)")))
    unbounded = Window.unboundedPreceding
    earlier_payments = Window.partitionBy("tenant_id", "invoice_id").orderBy("turn").rowsBetween(unbounded, -1)
    earlier_invoices = Window.partitionBy("tenant_id", "payment_id").orderBy("position").rowsBetween(unbounded, -1)
    nothing = F.lit(0).cast("decimal(28,2)")
    while True:
        left = F.col("owed") - F.coalesce(F.sum("offer").over(earlier_payments), nothing)
        shares = claims.withColumn("paid", F.least("offer", F.greatest(left, nothing)).cast("decimal(28,2)"))
        spent = F.coalesce(F.sum("paid").over(earlier_invoices), nothing)
        shares = shares.withColumn("next_offer", (F.col("amount") - spent).cast("decimal(28,2)")).checkpoint()
        if shares.where("next_offer <> offer").isEmpty():
            return shares.select("tenant_id", "invoice_id", "paid")
        claims = shares.withColumn("offer", F.col("next_offer")).drop("paid", "next_offer")


def open_receivables(invoices: DataFrame, payments: DataFrame, sales_orders: DataFrame,
                     as_of: dt.date) -> DataFrame:
    """Posted customer invoices with an amount due after all payments, the field
    rep they are attributed to, and their age in days."""
    receivables = invoices.where((F.col("move_type") == "out_invoice") & (F.col("state") == "posted")
                                 & (F.col("amount_total") > 0))
    paid = (payment_shares(receivables, payments).groupBy("tenant_id", "invoice_id")
            .agg(F.sum("paid").alias("paid")))
    reps = attribute_invoices(receivables, sales_orders).select("tenant_id", "invoice_id", "salesperson_employee_id")
    due = (F.col("amount_total") - F.coalesce("paid", F.lit(0))).cast("decimal(18,2)")
    return (receivables.withColumnRenamed("id", "invoice_id").drop("salesperson_employee_id")
            .join(paid, ["tenant_id", "invoice_id"], "left").join(reps, ["tenant_id", "invoice_id"])
            .withColumn("due", due).where("due > 0")
            .select("tenant_id", "invoice_id", "partner_id", "salesperson_employee_id", "amount_total", "due",
                    F.datediff(F.lit(as_of), F.col("invoice_date")).alias("days_open")))


def customer_statements(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Statement of account per customer: posted invoices, refunds and payments
    by date, with the balance after each.

    Balances are first summed up by month and then within the month, so a
    customer with very many entries spreads over many tasks.
    """
    kind = F.when(F.col("move_type") == "out_invoice", "invoice").when(F.col("move_type") == "out_refund", "refund")
    amount = F.col("amount_total")
    documents = invoices.where("state = 'posted'").select(
        "tenant_id", "partner_id", F.col("invoice_date").alias("entry_date"), kind.alias("kind"), F.col("id").alias("document_id"),
        F.when(kind == "refund", -amount).otherwise(amount).cast("decimal(18,2)").alias("amount")).where("kind is not null")
    money = F.when(F.col("payment_type") == "inbound", -F.col("amount")).when(F.col("payment_type") == "outbound", F.col("amount"))
    paid = payments.where((F.col("partner_type") == "customer") & F.col("state").isin(*MADE_PAYMENT_STATES)).select(
        "tenant_id", "partner_id", F.coalesce("date", "move_date").alias("entry_date"), F.lit("payment").alias("kind"),
        F.col("id").alias("document_id"), money.cast("decimal(18,2)").alias("amount")).where("amount is not null")
    entries = (documents.unionByName(paid).where("partner_id is not null")
               .withColumn("_month", F.trunc("entry_date", "MM")))
    customer = ["tenant_id", "partner_id"]
    earlier = Window.partitionBy(*customer).orderBy(F.asc_nulls_last("_month")).rowsBetween(Window.unboundedPreceding, -1)
    months = (entries.groupBy(*customer, "_month").agg(F.count("*").alias("_n"), F.sum("amount").alias("_sum"))
              .select(*[F.col(c).alias(f"_{c}") for c in customer], F.col("_month").alias("_of"),
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_entries"),
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried")))
    same = (F.col("tenant_id") == F.col("_tenant_id")) & (F.col("partner_id") == F.col("_partner_id")) & F.col("_month").eqNullSafe(F.col("_of"))
    within = Window.partitionBy(*customer, "_month").orderBy("entry_date", F.col("kind") == "payment", "document_id", "kind")
    return (entries.withColumn("_no", F.row_number().over(within))
            .withColumn("_so_far", F.sum("amount").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .join(months, same)
            .select(*customer, (F.col("_entries") + F.col("_no")).cast("bigint").alias("entry_no"), "entry_date", "kind", "document_id",
                    "amount", (F.col("_carried") + F.col("_so_far")).cast("decimal(38,2)").alias("balance")))
