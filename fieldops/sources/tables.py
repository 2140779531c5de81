"""Declared schemas of the ERP extracts and a reader that applies them.

Every table carries ``tenant_id``; all links between tables share it.  Files
are read with the declared schema rather than an inferred one, so a change in
an extract fails loudly instead of silently retyping a column, and only the
columns a job uses are read (Parquet column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "tenant_config": (
        "db STRING, webhook_url STRING, webhook_secret STRING, integration_uid BIGINT, "
        "connect_secret STRING"),
    "users": "id BIGINT, tenant_id STRING, login STRING, name STRING, active BOOLEAN, share BOOLEAN",
    "employees": (
        "id BIGINT, tenant_id STRING, name STRING, user_id BIGINT, company_id BIGINT, "
        "department_id BIGINT, job_title STRING, work_email STRING, traceable BOOLEAN, "
        "traceable_type STRING, site_ids ARRAY<BIGINT>, write_date TIMESTAMP"),
    "sites": (
        "id BIGINT, tenant_id STRING, name STRING, latitude DOUBLE, longitude DOUBLE, "
        "radius DOUBLE, company_id BIGINT"),
    "partners": (
        "id BIGINT, tenant_id STRING, name STRING, partner_latitude DOUBLE, "
        "partner_longitude DOUBLE, is_service_man BOOLEAN, write_date TIMESTAMP"),
    "visits": (
        "id BIGINT, tenant_id STRING, partner_id BIGINT, salesperson_employee_id BIGINT, "
        "user_id BIGINT, company_id BIGINT, check_in TIMESTAMP, check_out TIMESTAMP, "
        "check_in_latitude DOUBLE, check_in_longitude DOUBLE, check_out_latitude DOUBLE, "
        "check_out_longitude DOUBLE, purpose STRING, outcome STRING, state STRING, notes STRING, "
        "signature BINARY, photo BINARY, geofence_radius_m DOUBLE, write_date TIMESTAMP"),
    "punches": (
        "punch_id BIGINT, tenant_id STRING, employee_id BIGINT, ts TIMESTAMP, latitude DOUBLE, "
        "longitude DOUBLE, received_at TIMESTAMP"),
    "shift_visits": (
        "id BIGINT, tenant_id STRING, employee_id BIGINT, date TIMESTAMP, check_out TIMESTAMP, "
        "location_in STRING, location_out STRING, check_in_latitude DOUBLE, check_in_longitude DOUBLE, "
        "check_out_latitude DOUBLE, check_out_longitude DOUBLE"),
    "sales_orders": (
        "id BIGINT, tenant_id STRING, name STRING, partner_id BIGINT, "
        "salesperson_employee_id BIGINT, date_order TIMESTAMP, state STRING, "
        "amount_total DECIMAL(18,2), currency STRING, deliveries ARRAY<STRUCT<id: BIGINT, "
        "name: STRING, salesperson_employee_id: BIGINT, state: STRING, scheduled_date: TIMESTAMP>>"),
    "invoices": (
        "id BIGINT, tenant_id STRING, name STRING, move_type STRING, order_id BIGINT, "
        "partner_id BIGINT, salesperson_employee_id BIGINT, state STRING, invoice_date DATE, "
        "amount_total DECIMAL(18,2)"),
    "payments": (
        "id BIGINT, tenant_id STRING, partner_id BIGINT, payment_type STRING, partner_type STRING, "
        "amount DECIMAL(18,2), currency STRING, journal_name STRING, method_line_name STRING, "
        "memo STRING, ref STRING, date DATE, move_date DATE, collector_employee_id BIGINT, "
        "invoice_ids ARRAY<BIGINT>, state STRING"),
    "changes": (
        "txn_id BIGINT, tenant_id STRING, seq BIGINT, model STRING, record_id BIGINT, op STRING, "
        "changed_fields ARRAY<STRING>, before MAP<STRING,STRING>, after MAP<STRING,STRING>, "
        "actor_uid BIGINT, write_ts TIMESTAMP"),
    "ticket_attempts": (
        "attempt_id BIGINT, tenant_id STRING, ts TIMESTAMP, remote_addr STRING, token STRING"),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of one extract under a folder of extracts."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the extracts of one folder: ``Tables(spark, d).visits``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
