"""Delivery of signed outbox rows to each tenant's webhook.

One attempt per row with a ten-second timeout; a failure is logged in the
delivery log and never retried, and the response status is only recorded.
Posts run inside ``mapInPandas`` on the executors, so the work spreads over the
cluster and nothing passes through the driver.

No row is posted twice.  Only the first attempt of a Spark task posts: a task
that Spark runs again, after losing an executor for example, can't know how far
the first one came, so it logs its rows as interrupted.  Each host has its own
few connections in a task, so one that doesn't answer holds up only itself.
"""

from __future__ import annotations

import datetime as dt
import logging
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.operators.notifications import configured_tenants

log = logging.getLogger(__name__)

# Per-call timeout of a webhook POST, in seconds.
POST_TIMEOUT_S = 10
# Posts to one host that a task has under way at the same time.
POSTS_PER_HOST = 8
INTERRUPTED = "interrupted: may have been posted, not tried again"
# Default wire headers of a signed event: send time (unsigned) and body
# signature.  Receivers that expect other names pass their own to ``deliver``.
TIMESTAMP_HEADER = "X-Webhook-Timestamp"
SIGNATURE_HEADER = "X-Webhook-Signature"

ADDRESSED_SCHEMA = ("tenant_id string, txn_id bigint, seq bigint, event string, dedupe_key string, url string, "
                    "body string, signature string, sent_epoch bigint")
DELIVERY_LOG_SCHEMA = ("tenant_id string, txn_id bigint, seq bigint, event string, "
                       "dedupe_key string, url string, status int, error string, "
                       "attempted_at timestamp")


class HttpTransport:
    """POSTs a body with urllib; returns the HTTP status."""

    def post(self, url: str, body: str, headers: dict[str, str], timeout: float) -> int:
        req = urllib.request.Request(url, data=body.encode("utf-8"), headers=headers, method="POST")
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status


def _sender(transport, timestamp_header: str, signature_header: str):
    def post(row) -> tuple[int | None, str | None, dt.datetime]:
        headers = {"Content-Type": "application/json",
                   timestamp_header: str(int(row.sent_epoch)),
                   signature_header: row.signature}
        when = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            return int(transport.post(row.url, row.body, headers, POST_TIMEOUT_S)), None, when
        except Exception as exc:
            log.warning("webhook delivery failed for %s: %s", row.dedupe_key, exc)
            return None, f"{type(exc).__name__}: {exc}", when

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, hosts = TaskContext.get().attemptNumber() == 0, {}
        for pdf in batches:
            if first:
                for url in pdf["url"].unique():
                    hosts.setdefault(urlsplit(url).netloc, ThreadPoolExecutor(POSTS_PER_HOST))
                posts = [hosts[urlsplit(row.url).netloc].submit(post, row) for row in pdf.itertuples(index=False)]
                results = [p.result() for p in posts]
            else:
                results = [(None, INTERRUPTED, None)] * len(pdf)
            status, error, when = zip(*results) if results else ((), (), ())
            yield pdf[["tenant_id", "txn_id", "seq", "event", "dedupe_key", "url"]].assign(
                status=pd.array(status, dtype="Int32"), error=list(error), attempted_at=pd.to_datetime(pd.Series(when, pdf.index)))
        for pool in hosts.values():
            pool.shutdown()
    return send


def addressed(outbox: DataFrame, tenant_config: DataFrame) -> DataFrame:
    """Outbox rows of configured tenants with the address that they go to."""
    urls = configured_tenants(tenant_config).select("tenant_id", F.col("webhook_url").alias("url"))
    return (outbox.join(urls, "tenant_id", "inner")
            .select("tenant_id", "txn_id", "seq", "event",
                    F.coalesce("dedupe_key", F.lit("")).alias("dedupe_key"),
                    "url", "body", "signature", "sent_epoch"))


def deliver(rows: DataFrame, transport, timestamp_header: str = TIMESTAMP_HEADER,
            signature_header: str = SIGNATURE_HEADER) -> DataFrame:
    """Post each addressed row once; returns the delivery log rows (lazy).

    ``rows`` must be read from a stored table and the result written without a
    shuffle, so that Spark never runs a finished task anew.
    """
    return rows.mapInPandas(_sender(transport, timestamp_header, signature_header), DELIVERY_LOG_SCHEMA)
