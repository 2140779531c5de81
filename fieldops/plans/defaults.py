"""Default report parameters of the runnable jobs.

The extracts cover 2025-01-01 to 2026-06-30 (UTC); the defaults put the
report clock at the end of that span.  Pass explicit values for other dates.
"""

import datetime as dt

AS_OF = dt.datetime(2026, 6, 30, 12, 0, 0)
AS_OF_DATE = dt.date(2026, 6, 30)
REFRESH_SINCE = dt.datetime(2026, 6, 1, 0, 0, 0)
SENT_AT = dt.datetime(2026, 7, 1, 0, 0, 0)
REPORT_TZ = "Europe/Madrid"
DEFAULT_COMPANY_ID = 1
