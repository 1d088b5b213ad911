"""Default dates and timestamps for the named queries.

No model reads the system date: every result depends only on its input and an explicit as-of date,
so it is reproducible. The CLI passes the current date and time to the jobs.
"""

from datetime import date, datetime

AS_OF = date(2026, 6, 30)
MONITOR_TIME = datetime(2026, 6, 30, 12)
POLL_START = datetime(2026, 6, 30, 23)
NEXT_POLL_START = datetime(2026, 6, 30, 23, 15)
LATE_PAGES_FROM = datetime(2026, 6, 30, 18)
RUN_RETENTION_CUTOFF = datetime(2026, 5, 1)
