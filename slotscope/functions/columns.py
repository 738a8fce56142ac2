"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TIB = float(2 ** 40)
GIB = float(2 ** 30)
MIB = float(2 ** 20)
MS_PER_HOUR = 3.6e6
MS_PER_MINUTE = 60000.0

SERVICE_ACCOUNT_SUFFIX = ".gserviceaccount.com"

# The engine's own dataset and the name infix of the temporary tables its
# rebuild jobs create; both are excluded from snapshots and findings.
OPS_DATASET = "slotscope_ops"
TEMP_INFIX = "__slotscope_tmp_"

JOB_KEY = ["region", "project_id", "job_id"]
TABLE_KEY = ["project_id", "dataset_id", "table_id"]
TARGET_KEY = ["target_project", "target_dataset", "target_table"]


def to_instant(value) -> dt.datetime:
    """Parse an as-of value (datetime, date or ISO text) into an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        ts = value
    elif isinstance(value, dt.date):
        ts = dt.datetime(value.year, value.month, value.day)
    else:
        ts = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def ts_lit(value) -> Column:
    """A timestamp literal for an instant (session time zone is UTC)."""
    ts = to_instant(value)
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def days_before(as_of, days: float) -> Column:
    return ts_lit(to_instant(as_of) - dt.timedelta(days=days))


def in_window(col: str | Column, as_of, days: float) -> Column:
    """Half-open window ``[as_of - days, as_of)`` on a timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= days_before(as_of, days)) & (c < ts_lit(as_of))


def lower_trim(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def is_service_account(email: str | Column) -> Column:
    c = F.col(email) if isinstance(email, str) else email
    return F.coalesce(F.lower(c).endswith(SERVICE_ACCOUNT_SUFFIX), F.lit(False))


def week_start_sunday(ts: str | Column) -> Column:
    """Start of the Sunday-based UTC week containing ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("week", c + F.expr("INTERVAL 1 DAY")) - F.expr("INTERVAL 1 DAY")


def floor50(x: Column) -> Column:
    return (F.floor(x / 50) * 50).cast("bigint")


def ceil50(x: Column) -> Column:
    return (F.ceil(x / 50) * 50).cast("bigint")


def safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def table_ref(project: str | Column, dataset: str | Column, table: str | Column) -> Column:
    return F.concat_ws(".", project, dataset, table)


def pool_of(reservation_id: str | Column, project_id: str | Column, region: str | Column) -> Column:
    """Spend pool of a job: its reservation id, or a per-project on-demand pool."""
    r = F.col(reservation_id) if isinstance(reservation_id, str) else reservation_id
    return F.coalesce(F.lower(r), F.concat(F.lit("on-demand:"), F.col(project_id) if isinstance(project_id, str) else project_id,
                                           F.lit(":"), F.col(region) if isinstance(region, str) else region))


def nearest_rank_percentile(values: Column, p: float) -> Column:
    """Smallest value with at least ``p`` of the values at or below it.

    ``values`` is a sorted array column (nulls removed); the element at
    ``ceil(p * n)`` (1-based) is returned, NULL for an empty array.
    """
    n = F.size(values)
    idx = F.greatest(F.ceil(F.lit(p) * n).cast("int"), F.lit(1))
    return F.when(n > 0, F.element_at(values, idx))
