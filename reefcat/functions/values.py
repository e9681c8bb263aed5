"""Scalar expressions: pixel scaling, job status codes, camera-clock parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Job status names in code order: pending is 0, completed is 5.
STATUS_NAMES = ["pending", "in_progress", "cancelled", "failed", "expired", "completed"]
PENDING, IN_PROGRESS, CANCELLED, FAILED, EXPIRED, COMPLETED = range(6)
CLOSED_STATUSES = [CANCELLED, FAILED, EXPIRED, COMPLETED]

# Job types and the image column that holds a job of that type.
JOB_COLUMNS = {"preprocess": "preprocess_job_id", "preprocess_laser": "preprocess_laser_job_id"}

# Annotation projects: (label kind, priority) -> project id.
PROJECT_ROUTES = {
    ("laser", "HIGH"): 42, ("laser", "LOW"): 43,
    ("headtail", "HIGH"): 44, ("headtail", "LOW"): 45,
}
LASER_PROJECTS = [42, 43]
HEADTAIL_PROJECTS = [44, 45]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_pixel(percent: str | Column, size: str | Column) -> Column:
    """Pixel from a percent coordinate: truncate(percent / 100 * size) toward zero, in doubles."""
    return (_c(percent) / F.lit(100.0) * _c(size)).try_cast("int")


def status_code(status: str | Column) -> Column:
    """Code 0..5 of an exact status name, else null."""
    s = _c(status)
    expr = F.lit(None).cast("int")
    for code, name in reversed(list(enumerate(STATUS_NAMES))):
        expr = F.when(s == F.lit(name), F.lit(code)).otherwise(expr)
    return expr


def exif_time(text: str | Column) -> Column:
    """Camera-clock time from an EXIF ``YYYY:MM:DD hh:mm:ss`` tag; null when it does not parse.

    The fields are taken apart by pattern and rebuilt without a time zone, so no session zone or
    daylight-saving gap can move a camera-clock value; impossible fields give null.
    """
    t = _c(text)
    pattern = r"^(\d{4}):(\d{2}):(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"

    def part(i: int) -> Column:
        return F.regexp_extract(t, pattern, i).try_cast("int")

    parsed = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(t.rlike(pattern) & (part(1) >= 1), parsed)


def strip_whitespace(text: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs and newlines; empty text becomes null."""
    t = F.regexp_replace(_c(text), r"^\s+|\s+$", "")
    return F.when(t != "", t)
