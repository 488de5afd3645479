"""SQL fragments for the DuckDB reference queries that test the Spark jobs.

Each reference query is a plain SQL text over the source tables registered as
views under their own names. These fragments spell the shared steps once.
"""

from __future__ import annotations

from response_mart.schemas import SOURCE_COLUMNS

TIME_SHAPE_RE = r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]"


def parse_time(c: str) -> str:
    """Dispatch time text to a timestamp, NULL unless it has the source shape."""
    return (f"(CASE WHEN regexp_full_match({c}, '{TIME_SHAPE_RE}') "
            f"THEN try_strptime(upper({c}), '%m/%d/%Y %I:%M:%S %p') END)")


def seconds(start: str, end: str) -> str:
    return f"(epoch({end})::BIGINT - epoch({start})::BIGINT)"


def norm(c: str) -> str:
    return f"upper(trim({c}))"


TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in SOURCE_COLUMNS)

# One row per incident id: the latest landed version, ties broken by the greatest row.
LATEST_CTE = f"""latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY starfire_incident_id
      ORDER BY landed_on DESC NULLS LAST, {TIE_ORDER}) AS _rn
    FROM dispatch_incidents) WHERE _rn = 1)"""
