"""The three flow-cleaning rules and derived per-flow values, as Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlab.sources.tables import FLOW_COLUMNS



def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_service(c: str | Column = "service", other: str | None = None) -> Column:
    """'-' becomes 'unused'.  With ``other`` set, every other value (null
    included) is overwritten by it, as the original cleaning script did."""
    c = _col(c)
    rest = c if other is None else F.lit(other)
    return F.when(c == F.lit("-"), F.lit("unused")).otherwise(rest)


def format_epoch(c: str | Column) -> Column:
    """Epoch seconds as ``dd-MM-yyyy HH:mm:ss`` in UTC, whatever the session
    time zone; null stays null.

    The time is kept without a zone throughout: ``date_format`` would pass
    through the session's, which skips an hour when daylight saving begins.
    """
    ntz = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    text = F.timestamp_add("SECOND", _col(c).cast("bigint"), ntz).cast("string")
    return F.concat(F.substring(text, 9, 2), F.lit("-"), F.substring(text, 6, 2), F.lit("-"),
                    F.substring(text, 1, 4), F.substring(text, 11, 9))


def clean_attack_category(c: str | Column = "attack_cat") -> Column:
    """Trim spaces, spell 'Backdoors' as 'Backdoor', and name blanks 'None'."""
    stage = F.regexp_replace(F.trim(_col(c)), F.lit("Backdoors"), F.lit("Backdoor"))
    return F.when(F.length(stage) > 0, stage).otherwise(F.lit("None"))


def cleaned_flow_columns(other_service: str | None = None) -> dict[str, Column]:
    """Replacement expressions of the cleaning stages, keyed by column."""
    return {
        "service": clean_service("service", other_service),
        "stime": format_epoch("stime"),
        "ltime": format_epoch("ltime"),
        "attack_cat": clean_attack_category("attack_cat"),
    }


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; null for a zero or null divisor or null numerator."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def src_rate() -> Column:
    """Source bytes per source TTL (null for a zero or null TTL)."""
    return safe_ratio("sbytes", "sttl")


def dst_rate() -> Column:
    """Destination bytes per destination TTL (null for a zero or null TTL)."""
    return safe_ratio("dbytes", "dttl")


__all__ = ["FLOW_COLUMNS", "clean_service", "format_epoch",
           "clean_attack_category", "cleaned_flow_columns", "safe_ratio", "src_rate", "dst_rate"]
