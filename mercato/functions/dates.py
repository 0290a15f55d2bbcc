"""Parsing the mixed date texts of the ERP feeds into wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.functions.text import strip_unicode

# Accepted forms: yyyy-MM-dd, yyyy-MM-ddTHH:mm:ss, yyyy-MM-dd HH:mm:ss, each optionally
# followed by a UTC offset such as -03:00 that is ignored, and the compact yyyyMMdd.
ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:[+-]\d{2}:\d{2})?$"
ISO_DATE = r"^(\d{4}-\d{2}-\d{2})(?:[+-]\d{2}:\d{2})?$"
COMPACT_DATE = r"^(\d{4})(\d{2})(\d{2})$"


def parse_wallclock(text: Column) -> Column:
    """The wall-clock timestamp of a date text, or null when it does not parse.

    The offset is dropped rather than applied, so the local clock time is kept.  The
    strict cast rejects impossible calendar dates such as 2024-02-31.
    """
    t = strip_unicode(text)
    normal = (F.when(t.rlike(ISO_DATETIME), F.regexp_replace(t, ISO_DATETIME, "$1 $2"))
              .when(t.rlike(ISO_DATE),
                    F.concat(F.regexp_replace(t, ISO_DATE, "$1"), F.lit(" 00:00:00")))
              .when(t.rlike(COMPACT_DATE),
                    F.regexp_replace(t, COMPACT_DATE, "$1-$2-$3 00:00:00")))
    return normal.try_cast("timestamp_ntz")


def parse_iso8601(text: Column) -> Column:
    """As :func:`parse_wallclock`, but also with a final Z or fractions of a second."""
    return F.coalesce(parse_wallclock(text), text.try_cast("timestamp_ntz"))


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(ts)


def day_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


# The same parsing rule in DuckDB SQL, for checking the Spark expression against an
# independent engine: {col} is the text column.
UNICODE_SPACES_SQL = ("chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)"
                      "||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)"
                      "||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)"
                      "||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)")
PARSED_TS_SQL = (
    "(CASE WHEN regexp_full_match(trim({col}, " + UNICODE_SPACES_SQL + "), "
    "'\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}([+-]\\d{{2}}:\\d{{2}})?') "
    "THEN try_strptime(substr(trim({col}, " + UNICODE_SPACES_SQL + "), 1, 10) || ' ' || "
    "substr(trim({col}, " + UNICODE_SPACES_SQL + "), 12, 8), '%Y-%m-%d %H:%M:%S') "
    "WHEN regexp_full_match(trim({col}, " + UNICODE_SPACES_SQL + "), "
    "'\\d{{4}}-\\d{{2}}-\\d{{2}}([+-]\\d{{2}}:\\d{{2}})?') "
    "THEN try_strptime(substr(trim({col}, " + UNICODE_SPACES_SQL + "), 1, 10), '%Y-%m-%d') "
    "WHEN regexp_full_match(trim({col}, " + UNICODE_SPACES_SQL + "), '\\d{{8}}') "
    "THEN try_strptime(trim({col}, " + UNICODE_SPACES_SQL + "), '%Y%m%d') END)")
