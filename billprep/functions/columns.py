"""Scalar rules of the billing cycle as Spark column expressions.

All of them stay inside whole-stage code generation: no Python UDFs.  Where
Spark returns an empty string for "no value" (``regexp_extract`` without a
match, ``substring`` past the end) the expression turns it into NULL, so the
values equal those of a database that has no empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billprep.config import DEFAULT_CONFIG, BillingConfig

# Signalling entries in the CDR log: "SRC|<address>,<port>" and
# "DST|<address>,<port>"; group 1 is the address, group 2 the port.
SRC_PATTERN = r"SRC\|([^,]+),(\d+)"
DST_PATTERN = r"DST\|([^,]+),(\d+)"
_PATTERNS = {"src": SRC_PATTERN, "dst": DST_PATTERN}

# Field order of an export line: the 19 pool record columns.
EXPORT_FIELDS = (
    "id", "sid", "un", "an", "bn", "dir", "type", "starttime", "duration",
    "ivrdur", "recdur", "subtype", "handlerid", "tag", "region",
    "src_ip", "src_port", "dst_ip", "dst_port",
)

# Start time layout in export lines: 14 digits on a 24-hour clock.
EXPORT_TIME_FORMAT = "yyyyMMddHHmmss"


def _empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def endpoint_ip(log: Column, side: str) -> Column:
    """Address of the first ``SRC|`` or ``DST|`` entry of a log, else NULL."""
    return _empty_to_null(F.regexp_extract(log, _PATTERNS[side], 1))


def endpoint_port(log: Column, side: str) -> Column:
    """Port of the first ``SRC|`` or ``DST|`` entry of a log, else NULL."""
    return _empty_to_null(F.regexp_extract(log, _PATTERNS[side], 2))


def resolved_un(dir_un: Column, cdr_un: Column) -> Column:
    """Subscriber: the directory account, otherwise the record's own number."""
    return F.coalesce(dir_un, cdr_un)


def resolved_bn(dir_: Column, bn: Column, cdr_un: Column, dir_un: Column, dir_phone: Column,
                cfg: BillingConfig = DEFAULT_CONFIG) -> Column:
    """Called number after directory resolution.

    Without a directory account the number is kept.  Otherwise the base is the
    account for inbound records and the called number for the rest, and when
    the account differs from the phone, ``:::`` and the record's number are
    appended so that the quota owner can be recovered later.
    """
    base = F.when(dir_ == F.lit(cfg.inbound_dir), dir_un).otherwise(bn)
    composite = F.concat(F.coalesce(base, F.lit("")), F.lit(cfg.composite_sep), F.coalesce(cdr_un, F.lit("")))
    same = dir_un.eqNullSafe(dir_phone)
    return F.when(dir_un.isNull(), bn).when(same, base).otherwise(composite)


def net_duration(duration: Column, waitdur: Column) -> Column:
    """Duration minus wait time; NULL if either is NULL, negative values kept."""
    return duration - waitdur


def service_tag(type_: Column, tag2: Column, cfg: BillingConfig = DEFAULT_CONFIG) -> Column:
    """The service tag is kept for service requests and SMS only."""
    return F.when(type_.isin(cfg.service_type, cfg.sms_type), tag2)


def region_of(contract: Column) -> Column:
    """Region: characters 2 and 3 of the contract code, NULL if none."""
    return _empty_to_null(F.substring(contract, 2, 2))


def number_part(bn: Column, cfg: BillingConfig = DEFAULT_CONFIG) -> Column:
    """The called number up to its first composite separator."""
    return F.substring_index(bn, cfg.composite_sep, 1)


def strip_trunk_prefix_sql(bn: str = "bn", cfg: BillingConfig = DEFAULT_CONFIG) -> str:
    """``strip_trunk_prefix`` as a SQL expression over the column ``bn``."""
    p, sep = cfg.trunk_prefix, cfg.composite_sep
    return (f"CASE WHEN startswith({bn}, '{p}') AND length(substring_index({bn}, '{sep}', 1)) >= {cfg.trunk_min_len}"
            f" THEN substring({bn}, {len(p) + 1}) ELSE {bn} END")


def strip_trunk_prefix(bn: Column, cfg: BillingConfig = DEFAULT_CONFIG) -> Column:
    """Drop a leading trunk prefix when the number part is long enough."""
    long_enough = F.length(number_part(bn, cfg)) >= F.lit(cfg.trunk_min_len)
    strip = bn.startswith(cfg.trunk_prefix) & long_enough
    return F.when(strip, F.substring(bn, len(cfg.trunk_prefix) + 1, 1 << 30)).otherwise(bn)


def quota_owner(bn: Column, un: Column, cfg: BillingConfig = DEFAULT_CONFIG) -> Column:
    """Phone whose quotas an SMS draws on.

    A composite called number carries the original phone after its last
    ``:``; otherwise the subscriber owns the quota.
    """
    return F.when(bn.contains(cfg.composite_sep), F.substring_index(bn, ":", -1)).otherwise(un)


def export_fields(cols: dict[str, Column] | None = None, sql: dict[str, str] | None = None) -> Column:
    """The 19 export field texts as an array: NULL as empty, numbers in plain decimal.

    Fields may be replaced by columns (``cols``) or by SQL expressions
    (``sql``).  Without column replacements the array is built from one SQL
    expression, which keeps plan construction cheap.
    """
    cols = cols or {}
    sql = sql or {}
    if not cols:
        parts = []
        for name in EXPORT_FIELDS:
            e = sql.get(name, f"`{name}`")
            text = f"date_format({e}, '{EXPORT_TIME_FORMAT}')" if name == "starttime" else f"CAST({e} AS STRING)"
            parts.append(f"coalesce({text}, '')")
        return F.expr("array(" + ", ".join(parts) + ")")
    parts = []
    for name in EXPORT_FIELDS:
        c = cols[name] if name in cols else (F.expr(sql[name]) if name in sql else F.col(name))
        if name == "starttime":
            text = F.date_format(c, EXPORT_TIME_FORMAT)
        else:
            text = c.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.array(*parts)


def export_line(cols: dict[str, Column] | None = None) -> Column:
    """The 19 export fields joined by ``;``, unquoted and unescaped."""
    return F.array_join(export_fields(cols), ";")


def line_from_fields(fields: Column) -> Column:
    return F.array_join(fields, ";")


def hour_slice(ts: Column, as_of: Column) -> Column:
    """Index i of the hourly slice (as_of - (i+1) h, as_of - i h] holding ``ts``.

    Slices are closed above: a start time exactly ``k`` hours before ``as_of``
    belongs to slice ``k``.  Times after ``as_of`` give negative indices.
    """
    seconds = F.timestamp_diff("SECOND", ts, as_of)
    return F.floor(seconds / F.lit(3600)).cast("int")


def hour_start(ts: Column) -> Column:
    """The full hour of a wall-clock time, whatever the session's time zone."""
    return (ts - F.make_dt_interval(mins=F.minute(ts), secs=F.date_part(F.lit("SECOND"), ts))).cast("timestamp_ntz")
