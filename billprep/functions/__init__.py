"""Column expressions of the billing rules, built from Spark's built-in functions."""

from billprep.functions.columns import (
    EXPORT_FIELDS,
    endpoint_ip,
    endpoint_port,
    export_line,
    hour_slice,
    net_duration,
    quota_owner,
    region_of,
    resolved_bn,
    resolved_un,
    service_tag,
    strip_trunk_prefix,
    number_part,
)

__all__ = [
    "EXPORT_FIELDS",
    "endpoint_ip",
    "endpoint_port",
    "export_line",
    "hour_slice",
    "net_duration",
    "quota_owner",
    "region_of",
    "resolved_bn",
    "resolved_un",
    "service_tag",
    "strip_trunk_prefix",
    "number_part",
]
