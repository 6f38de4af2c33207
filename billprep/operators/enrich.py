"""Turn eligible CDRs into pool rows: subscriber, called number, tag, region, endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billprep.config import DEFAULT_CONFIG, BillingConfig
from billprep.functions import columns as C
from billprep.operators.eligibility import ELIGIBLE_CDRS_SQL, ELIGIBLE_CDRS_WHOLE_SPAN_SQL
from billprep.operators.skew import salted_left_join
from billprep.schemas import POOL_RECORD_COLUMNS


def unique_directory(un_data: DataFrame) -> DataFrame:
    """Directory rows whose phone occurs exactly once.

    A re-assigned phone listed twice is ambiguous and counts as absent, so
    the lookup can never multiply records.
    """
    w = Window.partitionBy("phone")
    return (un_data.where(F.col("phone").isNotNull())
            .withColumn("__n", F.count(F.lit(1)).over(w))
            .where("__n = 1")
            .select(F.col("phone").alias("d_phone"), F.col("un").alias("d_un"),
                    F.col("contract").alias("d_contract")))


def with_directory(cdrs: DataFrame, un_data: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG,
                   hot_source: DataFrame | None = None) -> DataFrame:
    """Left-join each CDR to its directory row (``d_phone, d_un, d_contract``).

    Service requests and records without a type skip the directory.  The join
    key of a bulk sender is salted, so its records spread over many tasks.
    ``hot_source`` (a DataFrame with a ``un`` column, by default ``cdrs``)
    is where hot subscribers are counted; a cheap raw scan serves as well as
    the deduplicated records, since the hot set only steers partitioning.
    """
    lookup = F.when(F.col("type").isNotNull() & (F.col("type") != F.lit(cfg.service_type)), F.col("un"))
    keyed = cdrs.withColumn("__lookup", lookup)
    source = (hot_source if hot_source is not None else cdrs).select(F.col("un").alias("__lookup"))
    joined = salted_left_join(keyed, unique_directory(un_data), "__lookup", "d_phone", "id",
                              cfg.hot_key_fraction, cfg.hot_key_salts, hot_source=source)
    return joined.drop("__lookup")


def enrich_cdrs(eligible: DataFrame, un_data: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG,
                hot_source: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pool rows (19 columns, no ``exp``) for eligible CDRs, one row per id, after the columns to ``keep``."""
    j = with_directory(eligible, un_data, cfg, hot_source)
    c = F.col
    return j.select(
        *keep, c("id"), c("sid"),
        C.resolved_un(c("d_un"), c("un")).alias("un"),
        c("an"),
        C.resolved_bn(c("dir"), c("bn"), c("un"), c("d_un"), c("d_phone"), cfg).alias("bn"),
        c("dir"), c("type"), c("starttime"),
        C.net_duration(c("duration"), c("waitdur")).alias("duration"),
        c("ivrdur"), c("recdur"), c("subtype"), c("handlerid"),
        C.service_tag(c("type"), c("tag2"), cfg).alias("tag"),
        C.region_of(c("d_contract")).alias("region"),
        C.endpoint_ip(c("log"), "src").alias("src_ip"),
        C.endpoint_port(c("log"), "src").alias("src_port"),
        C.endpoint_ip(c("log"), "dst").alias("dst_ip"),
        C.endpoint_port(c("log"), "dst").alias("dst_port"),
    ).select(*keep, *POOL_RECORD_COLUMNS)


def extract_endpoints(cdr: DataFrame) -> DataFrame:
    """Signalling source and destination address and port of every CDR row."""
    log = F.col("log")
    return cdr.select(
        "id",
        C.endpoint_ip(log, "src").alias("src_ip"), C.endpoint_port(log, "src").alias("src_port"),
        C.endpoint_ip(log, "dst").alias("dst_ip"), C.endpoint_port(log, "dst").alias("dst_port"),
    )


def enrich_sql(eligible_sql: str) -> str:
    """SQL of ``enrich_cdrs`` over the rows of ``eligible_sql``."""
    return f"""
WITH e AS ({eligible_sql}),
d AS (
  SELECT phone, any_value(un) AS un, any_value(contract) AS contract
  FROM un_data WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) = 1
)
SELECT e.id, e.sid, coalesce(d.un, e.un) AS un, e.an,
  CASE WHEN d.un IS NULL THEN e.bn
       WHEN d.un = d.phone THEN (CASE WHEN e.dir = 0 THEN d.un ELSE e.bn END)
       ELSE coalesce(CASE WHEN e.dir = 0 THEN d.un ELSE e.bn END, '') || ':::' || coalesce(e.un, '')
  END AS bn,
  e.dir, e.type, e.starttime, e.duration - e.waitdur AS duration, e.ivrdur, e.recdur, e.subtype,
  e.handlerid,
  CASE WHEN e.type IN (6, 7) THEN e.tag2 END AS tag,
  nullif(substring(d.contract, 2, 2), '') AS region,
  nullif(regexp_extract(e.log, 'SRC\\|([^,]+),(\\d+)', 1), '') AS src_ip,
  nullif(regexp_extract(e.log, 'SRC\\|([^,]+),(\\d+)', 2), '') AS src_port,
  nullif(regexp_extract(e.log, 'DST\\|([^,]+),(\\d+)', 1), '') AS dst_ip,
  nullif(regexp_extract(e.log, 'DST\\|([^,]+),(\\d+)', 2), '') AS dst_port
FROM e LEFT JOIN d ON e.un = d.phone AND e.type IS NOT NULL AND e.type <> 6
"""


EXTRACT_ENDPOINTS_SQL = r"""
SELECT id,
  nullif(regexp_extract(log, 'SRC\|([^,]+),(\d+)', 1), '') AS src_ip,
  nullif(regexp_extract(log, 'SRC\|([^,]+),(\d+)', 2), '') AS src_port,
  nullif(regexp_extract(log, 'DST\|([^,]+),(\d+)', 1), '') AS dst_ip,
  nullif(regexp_extract(log, 'DST\|([^,]+),(\d+)', 2), '') AS dst_port
FROM cdr
"""



ENRICH_CDRS_SQL = enrich_sql(ELIGIBLE_CDRS_SQL)
ENRICH_CDRS_WHOLE_SPAN_SQL = enrich_sql(ELIGIBLE_CDRS_WHOLE_SPAN_SQL)
