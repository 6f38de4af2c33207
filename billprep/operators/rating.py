"""SMS quota rating of the pending backlog, in closed form.

Each SMS of ``n`` segments draws, per segment, one unit from its group quota
``(owner, tag)`` and one from the owner's overall ``TOTAL`` quota (two from
the same counter when the tag itself is ``TOTAL``).  Whether a draw succeeds
depends only on how many draws came before it, so a segment's tariff code
follows from two running sums over the owner's segments in ``(id, seg)``
order:

* ``t`` - weighted position among all of the owner's segments (weight 2 for
  tag ``TOTAL``, else 1), compared with the opening ``TOTAL`` limit;
* ``g`` - position among the owner's segments with the same tag, compared
  with the opening group limit.

The running sums are computed at record grain, not segment grain, and in two
levels so that a bulk sender never lands in one task.  The backlog is first
written in id order with every record's position; ranges of equally many
positions are summed by ``(owner, tag, range)``, offsets of earlier ranges come
from a window over that small aggregate (where the quota lookups also happen,
at key grain), and a window inside each range finishes the sums.  How ids
spread does not matter.  Segments are expanded only at the end, with a narrow
``explode``.

A backlog may be cut into scopes, such as the cycles of a billing period.  Each
scope then has its own limits, sums and batches.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billprep.config import DEFAULT_CONFIG, BillingConfig
from billprep.functions import columns as C
from billprep.operators.enrich import ENRICH_CDRS_WHOLE_SPAN_SQL
from billprep.operators.skew import in_order, position_ranges, ranked
from billprep.schemas import POOL_RECORD_COLUMNS
from billprep.session import new_run_dir


def quota_snapshot(quotes: DataFrame) -> DataFrame:
    """One row per distinct ``(un, group_id)`` with a ``status``.

    ``ok``: exactly one row and no NULL among limit and codes; ``duplicate``:
    two or more rows (values NULL); ``null_field``: one row with a NULL.
    Keys are compared exactly, case and spaces included.
    """
    g = quotes.groupBy("un", "group_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.first("quota_limit").alias("quota_limit"),
        F.first("on_limit").alias("on_limit"),
        F.first("off_limit").alias("off_limit"),
    )
    dup = F.col("__n") > 1
    has_null = F.col("quota_limit").isNull() | F.col("on_limit").isNull() | F.col("off_limit").isNull()
    status = F.when(dup, "duplicate").when(has_null, "null_field").otherwise("ok")
    return g.select(
        "un", "group_id",
        F.when(~dup, F.col("quota_limit")).cast("int").alias("quota_limit"),
        F.when(~dup, F.col("on_limit")).alias("on_limit"),
        F.when(~dup, F.col("off_limit")).alias("off_limit"),
        status.alias("status"),
    )


def pending_rows(pool: DataFrame) -> DataFrame:
    """Pool rows not yet exported."""
    return pool.where(F.col("exp") == 0)


def _positive(n: Column) -> Column:
    return F.greatest(F.coalesce(n, F.lit(0)), F.lit(0))


class RatedBacklog:
    """Every result of rating one pending backlog.

    ``records``   every pending row with ``reason`` (NULL when valid) and, for
                  valid SMS, the inputs of the closed-form rule; a written table;
    ``valid``     valid rows with ``batch`` and ``position``;
    ``segments``  one row per SMS segment with its code;
    ``fields``    the 19 field texts of every export line;
    ``lines``     export lines ``(batch, id, seg, line)``;
    ``draws``     units drawn per quota key, for keys that were drawn on;
    ``closing``   closing balance of every ok quota key.

    With scopes, their columns stand before ``batch``.  The derived frames are
    built on first use, so a caller that only needs the records pays no
    planning time for the rest.
    """

    def __init__(self, cfg: BillingConfig, snapshot: DataFrame, records: DataFrame, scope: tuple[str, ...] = ()):
        self.cfg, self.snapshot, self.records = cfg, snapshot, records
        self.batch_cols = (*scope, "batch")

    @cached_property
    def valid(self) -> DataFrame:
        return assign_batches(self.records, self.cfg, self.batch_cols[:-1])

    @property
    def _is_sms(self) -> Column:
        return F.col("type") == F.lit(self.cfg.sms_type)

    @cached_property
    def _seg_rows(self) -> DataFrame:
        seg_rows = (self.valid.where(self._is_sms & (F.col("n_segments") > 0))
                    .select("*", F.explode(F.sequence(F.lit(1), F.col("n_segments").cast("int"))).alias("seg")))
        t = F.col("t_before") + F.col("weight") * F.col("seg")
        g = F.col("g_before") + F.col("seg")
        code, in_quota = _code(F.col("tag"), t, g, self.cfg)
        return seg_rows.select("*", t.alias("t_pos"), g.alias("g_pos"), code.alias("code"),
                               in_quota.alias("in_quota"))

    @cached_property
    def segments(self) -> DataFrame:
        return self._seg_rows.select(
            *self.batch_cols, "id", F.col("seg").cast("int").alias("seg"), "owner", "tag", "code", "in_quota", "t_pos",
            "g_pos", "total_limit", "group_limit", "starttime", "region",
            F.col("t_on").isNotNull().alias("has_total"))

    @cached_property
    def fields(self) -> DataFrame:
        sms_fields = self._seg_rows.select(
            *self.batch_cols, "id", F.col("seg").cast("int").alias("seg"),
            C.export_fields(sql={"duration": "0", "tag": "code"}).alias("fields"))
        other_fields = self.valid.where(~self._is_sms).select(
            *self.batch_cols, "id", F.lit(1).alias("seg"),
            C.export_fields(sql={"bn": C.strip_trunk_prefix_sql("bn", self.cfg)}).alias("fields"))
        return sms_fields.unionByName(other_fields)

    @cached_property
    def lines(self) -> DataFrame:
        return self.fields.select(*self.batch_cols, "id", "seg", C.line_from_fields(F.col("fields")).alias("line"))

    @cached_property
    def draws(self) -> DataFrame:
        return _draws(self.valid.where(self._is_sms), self.cfg)

    @cached_property
    def closing(self) -> DataFrame:
        return closing_balances(self.snapshot, self.draws)

    @property
    def rejects(self) -> DataFrame:
        return self.records.where(F.col("reason").isNotNull()).select("id", "reason")

    @property
    def manifest(self) -> DataFrame:
        return batch_manifest(self.valid, self.cfg, self.batch_cols)


def _either_status(status: str) -> Column:
    return (F.col("g_status") == status) | (F.col("t_status") == status)


def _sms_rating_inputs(sms: DataFrame, limits: DataFrame, cfg: BillingConfig, scope: tuple[str, ...] = ()) -> DataFrame:
    """Attach rejection reasons and running-sum offsets to SMS records.

    ``sms`` has every record's ``place`` in order of scope and id.  Written as
    few wide ``select`` steps as possible: each DataFrame step is analysed
    eagerly, so long ``withColumn`` chains on a large plan cost planning time.
    """
    total = cfg.total_group
    c = F.col
    is_total = c("tag").eqNullSafe(F.lit(total))
    sms = sms.select(
        *scope, *POOL_RECORD_COLUMNS, "place",
        C.quota_owner(c("bn"), c("un"), cfg).alias("owner"),
        position_ranges(c("place"), cfg.id_bucket_width).alias("__bucket"),
        _positive(c("duration")).cast("long").alias("__n"),
        F.when(is_total, F.lit(2)).otherwise(F.lit(1)).cast("long").alias("__w"),
        F.when(c("bn").isNull(), "null_bn").when(c("duration").isNull(), "null_segments").alias("__basic"))

    # Range aggregates: one row per (owner, tag, range).
    ranges = (sms.where(c("__basic").isNull())
              .groupBy(*scope, "owner", "tag", "__bucket")
              .agg(F.sum("__n").alias("__cnt"), F.sum(c("__n") * c("__w")).alias("__wsum")))

    # Quota lookups at key grain.
    def renamed(prefix):
        return [c(k).alias(f"__{prefix}{k}") for k in scope]

    def same(left, right):
        """Equality of the scope columns under two prefixes."""
        out = F.lit(True)
        for k in scope:
            out = out & (c(f"{left}{k}") == c(f"{right}{k}"))
        return out

    grp = limits.select(*renamed("g"), c("un").alias("__gu"), c("group_id").alias("__gg"),
                        c("quota_limit").alias("group_limit"), c("on_limit").alias("g_on"),
                        c("off_limit").alias("g_off"), c("status").alias("g_status"))
    tot = limits.where(c("group_id") == F.lit(total)).select(
        *renamed("t"), c("un").alias("__tu"), c("quota_limit").alias("total_limit"), c("on_limit").alias("t_on"),
        c("off_limit").alias("t_off"), c("status").alias("t_status"))
    keys = (ranges.select(*renamed("k"), c("owner").alias("__ko"), c("tag").alias("__kt")).distinct()
            .join(grp, (c("__ko") == c("__gu")) & (c("__kt") == c("__gg")) & same("__k", "__g"), "left")
            .join(tot, (c("__ko") == c("__tu")) & same("__k", "__t"), "left"))
    quota_reason = (F.when(_either_status("duplicate"), "ambiguous_quota")
                    .when(_either_status("null_field"), "null_quota_field"))
    ok = quota_reason.isNull()
    by_tag = Window.partitionBy(*scope, "owner", "tag").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    r = ranges.join(keys, c("owner").eqNullSafe(c("__ko")) & c("tag").eqNullSafe(c("__kt")) & same("", "__k")).select(
        *scope, "owner", "tag", "__bucket", quota_reason.alias("__quota_reason"),
        "group_limit", "g_on", "g_off", "total_limit", "t_on", "t_off",
        F.when(ok, c("__wsum")).otherwise(F.lit(0)).alias("__wsum"),
        F.coalesce(F.sum(F.when(ok, c("__cnt")).otherwise(F.lit(0))).over(by_tag), F.lit(0)).alias("__g_off"))
    per_range = (r.groupBy(*renamed("p"), c("owner").alias("__po"), c("__bucket").alias("__pb"))
                 .agg(F.sum("__wsum").alias("__range_w"),
                      F.collect_list(F.struct("tag", "__quota_reason", "__g_off", "group_limit", "g_on",
                                              "g_off", "total_limit", "t_on", "t_off")).alias("__tags")))
    earlier = (Window.partitionBy(*(f"__p{k}" for k in scope), "__po").orderBy("__pb")
               .rowsBetween(Window.unboundedPreceding, -1))
    per_range = per_range.select(*(f"__p{k}" for k in scope), "__po", "__pb", "__tags",
                                 F.coalesce(F.sum("__range_w").over(earlier), F.lit(0)).alias("__t_off"))

    # Back to record grain on (owner, range): a hot owner spreads over ranges.
    j = sms.join(per_range, c("owner").eqNullSafe(c("__po")) & (c("__bucket") == c("__pb")) & same("", "__p"), "left")
    mine = F.get(F.filter("__tags", lambda x: x["tag"].eqNullSafe(F.col("tag"))), 0)
    j = j.select(*scope, *POOL_RECORD_COLUMNS, "place", "owner", "__bucket", "__n", "__w", "__t_off", mine.alias("__mine"),
                 F.coalesce(c("__basic"), mine["__quota_reason"]).alias("reason"))
    valid = c("reason").isNull()
    wn = F.when(valid, c("__n") * c("__w")).otherwise(F.lit(0))
    cn = F.when(valid, c("__n")).otherwise(F.lit(0))
    in_range = Window.partitionBy(*scope, "owner", "__bucket").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    in_range_tag = (Window.partitionBy(*scope, "owner", "__bucket", "tag").orderBy("place")
                    .rowsBetween(Window.unboundedPreceding, 0))
    return j.select(
        *scope, *POOL_RECORD_COLUMNS, "place", "owner", "reason",
        c("__n").alias("n_segments"), c("__w").alias("weight"),
        (c("__t_off") + F.sum(wn).over(in_range) - wn).alias("t_before"),
        (c("__mine.__g_off") + F.sum(cn).over(in_range_tag) - cn).alias("g_before"),
        F.coalesce(c("__mine.total_limit"), F.lit(0)).alias("total_limit"),
        c("__mine.t_on").alias("t_on"), c("__mine.t_off").alias("t_off"),
        F.coalesce(c("__mine.group_limit"), F.lit(0)).alias("group_limit"),
        c("__mine.g_on").alias("g_on"), c("__mine.g_off").alias("g_off"),
    )


def _code(tag: Column, t: Column, g: Column, cfg: BillingConfig) -> tuple[Column, Column]:
    """Tariff code of one segment and whether it came from an on-limit code."""
    total_in = t <= F.col("total_limit")
    group_in = g <= F.col("group_limit")
    is_total = tag.eqNullSafe(F.lit(cfg.total_group))
    group_branch = total_in | tag.eqNullSafe(F.lit(cfg.total_exempt_group))
    code = (F.when(is_total, F.when(total_in, F.col("t_on")).otherwise(F.col("t_off")))
            .when(group_branch, F.when(group_in, F.col("g_on")).otherwise(F.col("g_off")))
            .otherwise(F.col("t_off")))
    in_quota = F.when(is_total, total_in).when(group_branch, group_in).otherwise(F.lit(False))
    return code, in_quota


def rate_backlog(pool: DataFrame, quotes: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG,
                 snapshot: DataFrame | None = None, path: str | None = None) -> RatedBacklog:
    """Rate and validate every pending pool row; the rated records are written to ``path``."""
    pend = in_order(pending_rows(pool).select(*POOL_RECORD_COLUMNS), "id")
    return rate_in_order(pend, snapshot if snapshot is not None else quota_snapshot(quotes), cfg, path=path)


def rate_in_order(pend: DataFrame, limits: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG, scope: tuple[str, ...] = (),
                  path: str | None = None) -> RatedBacklog:
    """Rate pending rows that have their ``place`` in order of scope and id.

    ``limits`` is a quota snapshot; with scopes, it has one for each.
    """
    is_sms = F.col("type") == F.lit(cfg.sms_type)
    sms = _sms_rating_inputs(pend.where(is_sms), limits, cfg, scope)
    other = pend.where(~is_sms | F.col("type").isNull()).select(
        *scope, *POOL_RECORD_COLUMNS, "place",
        F.lit(None).cast("string").alias("owner"),
        F.when(F.col("type").isNull(), "null_type").when(F.col("bn").isNull(), "null_bn").alias("reason"),
    )
    other = other.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in sms.schema if f.name not in other.columns])
    records = sms.unionByName(other)
    path = path or f"{new_run_dir(pend.sparkSession, 'backlog')}/records"
    records.write.parquet(path)
    return RatedBacklog(cfg, limits, pend.sparkSession.read.schema(records.schema).parquet(path), scope)


def assign_batches(records: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG, scope: tuple[str, ...] = ()) -> DataFrame:
    """Valid records with ``batch`` and ``position``: batches of ``max_rec`` records in id order.

    ``records`` must be a written table with the ``place`` of every row.
    """
    valid = ranked(records.where(F.col("reason").isNull()), "place", cfg.id_bucket_width)
    rank = F.col("rank")
    if scope:  # one row per scope, of which there are few
        first = valid.groupBy(*scope).agg((F.min("rank") - 1).alias("__before"))
        valid, rank = valid.join(first, list(scope)), rank - F.col("__before")
    batch = F.floor((rank - 1) / F.lit(cfg.max_rec))
    return valid.select(*records.columns, batch.cast("int").alias("batch"),
                        (rank - batch * F.lit(cfg.max_rec)).cast("int").alias("position"))


def _draws(sms_records: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Units drawn per quota key by the valid SMS records.

    Group keys count segments; the owner's ``TOTAL`` key counts weighted
    segments.  A partial aggregate keeps the shuffle at key grain.
    """
    v = sms_records.where(F.col("reason").isNull() & F.col("owner").isNotNull())
    total = F.lit(cfg.total_group)
    per_tag = (v.where(F.col("tag").isNotNull() & (F.col("tag") != total))
               .groupBy(F.col("owner").alias("un"), F.col("tag").alias("group_id"))
               .agg(F.sum("n_segments").alias("drawn")))
    per_total = (v.groupBy(F.col("owner").alias("un"))
                 .agg(F.sum(F.col("n_segments") * F.col("weight")).alias("drawn"))
                 .withColumn("group_id", total))
    return per_tag.unionByName(per_total).where(F.col("drawn") > 0)


def closing_balances(snapshot: DataFrame, draws: DataFrame) -> DataFrame:
    """Closing balance of every ok key: positive limits fall by the draws and stop at 0."""
    ok = snapshot.where(F.col("status") == "ok").select("un", "group_id", F.col("quota_limit").alias("opening_limit"))
    j = ok.join(draws, ["un", "group_id"], "left").withColumn("drawn", F.coalesce(F.col("drawn"), F.lit(0)).cast("long"))
    closing = F.when(F.col("opening_limit") <= 0, F.col("opening_limit")).otherwise(
        F.greatest(F.col("opening_limit") - F.col("drawn"), F.lit(0)))
    return j.select("un", "group_id", "opening_limit", "drawn", closing.cast("int").alias("quota_limit"))


def batch_manifest(valid: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG, batch_cols: tuple[str, ...] = ("batch",)) -> DataFrame:
    """Per batch: lowest id, record count, line count and file name."""
    is_sms = F.col("type") == F.lit(cfg.sms_type)
    lines = F.when(is_sms, F.col("n_segments")).otherwise(F.lit(1))
    m = valid.groupBy(*batch_cols).agg(F.min("id").alias("min_id"), F.count(F.lit(1)).alias("n_cdrs"),
                                   F.sum(lines).cast("long").alias("n_lines"))
    name = F.concat(F.lit("cdr_"), F.col("min_id").cast("string"), F.lit("_"), F.col("n_cdrs").cast("string"),
                    F.lit(".txt"))
    return m.select(*batch_cols, "min_id", "n_cdrs", "n_lines", name.alias("file_name"))


# Reference SQL (DuckDB dialect) for the rating queries.  Unlike the Spark
# plan it works at segment grain with plain windows over each owner, so it is
# an independent statement of the same rule.

QUOTA_SNAPSHOT_SQL = """
SELECT un, group_id,
  CASE WHEN count(*) = 1 THEN CAST(any_value(quota_limit) AS INTEGER) END AS quota_limit,
  CASE WHEN count(*) = 1 THEN any_value(on_limit) END AS on_limit,
  CASE WHEN count(*) = 1 THEN any_value(off_limit) END AS off_limit,
  CASE WHEN count(*) > 1 THEN 'duplicate'
       WHEN any_value(quota_limit) IS NULL OR any_value(on_limit) IS NULL OR any_value(off_limit) IS NULL
         THEN 'null_field'
       ELSE 'ok' END AS status
FROM quotes GROUP BY un, group_id
"""


def backlog_sql(max_rec: int = 50000, pool_sql: str = "SELECT * FROM pool") -> str:
    """CTEs shared by the backlog queries: snapshot, rejects, batches, rated segments."""
    return f"""
snap AS ({QUOTA_SNAPSHOT_SQL}),
pend AS (
  SELECT *, CASE WHEN contains(bn, ':::') THEN list_last(string_split(bn, ':')) ELSE un END AS owner
  FROM ({pool_sql}) WHERE exp = 0
),
checked AS (
  SELECT p.*, CASE
    WHEN p.type IS NULL THEN 'null_type'
    WHEN p.bn IS NULL THEN 'null_bn'
    WHEN p.type = 7 AND p.duration IS NULL THEN 'null_segments'
    WHEN p.type = 7 AND (g.status = 'duplicate' OR t.status = 'duplicate') THEN 'ambiguous_quota'
    WHEN p.type = 7 AND (g.status = 'null_field' OR t.status = 'null_field') THEN 'null_quota_field'
  END AS reason
  FROM pend p
  LEFT JOIN snap g ON g.un = p.owner AND g.group_id = p.tag
  LEFT JOIN snap t ON t.un = p.owner AND t.group_id = 'TOTAL'
),
valid AS (
  SELECT *, CAST((rk - 1) // {max_rec} AS INTEGER) AS batch,
         CAST(rk - ((rk - 1) // {max_rec}) * {max_rec} AS INTEGER) AS position
  FROM (SELECT *, row_number() OVER (ORDER BY id) AS rk FROM checked WHERE reason IS NULL)
),
seg0 AS (
  SELECT v.*, CAST(unnest(generate_series(1, v.duration)) AS INTEGER) AS seg
  FROM valid v WHERE v.type = 7 AND v.duration > 0
),
seg1 AS (
  SELECT s.*,
    sum(CASE WHEN s.tag = 'TOTAL' THEN 2 ELSE 1 END)
      OVER (PARTITION BY s.owner ORDER BY s.id, s.seg ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t,
    row_number() OVER (PARTITION BY s.owner, s.tag ORDER BY s.id, s.seg) AS g,
    coalesce(tq.quota_limit, 0) AS tl, tq.on_limit AS t_on, tq.off_limit AS t_off,
    coalesce(gq.quota_limit, 0) AS gl, gq.on_limit AS g_on, gq.off_limit AS g_off
  FROM seg0 s
  LEFT JOIN snap tq ON tq.un = s.owner AND tq.group_id = 'TOTAL' AND tq.status = 'ok'
  LEFT JOIN snap gq ON gq.un = s.owner AND gq.group_id = s.tag AND gq.status = 'ok'
),
rated AS (
  SELECT *,
    CASE WHEN tag = 'TOTAL' THEN (CASE WHEN t <= tl THEN t_on ELSE t_off END)
         WHEN t <= tl OR tag = 'MTS' THEN (CASE WHEN g <= gl THEN g_on ELSE g_off END)
         ELSE t_off END AS code,
    CASE WHEN tag = 'TOTAL' THEN t <= tl
         WHEN t <= tl OR tag = 'MTS' THEN g <= gl
         ELSE false END AS in_quota
  FROM seg1
),
draws AS (
  SELECT owner AS un, tag AS group_id, count(*) AS drawn FROM rated
  WHERE tag IS NOT NULL AND tag <> 'TOTAL' GROUP BY owner, tag
  UNION ALL
  SELECT owner, 'TOTAL', sum(CASE WHEN tag = 'TOTAL' THEN 2 ELSE 1 END) FROM rated GROUP BY owner
),
closing AS (
  SELECT s.un, s.group_id, s.quota_limit AS opening_limit, CAST(coalesce(d.drawn, 0) AS BIGINT) AS drawn,
    CAST(CASE WHEN s.quota_limit <= 0 THEN s.quota_limit
              ELSE greatest(s.quota_limit - coalesce(d.drawn, 0), 0) END AS INTEGER) AS quota_limit
  FROM snap s LEFT JOIN draws d ON d.un = s.un AND d.group_id = s.group_id
  WHERE s.status = 'ok'
)"""


BACKLOG_SQL = backlog_sql()


WHOLE_SPAN_BACKLOG_SQL = backlog_sql(pool_sql=f"SELECT *, 0 AS exp FROM ({ENRICH_CDRS_WHOLE_SPAN_SQL})")

SEGMENTS_BY_TARIFF_REGION_SQL = f"""WITH {WHOLE_SPAN_BACKLOG_SQL}
SELECT region, code, count(*) AS segments FROM rated GROUP BY region, code
"""

REJECT_BAD_RECORDS_SQL = f"WITH {BACKLOG_SQL} SELECT id, reason FROM checked WHERE reason IS NOT NULL"

SMS_QUOTA_OWNER_SQL = """
SELECT id, un, bn, CASE WHEN contains(bn, ':::') THEN list_last(string_split(bn, ':')) ELSE un END AS owner
FROM pool WHERE type = 7
"""

EXPAND_SMS_SEGMENTS_SQL = f"WITH {BACKLOG_SQL} SELECT id, seg, owner, tag FROM seg0"

RATE_SMS_SEGMENTS_SQL = f"WITH {BACKLOG_SQL} SELECT id, seg, owner, tag, code FROM rated"

CLOSING_QUOTA_BALANCES_SQL = f"WITH {BACKLOG_SQL} SELECT * FROM closing"

ASSIGN_EXPORT_BATCHES_SQL = f"WITH {BACKLOG_SQL} SELECT id, batch, position FROM valid"

BATCH_MANIFEST_SQL = f"""WITH {BACKLOG_SQL}
SELECT batch, min(id) AS min_id, count(*) AS n_cdrs,
  CAST(sum(CASE WHEN type = 7 THEN greatest(duration, 0) ELSE 1 END) AS BIGINT) AS n_lines,
  'cdr_' || CAST(min(id) AS VARCHAR) || '_' || CAST(count(*) AS VARCHAR) || '.txt' AS file_name
FROM valid GROUP BY batch
"""

NORMALISE_CALLED_NUMBERS_SQL = f"""WITH {BACKLOG_SQL}
SELECT id, bn,
  CASE WHEN starts_with(bn, '8') AND length(split_part(bn, ':::', 1)) >= 11 THEN substr(bn, 2) ELSE bn END
    AS bn_out
FROM checked WHERE reason IS NULL AND type <> 7
"""


def _line_sql(duration: str, bn: str, tag: str) -> str:
    fields = ["id", "sid", "un", "an", bn, "dir", "type", "strftime(starttime, '%Y%m%d%H%M%S')", duration,
              "ivrdur", "recdur", "subtype", "handlerid", tag, "region", "src_ip", "src_port", "dst_ip",
              "dst_port"]
    return "concat_ws(';', " + ", ".join(f"coalesce(CAST({f} AS VARCHAR), '')" for f in fields) + ")"


_NORMALISED_BN_SQL = ("CASE WHEN starts_with(bn, '8') AND length(split_part(bn, ':::', 1)) >= 11 "
                      "THEN substr(bn, 2) ELSE bn END")

EXPORT_LINES_SQL = f"""WITH {BACKLOG_SQL}
SELECT batch, id, seg, {_line_sql('0', 'bn', 'code')} AS line FROM rated
UNION ALL
SELECT batch, id, 1 AS seg, {_line_sql('duration', _NORMALISED_BN_SQL, 'tag')} AS line
FROM valid WHERE type <> 7
"""
