"""Outside quota top-ups: which balances they raise and which codes they change."""

import datetime as dt

from billprep.plans.topup_effect import topup_effect
from helpers import AS_OF, cdr_row, frames, quota


def test_effect_of_topups_between_two_cycles(spark):
    second, hour = AS_OF + dt.timedelta(days=1), dt.timedelta(hours=1)
    cdr = [cdr_row(i, type=7, duration=1, tag2="LOCAL", starttime=at)
           for i, at in ((1, AS_OF - hour), (2, second - hour), (3, second - hour))]
    quotes = [quota("100", "TOTAL", 9), quota("100", "LOCAL", 1), quota("300", "TOTAL", -1)]
    topups = [(1, "100", "LOCAL", 1, AS_OF + hour), (2, "300", "TOTAL", 60, AS_OF + hour),
              (3, "300", "TOTAL", 40, second), (4, "999", "LOCAL", 5, AS_OF + hour), (5, "100", "TOTAL", None, second),
              (6, "100", "LOCAL", 5, second + hour)]
    added = spark.createDataFrame(topups, "topup_id long, un string, group_id string, units int, topped_up_at timestamp_ntz")
    rows = topup_effect(frames(spark, cdr=cdr, quotes=quotes).with_(quota_topups=added), AS_OF, second, 24).collect()
    assert sorted(map(tuple, rows)) == [("100", "LOCAL", 0, 1, 1, 2, 1, "LOCAL_OVER", "LOCAL_IN"),
                                        ("300", "TOTAL", -1, 100, 99, None, None, None, None)]
