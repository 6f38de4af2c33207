"""Feed audits on small hand-made tables."""

import datetime as dt

from helpers import T0, cdr_row, frames

from billprep.operators.audits import handler_latency_profile


def test_handler_latency_counts_first_arrivals(spark):
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    rows = [cdr_row(i, loaded_at=at(i * 10)) for i in range(1, 11)]
    rows += [cdr_row(1, loaded_at=at(10)), cdr_row(1, loaded_at=at(9000))]  # a repeat and a later version
    rows += [cdr_row(20, handlerid=None, loaded_at=at(-5)), cdr_row(20, handlerid=4, loaded_at=at(-5))]
    found = {r[0]: tuple(r[1:]) for r in handler_latency_profile(frames(spark, cdr=rows).cdr).collect()}
    assert found == {3: (10, 50, 90, 100, 100), None: (1, -5, -5, -5, -5), 4: (1, -5, -5, -5, -5)}
