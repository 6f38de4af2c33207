"""Builders of small test tables with the declared schemas."""

import datetime as dt
import os

from billprep.schemas import CDR_SCHEMA, POOL_SCHEMA, QUOTES_SCHEMA, RESOURCEHANDLERS_SCHEMA, UN_DATA_SCHEMA

T0 = dt.datetime(2026, 3, 31, 12, 0, 0)
AS_OF = dt.datetime(2026, 4, 1, 0, 0, 0)


def cdr_row(id, un="100", bn="555", type=1, dir=1, starttime=T0, duration=10, waitdur=0, handlerid=3,
            result=1280, tag2=None, log=None, loaded_at=None, an="9160000000", sid=None):
    return (id, sid or f"S{id}", un, an, bn, dir, type, starttime, duration, waitdur, 0, 0, 0, handlerid, tag2,
            result, log, loaded_at or starttime + dt.timedelta(minutes=5))


def pool_row(id, un="100", bn="555", type=7, duration=1, tag="LOCAL", exp=0, starttime=T0, region="77",
             dir=1):
    return (id, f"S{id}", un, "916", bn, dir, type, starttime, duration, 0, 0, 3, 3, tag, region, None, None,
            None, None, exp)


def frames(spark, cdr=(), handlers=((3, 1), (8, 1)), directory=(), quotes=(), pool=()):
    from billprep.sources.tables import BillingTables

    return BillingTables(
        cdr=spark.createDataFrame(list(cdr), CDR_SCHEMA),
        resourcehandlers=spark.createDataFrame(list(handlers), RESOURCEHANDLERS_SCHEMA),
        un_data=spark.createDataFrame(list(directory), UN_DATA_SCHEMA),
        quotes=spark.createDataFrame(list(quotes), QUOTES_SCHEMA),
        pool=spark.createDataFrame(list(pool), POOL_SCHEMA),
    )


def quota(un, group, limit, on=None, off=None):
    return (un, group, limit, on if on is not None else f"{group}_IN", off if off is not None else f"{group}_OVER")


def list_published(state):
    """The published files of a state on the local disk: name, folder and bytes."""
    found = []
    for folder, path in (("out", state.out_dir), ("copy", f"{state.out_dir}/copy")):
        for name in sorted(os.listdir(path)) if os.path.isdir(path) else []:
            if name.endswith(".txt"):
                with open(f"{path}/{name}", "rb") as f:
                    found.append({"file_name": name, "folder": folder, "bytes": f.read()})
    return found
