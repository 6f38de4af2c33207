"""A row-at-a-time model of quota rating, used as a test oracle.

It walks the records in id order and draws from mutable counters exactly as
the billing rules describe: per segment, the overall counter is drawn
first; the group counter is always drawn; the group's code is used while
the overall quota lasts (and always for the exempt group), otherwise the
overall off-limit code.  A record tagged with the overall group draws twice
from the same counter.
"""


class Counter:
    def __init__(self, limit, on, off):
        self.limit, self.on, self.off = limit, on, off

    def draw(self):
        if self.limit > 0:
            self.limit -= 1
            return True, self.on
        return False, self.off


def rate(records, quotes, total="TOTAL", exempt="MTS"):
    """records: (id, owner, tag, n) in any order; quotes: {(un, group): (limit, on, off)}.

    Returns ({(id, seg): code}, {(un, group): closing limit}).
    """
    counters = {}

    def get(owner, group):
        key = (owner, group)
        if key not in counters:
            if group is not None and key in quotes:
                counters[key] = Counter(*quotes[key])
            else:
                counters[key] = Counter(0, None, None)
        return counters[key]

    codes = {}
    for rid, owner, tag, n in sorted(records):
        group = get(owner, tag)
        tot = get(owner, total)
        for seg in range(1, max(n, 0) + 1):
            ok, code = tot.draw()
            if ok:
                _, code = group.draw()
            else:
                _, code_g = group.draw()
                if tag == exempt:
                    code = code_g
            codes[(rid, seg)] = code
    closing = {k: c.limit for k, c in counters.items() if k in quotes}
    return codes, closing
