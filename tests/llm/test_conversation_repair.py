"""Repairs against a search over all edits of short conversations, made up for the tests."""

import heapq
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billprep.llm import conversation_repair as R

BLANK = " \t\n\v\f\r"


def _faults(rows):
    """The first fault of every row, given as (role, text) in order."""
    seen, out = set(), []
    for role, text in rows:
        said = (text or "").strip(BLANK)
        out.append("b" if not said else "d" if (role, text) in seen else "t" if said[-1] not in ".!?" else "-")
        seen.add((role, text))
    return out


def _cheapest(initials, faults):
    """Uniform-cost search that takes paths by cost and then in ASCII order, checking the roles by the pattern itself."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, roles = heapq.heappop(queue)
        if i == len(initials) and re.fullmatch(r"(s?(ua)+)?", roles):
            return cost, audit, roles
        if (i, roles) in done or not re.fullmatch(r"(s?(ua)*u?)?", roles):
            continue
        done.add((i, roles))
        for role in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", i, roles + role))
        if i < len(initials):
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, roles))
            if faults[i] in "-t":
                more = 3 * (faults[i] == "t")
                heapq.heappush(queue, (cost + more, audit + "K", i + 1, roles + initials[i]))
                for role in "ua":
                    heapq.heappush(queue, (cost + more + 3, audit + "R", i + 1, roles + role))


def _repair(codes, block):
    conversation = R._Conversation()
    for i in range(0, len(codes), 2 * block):
        part = codes[i:i + 2 * block]
        conversation.add(i, part, ";".join(",".join(map(str, w)) for w in R.ways(part)))
    rows = conversation.rows()
    return rows[0][2], "".join(r[3] for r in rows), "".join(r[4] for r in rows).replace("-", "")


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([i + f for i in "uuuaaas?" for f in "---btd"]), min_size=1, max_size=7), st.integers(1, 8))
def test_search_finds_the_first_of_the_cheapest(codes, block):
    assert _repair("".join(codes), block) == _cheapest([c[0] for c in codes], [c[1] for c in codes])


ROWS = [  # conversation, turn, role, text
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
    (2, 0, "system", "Be kind."), (2, 3, "user", "So"), (2, 4, "user", "So"), (2, None, None, "Well."), (2, 5, "assistant", " \n"),
    (3, 0, "user", None), (3, 0, "user", ""),
    (4, 7, "assistant", "A.\t"), (4, 7, "assistant", "A.\t"), (4, 9, "tool", "x?"),
    (None, 0, "user", "No id."),
]


def _expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "",
                                       r[3] is not None, sha256((r[3] or "").encode()).hexdigest()))
    out = {}
    for conv in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == conv]
        initials = [r[2][0] if r[2] and r[2][0] in "sua" else "?" for r in own]
        faults = _faults([r[2:] for r in own])
        cost, audit, roles = _cheapest(initials, faults)
        turns = [r[1] for r in own if r[1] is not None]
        lines, i, k = [], 0, 0
        for edit in audit:
            if edit != "D":
                role = {"u": "user", "a": "assistant", "s": "system"}[roles[k]]
                lines.append(f"{own[i][2] if edit == 'K' else role}:{'' if edit == 'I' else own[i][3]}")
                k += 1
            i += edit != "I"
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        out[conv] = (gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, "\n".join(lines))
    return out


def _found(df):
    result = R.repair_conversations(df)
    digests = {r.conv_id: r.sha256 for r in R.conversation_digests(result.lines).collect()}
    return {r.conv_id: (*r[1:], digests.get(r.conv_id, sha256(b"").hexdigest())) for r in result.conversations.collect()}


def test_rows_with_every_fault(spark):
    df = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, place string")
    expected = {k: (*v[:-1], sha256(v[-1].encode()).hexdigest()) for k, v in _expected(ROWS).items()}
    assert _found(df.repartition(3)) == expected


def test_long_conversation_spreads_and_chains(spark):
    # One conversation much longer than a block and one short one.
    rows = [(1, i, "user" if i % 7 == 3 else ("user", "assistant")[i % 2], f"Line {i}" + "." * (i % 11 > 0)) for i in range(300)]
    rows += [(2, 0, "user", "Hi."), (2, 1, "assistant", "Yes.")]
    found = _found(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert found[2][-2] == "KK" and len(found[1][-2].replace("I", "")) == 300
    codes = "".join(r[2][0] + ("-" if r[3].endswith(".") else "t") for r in rows[:300])
    assert (found[1][5], found[1][6]) == _repair(codes, 5)[:2]


@pytest.mark.parametrize("schema", ["conv_id long, turn long, role string, text string"])
def test_no_rows(spark, schema):
    assert _found(spark.createDataFrame([], schema)) == {}
