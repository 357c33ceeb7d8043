"""Network analyses against plain graph searches, on built ledgers and the small tables.

Account ids and banks in the built ledger are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict, deque
from decimal import Decimal
from itertools import permutations

import pytest

from ledgerlens.operators import networks
from ledgerlens.sources.tables import LEDGER_SCHEMA, read_ledger

TS = dt.datetime(2022, 9, 1, 12, 0)


def _row(i, src, dst, flagged=True):
    sa, sb = src if src else (None, None)
    da, db = dst if dst else (None, None)
    return (i, TS, sb, sa, db, da, Decimal("10.00"), "Euro", Decimal("10.00"), "Euro", "ACH", flagged)


def built_ledger():
    a, b, c, d, e = [(f"X{n}", "001") for n in "ABCDE"]
    hub = ("H0", "002")
    same_id_other_bank = ("XA", "003")
    spokes = [(f"S{n}", "002") for n in range(6)]
    links = [
        (a, b), (b, a),  # a pair paying each other
        (a, b),  # the same link again
        (b, c), (c, d), (d, b),  # a loop of three
        (a, c), (c, e), (e, d), (d, a),  # a loop of four
        (e, e),  # a self-transfer
        (same_id_other_bank, a),
    ]
    rows = [_row(i, s, t) for i, (s, t) in enumerate(links, start=1)]
    n = len(rows)
    for k, s in enumerate(spokes):
        rows.append(_row(n + 2 * k + 1, hub, s))
        rows.append(_row(n + 2 * k + 2, s, hub, flagged=False))
    rows += [
        _row(100, (None, "001"), b),  # sender id missing
        _row(101, ("Q1", "004"), ("Q2", "004"), flagged=False),
        _row(102, ("Q2", "004"), ("Q3", "004"), flagged=False),
        _row(103, ("Q3", "004"), ("Q4", "004"), flagged=None),
        _row(104, ("Q4", "004"), spokes[0], flagged=False),
        _row(105, ("Z1", "005"), ("Z2", "005"), flagged=False),
    ]
    return rows


def _usable(rows, flagged_only):
    for r in rows:
        src, dst = (r[3], r[2]), (r[5], r[4])
        if None in src or None in dst:
            continue
        if flagged_only and r[11] is not True:
            continue
        yield src, dst


def brute_components(rows):
    adj = defaultdict(set)
    for s, t in _usable(rows, True):
        adj[s].add(t)
        adj[t].add(s)
    out, done = {}, set()
    for start in adj:
        if start in done:
            continue
        group, todo = {start}, [start]
        while todo:
            for nxt in adj[todo.pop()]:
                if nxt not in group:
                    group.add(nxt)
                    todo.append(nxt)
        done |= group
        least = min(group)
        for acct in group:
            out[acct] = (least, len(group))
    return {(a[0], a[1], least[0], least[1], size) for a, (least, size) in out.items()}


def brute_cycles(rows):
    links = {(s, t) for s, t in _usable(rows, True) if s != t}
    nodes = sorted({x for link in links for x in link})
    text = {n: f"{n[0]}@{n[1]}" for n in nodes}
    found = set()
    for k in (2, 3, 4):
        for combo in permutations(nodes, k):
            if all((combo[i], combo[(i + 1) % k]) in links for i in range(k)):
                p = min(range(k), key=lambda i: text[combo[i]])
                found.add((" > ".join(text[combo[(p + i) % k]] for i in range(k)), k))
    return found


def brute_distance(rows, max_hops):
    adj = defaultdict(set)
    for s, t in _usable(rows, False):
        adj[s].add(t)
        adj[t].add(s)
    seeds = {x for link in _usable(rows, True) for x in link}
    dist = {s: 0 for s in seeds}
    queue = deque(seeds)
    while queue:
        cur = queue.popleft()
        if dist[cur] == max_hops:
            continue
        for nxt in adj[cur]:
            if nxt not in dist:
                dist[nxt] = dist[cur] + 1
                queue.append(nxt)
    return {(a[0], a[1], dist.get(a)) for a in adj}


def _ledger_rows(spark, data_dir):
    return [tuple(r) for r in read_ledger(spark, data_dir).collect()]


@pytest.fixture(scope="module")
def built(spark):
    rows = built_ledger()
    return rows, spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_components_built(built):
    rows, tx = built
    assert {tuple(r) for r in networks.laundering_components(tx).collect()} == brute_components(rows)


def test_cycles_built(built):
    rows, tx = built
    got = [tuple(r) for r in networks.flagged_cycles(tx).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_cycles(rows)
    assert {length for _, length in got} == {2, 3, 4}


def test_distance_built(built):
    rows, tx = built
    got = {tuple(r) for r in networks.distance_to_flagged(tx, 4).collect()}
    assert got == brute_distance(rows, 4)
    assert ("Z1", "005", None) in got


def test_components_small_tables(spark, small_dir):
    tx = read_ledger(spark, small_dir)
    got = {tuple(r) for r in networks.laundering_components(tx).collect()}
    assert got == brute_components(_ledger_rows(spark, small_dir))


def test_distance_small_tables(spark, small_dir):
    tx = read_ledger(spark, small_dir)
    got = {tuple(r) for r in networks.distance_to_flagged(tx, 4).collect()}
    assert got == brute_distance(_ledger_rows(spark, small_dir), 4)


def test_cycles_odd_tables(spark, odd_dir):
    tx = read_ledger(spark, odd_dir)
    rows = _ledger_rows(spark, odd_dir)
    links = {(s, t) for s, t in _usable(rows, True) if s != t}
    # Depth-first walks of up to four accounts from every sender.
    assert {tuple(r) for r in networks.flagged_cycles(tx).collect()} == brute_cycles_sparse(links)


def brute_cycles_sparse(links):
    out_of = defaultdict(set)
    for s, t in links:
        out_of[s].add(t)
    def text(n):
        return f"{n[0]}@{n[1]}"

    found = set()

    def walk(path):
        last = path[-1]
        for nxt in out_of[last]:
            if nxt == path[0] and len(path) >= 2:
                k = len(path)
                p = min(range(k), key=lambda i: text(path[i]))
                found.add((" > ".join(text(path[(p + i) % k]) for i in range(k)), k))
            elif nxt not in path and len(path) < 4:
                walk(path + [nxt])

    for start in list(out_of):
        walk([start])
    return found


def brute_case_report(rows, cases):
    comps = {(a, b): ((ca, cb), size) for a, b, ca, cb, size in brute_components(rows)}
    out = set()
    for case_id, account, bank, start, end in cases:
        key = (account.strip(), bank.strip())
        root, size = comps.get(key, (None, 0))
        count, volume = 0, Decimal("0.00")
        if root is not None:
            for r in rows:
                src, dst = (r[3], r[2]), (r[5], r[4])
                if None in src or None in dst or r[11] is not True:
                    continue
                if comps.get(src, (None,))[0] != root:
                    continue
                day = None if r[1] is None else r[1].date()
                inside = (start is None and end is None) or (
                    day is not None and start is not None and end is not None and start <= day <= end
                )
                if inside:
                    count += 1
                    volume += r[8]
        out.add((case_id, key[0], key[1], root[0] if root else None, root[1] if root else None, size, count, volume))
    return out


def test_case_network_report_built(spark, built):
    rows, tx = built
    day = TS.date()
    # Made-up investigation requests: padded ids, an open window, a window missing
    # the transfers, and an account in no flagged network.
    cases = [
        (1, " XA ", "001 ", None, None),
        (2, "XB", "001", day, day),
        (3, "XC", "001", day + dt.timedelta(days=1), day + dt.timedelta(days=3)),
        (4, "Q1", "004", None, None),
        (5, "H0", "002", day - dt.timedelta(days=1), day),
    ]
    frame = spark.createDataFrame(
        [(c[0], c[1], c[2], c[3], c[4], TS, "aml") for c in cases],
        "case_id bigint, account_id string, bank string, window_start date, window_end date, opened_at timestamp_ntz, team string",
    )
    got = {tuple(r) for r in networks.case_network_report(tx, frame).collect()}
    assert got == brute_case_report(rows, cases)
