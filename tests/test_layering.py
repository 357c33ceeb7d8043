"""Money traced through accounts, against plain searches and a direct solution."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from ledgerlens import jobs
from ledgerlens.sources.tables import read_ledger

DAY = dt.timedelta(hours=24)


def usable(rows, flagged_only):
    ends = ("from_account", "from_bank", "to_account", "to_bank")
    kept = [r for r in rows if all(r[c] is not None for c in ends) and (r.is_laundering or not flagged_only)]
    return [(r, (r.from_account, r.from_bank), (r.to_account, r.to_bank)) for r in kept if (r.from_account, r.from_bank) != (r.to_account, r.to_bank)]


def plain_chains(rows):
    moves = [(r.transaction_id, a, b, r.transaction_ts) for r, a, b in usable(rows, True) if r.transaction_ts]
    sent = defaultdict(list)
    for move in moves:
        sent[move[1]].append(move)
    after = {m[0]: [n for n in sent[m[2]] if m[3] < n[3] <= m[3] + DAY] for m in moves}
    followed = {n[0] for later in after.values() for n in later}
    found, waiting = set(), [[m] for m in moves if m[0] not in followed and after[m[0]]]
    while waiting:
        chain = waiting.pop()
        later = after[chain[-1][0]]
        waiting += [[*chain, n] for n in later]
        if not later:
            accounts = [chain[0][1], *(m[2] for m in chain)]
            found.add((" > ".join(str(m[0]) for m in chain), " > ".join("@".join(a) for a in accounts), len(chain), chain[0][3], chain[-1][3], (chain[-1][3] - chain[0][3]).total_seconds() // 60))
    return found


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_chains_equal_a_plain_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = [tuple(r) for r in jobs.layering_chains(spark, data_dir).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_chains(read_ledger(spark, data_dir).collect())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_exposure_equals_a_direct_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    moves = usable(read_ledger(spark, data_dir).collect(), False)
    index = {a: i for i, a in enumerate(sorted({a for _, *ends in moves for a in ends}))}
    received = np.zeros(len(index))
    for _, _, b in moves:
        received[index[b]] += 1
    matrix, direct = np.eye(len(index)), np.zeros(len(index))
    for r, a, b in moves:
        if r.is_laundering:
            direct[index[b]] += 1 / received[index[b]]
        else:
            matrix[index[b], index[a]] -= 0.85 / received[index[b]]
    exact = np.linalg.solve(matrix, direct)
    found = {(r.account_id, r.bank): r.exposure for r in jobs.flagged_exposure(spark, data_dir).collect()}
    assert found.keys() == index.keys()
    for account, i in index.items():
        assert abs(found[account] - exact[i]) <= 0.001 * exact[i] + 1e-15


def plain_hopping(rows, window, least):
    ends = ("from_account", "from_bank", "to_account", "to_bank", "transaction_ts")
    moves = sorted((r for r in rows if all(r[c] is not None for c in ends)), key=lambda r: r.transaction_ts, reverse=True)
    sent, found = defaultdict(list), {}
    for r in moves:
        # Earliest end of a route from here for each number of changes.
        own = int(None not in (r.payment_currency, r.receiving_currency) and r.payment_currency != r.receiving_currency)
        best = {own: r.transaction_ts}
        for other, onward in sent[r.to_account, r.to_bank]:
            if other > r.transaction_ts:
                for k, end in onward.items():
                    if end <= r.transaction_ts + window:
                        best[k + own] = min(end, best.get(k + own, end))
        sent[r.from_account, r.from_bank].append((r.transaction_ts, best))
        if max(best) >= least:
            most, n, _ = found.get((r.from_account, r.from_bank), (0, 0, None))
            found[r.from_account, r.from_bank] = (max(most, *best), n + 1, r.transaction_ts)
    return {(*account, *values) for account, values in found.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_hopping_equals_a_plain_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = plain_hopping(read_ledger(spark, data_dir).collect(), 3 * DAY, 2)
    assert {tuple(r) for r in jobs.currency_hopping(spark, data_dir).collect()} == want
