"""Jobs against plain pandas/Python brute forces that use Python's own strip and upper."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd

from stockpulse.plans import reports, scoring

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _label(v):
    return "NONE" if v is None else str(v).strip().upper()


def _qty(v):
    if v is None:
        return 0.0
    s = str(v).strip()
    return float(s) if DECIMAL.fullmatch(s) else 0.0


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def test_period_leaderboard_brute_force(spark, data_dir):
    moves = pd.read_parquet(f"{data_dir}/stock_moves.parquet")
    sheets = pd.read_parquet(f"{data_dir}/score_weights.parquet")
    sheets = sheets[sheets.dimension.isin(["branch", "operation", "group"])].copy()
    sheets["k"] = ["NAN" if v is None else str(v).strip().upper() for v in sheets.key]
    sheets = sheets.sort_values("seq", kind="stable").drop_duplicates(["dimension", "k"])
    factor = {(r.dimension, r.k): 1.0 if _missing(r.factor) else r.factor for r in sheets.itertuples()}
    moves = moves[(moves.DtNow >= "2025-01-01") & (moves.DtNow < "2026-01-01")]
    totals: dict[str, list] = {}
    for r in moves.itertuples():
        q = _qty(r.Qtd)
        mult = 1.0 if _missing(r.fator_multiplicador) else r.fator_multiplicador
        raw = (q * mult * factor.get(("branch", _label(r.Empresa)), 1.0)
               * factor.get(("operation", _label(r.operacao)), 1.0) * factor.get(("group", _label(r.Grupo)), 1.0))
        t = totals.setdefault(_label(r.Nome), [0.0, 0, 0.0])
        t[0] += raw
        t[1] += 1
        t[2] += q
    order = sorted(totals, key=lambda w: (-totals[w][0] / 10, w))
    expected = {w: (i + 1, int(np.rint(totals[w][0] / 10)), totals[w][1]) for i, w in enumerate(order)}
    got = {r.worker: (r.position, r.points, r.movement_rows, r.qty) for r in scoring.period_leaderboard(spark, data_dir).collect()}
    assert {w: g[:3] for w, g in got.items()} == expected
    assert all(abs(got[w][3] - totals[w][2]) <= 1e-6 * max(1.0, abs(totals[w][2])) for w in totals)


def test_pick_worker_ranking_brute_force(spark, data_dir):
    picks = pd.read_parquet(f"{data_dir}/pick_tasks.parquet")
    groups: dict[str, list] = {}
    for r in picks.itertuples():
        if pd.isna(r.DtInicioColetor) or not ("2025-01-01" <= str(r.DtInicioColetor.date()) <= "2025-12-31"):
            continue
        worker = "None" if r.Nome is None else r.Nome.strip()
        product = "None" if r.Produto is None else r.Produto.strip()
        g = groups.setdefault(worker, [0, 0, set()])
        g[2].add(product)
        if not pd.isna(r.DtFimColetor) and not pd.isna(r.DtInicioSeparacao):
            g[0] += 1
            g[1] += (r.DtFimColetor - r.DtInicioSeparacao) // pd.Timedelta(microseconds=1)
    done = {w: g for w, g in groups.items() if g[0] > 0}
    order = sorted(done, key=lambda w: (-done[w][0], w))
    expected = {
        w: (i + 1, done[w][0], float(np.round(done[w][1] / done[w][0] / 6e7, 4)),
            float(np.round(done[w][1] / 6e7, 4)), len(done[w][2]))
        for i, w in enumerate(order)
    }
    got = {r.worker: (r.position, r.processes, r.mean_minutes, r.total_minutes, r.distinct_items)
           for r in reports.pick_worker_ranking(spark, data_dir).collect()}
    assert got == expected
