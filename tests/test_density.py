import numpy as np
import pandas as pd
import pytest

from crmscope.operators import density
from crmscope.operators.density import dbscan
from crmscope.plans import segmentation as sg


def brute_dbscan(ids, x, eps, min_points):
    n = len(ids)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    nb = d <= eps
    core = nb.sum(axis=1) >= min_points
    label = {}
    order = np.argsort(ids)
    comp = -np.ones(n, dtype=np.int64)
    for i in order:
        if not core[i] or comp[i] >= 0:
            continue
        stack, members = [i], []
        comp[i] = i
        while stack:
            a = stack.pop()
            members.append(a)
            for b in np.where(nb[a] & core)[0]:
                if comp[b] < 0:
                    comp[b] = i
                    stack.append(b)
        cid = min(ids[m] for m in members)
        for m in members:
            label[m] = cid
    out = []
    for i in range(n):
        if core[i]:
            out.append((ids[i], True, label[i]))
        else:
            cands = [label[j] for j in np.where(nb[i] & core)[0]]
            out.append((ids[i], False, min(cands) if cands else -1))
    return sorted(out)


def test_planted_blobs_and_noise(spark):
    rng = np.random.default_rng(3)
    blobs = [rng.normal(c, 0.15, (60, 3)) for c in ([0, 0, 0], [3, 3, 3], [-3, 2, 0])]
    far = np.array([[10, 10, 10], [-10, 8, 3], [7, -9, 1]], dtype=float)
    x = np.vstack(blobs + [far])
    ids = np.arange(100, 100 + len(x))
    # made-up customer points for the test
    df = spark.createDataFrame(pd.DataFrame({"id": ids, "a": x[:, 0], "b": x[:, 1], "c": x[:, 2]}))
    got = sorted(tuple(r) for r in dbscan(df, "id", ["a", "b", "c"], 0.5, 10).collect())
    assert got == brute_dbscan(ids, x, 0.5, 10)
    assert {r[2] for r in got if r[0] >= 280} == {-1}


def test_matches_brute_force_on_customers(spark, sf01, tmp_path):
    pts = sg.stand_in_points(spark, sf01).select("customer_id", *sg.POINT_COORDS).toPandas()
    want = brute_dbscan(pts.customer_id.to_numpy(), pts[sg.POINT_COORDS].to_numpy(), 0.5, 10)
    got = sorted(tuple(r) for r in sg.dbscan_segments(spark, sf01, out_dir=str(tmp_path)).collect())
    assert got == want


def test_dense_cells_just_within_and_just_out_of_reach(spark, monkeypatch):
    monkeypatch.setattr(density, "FEW_PAIRS", 16)
    rng = np.random.default_rng(5)
    # made-up slabs of points for the test: the second is 0.4999 from the first, the third 0.5001 from the second
    slabs = [np.column_stack([x + side * rng.random(300) * 0.1, rng.random((300, 2)) * 0.2])
             for x, side in ((0.0, -1), (0.4999, 1), (1.1, 1))]
    for slab, x in zip(slabs, (0.0, 0.4999, 1.1)):
        slab[:40] = (x, 0.1, 0.1)  # copies
    slabs[1][40:] = slabs[1][:1] + np.abs(rng.normal(0, 0.03, (260, 3))) * (1, 0, 0)
    slabs[2][:, 0] += slabs[1][:, 0].max() + 0.5001 - 1.1
    x = np.vstack(slabs)
    df = spark.createDataFrame(pd.DataFrame({"id": np.arange(len(x)), "a": x[:, 0], "b": x[:, 1], "c": x[:, 2]}))
    got = sorted(tuple(r) for r in dbscan(df, "id", ["a", "b", "c"], 0.5, 10).collect())
    assert got == brute_dbscan(np.arange(len(x)), x, 0.5, 10)
    assert {r[2] for r in got} == {0, 600}
