import csv
import io
import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from crmscope.plans import exports as ex
from crmscope.sources import export_lines as xl

NULLS = {"", "na", "n/a", "null", "none", "nan", "-"}
DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")


def fields(line):
    return next(csv.reader(io.StringIO(line))) if line != "" else [""]


def norm(raw):
    t = raw.strip(" ").lower()
    return "customer_id" if t in ("customer id", "customer_id", "customerid") else t.replace(" ", "_")


def plain_python_results(lines: pd.DataFrame):
    files = defaultdict(dict)
    for r in lines.itertuples():
        files[r.source_file][r.line_number] = r.line
    heads, bad, rows = [], [], []
    for f, ls in files.items():
        h = fields(ls[1].lstrip("\ufeff")) if 1 in ls else None
        names = [norm(x) for x in h]
        for i, (raw, n) in enumerate(zip(h, names)):
            heads.append((f, i + 1, raw, n, names.count(n) > 1))
        pos = {}
        for i, n in enumerate(names):
            pos.setdefault(n, i)
        for ln, line in ls.items():
            if ln == 1:
                continue
            fl = fields(line)
            if line.strip(" ") == "" or len(fl) != len(h):
                bad.append((f, ln, line))
            if line.strip(" ") == "" or len(fl) > len(h) or not any(c in pos for c, _ in ex.CHURN_EXTRACT_COLUMNS):
                continue
            out = [f, ln]
            for c, kind in ex.CHURN_EXTRACT_COLUMNS:
                v = fl[pos[c]] if c in pos and pos[c] < len(fl) else None
                t = None if v is None or v.strip(" ").lower() in NULLS else v.strip(" ")
                if kind == "text":
                    out.append(t)
                elif kind == "flag":
                    out.append({"1": 1, "yes": 1, "0": 0, "no": 0}.get((t or "").lower()))
                elif t is None or not DEC.match(t):
                    out.append(None)
                elif kind == "number":
                    out.append(float(t))
                else:
                    from decimal import Decimal
                    d = Decimal(t)
                    out.append(int(d) if d == d.to_integral_value() else None)
            rows.append(tuple(out))
    return heads, bad, rows


def _same(a, b):
    return (a is None and b is None) or (a is not None and b is not None and
                                         (abs(a - b) < 1e-9 if isinstance(a, float) else a == b))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_plain_python(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    lines = pd.read_parquet(os.path.join(d, "crm_export_lines.parquet"))
    heads, bad, rows = plain_python_results(lines)
    got_h = sorted(tuple(r) for r in ex.export_header_normalization(spark, d).collect())
    assert got_h == sorted(heads)
    got_b = sorted(tuple(r) for r in ex.export_bad_line_quarantine(spark, d, out_dir=str(tmp_path)).collect())
    assert got_b == sorted(bad)
    got_r = sorted((tuple(r) for r in ex.churn_extract_assembly(spark, d, out_dir=str(tmp_path)).collect()),
                   key=lambda t: (t[0], t[1]))
    want = sorted(rows, key=lambda t: (t[0], t[1]))
    assert len(got_r) == len(want)
    for g, w in zip(got_r, want):
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)


def test_read_extract_folder_round_trip(spark, tmp_path):
    # made-up extract files for the test, one with a byte-order mark and a quoted comma
    root = tmp_path / "exports"
    (root / "a").mkdir(parents=True)
    (root / "a" / "x.csv").write_text('\ufeffCustomer ID,Churn\n1,"Yes, really"\n2,No\n', encoding="utf-8")
    (root / "b.csv").write_text("customer_id,tenure_months\n3,4\n\n5,6,7\n", encoding="utf-8")
    (root / "skip.txt").write_text("not,an,extract\n", encoding="utf-8")
    got = sorted((os.path.basename(r.source_file), r.line_number, r.line)
                 for r in xl.read_extract_lines(spark, str(root)).collect())
    assert got == [("b.csv", 1, "customer_id,tenure_months"), ("b.csv", 2, "3,4"), ("b.csv", 3, ""),
                   ("b.csv", 4, "5,6,7"), ("x.csv", 1, "Customer ID,Churn"), ("x.csv", 2, '1,"Yes, really"'),
                   ("x.csv", 3, "2,No")]


def test_renewal_calendar(spark, tmp_path):
    # made-up extracts and customer records
    from datetime import date
    from crmscope.plans.renewals import renewal_calendar
    (tmp_path / "a.csv").write_text("Customer ID,Renewal Date\n1,2024-02-29\n1,15/03/2024\n2,2023-02-29\n2,1/3/2024\n3,31/03/2024\n,2024-03-01\n"
                                    "4,2024-05-01,x\n5,n/a\n6,2024-3-01\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("customer_id,renewal_date\n3.0,01/03/2024\n9,2024-01-31\n", encoding="utf-8")
    (tmp_path / "c.csv").write_text("customer_id,churn\n7,1\n", encoding="utf-8")
    spark.createDataFrame([(1, 100.0, 0.75, 1), (3, 50.0, None, 1), (3, 7.0, 0.5, 0)], "customer_id long, acv_usd double, renewal_probability double, t int") \
        .selectExpr("customer_id", "acv_usd", "renewal_probability", "timestamp_seconds(t) AS updated_at").write.parquet(str(tmp_path / "fact_customers.parquet"))
    found = [tuple(r) for r in renewal_calendar(spark, str(tmp_path / "*.csv"), str(tmp_path)).collect()]
    assert found == [(date(2024, 1, 1), 1, 0.0, 0.0), (date(2024, 3, 1), 2, 150.0, 25.0)]
