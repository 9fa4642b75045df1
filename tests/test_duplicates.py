import itertools

from crmscope.operators.components import connected_components
from crmscope.plans.duplicates import duplicate_accounts, name_key, one_edit_links
from tests.oracle import run_sql

CURRENT_NAMES_SQL = """
SELECT customer_id, max(account_name) AS account_name FROM (
  SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS r FROM fact_customers WHERE customer_id IS NOT NULL)
WHERE r = 1 GROUP BY customer_id"""


def near(a, b):
    """Whether one insertion, deletion or replacement at most turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or (len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:])


def expected_groups(names):
    """Groups by comparing every pair: {customer: (smallest customer of its group, size)}."""
    group = {c: c for c in names}
    for a, b in itertools.combinations(sorted(c for c, n in names.items() if n), 2):
        if group[a] != group[b] and near(names[a], names[b]):
            low, high = sorted((group[a], group[b]))
            group = {c: low if g == high else g for c, g in group.items()}
    sizes = {g: list(group.values()).count(g) for g in set(group.values())}
    return {c: (g, sizes[g]) for c, g in group.items() if sizes[g] > 1}


def test_links_of_made_up_names(spark):
    names = ["abc", "abd", "ab", "abcd", "acb", "a", "b", "", "xyz", "éa", "ea", "aab", "aaab", "ba"]
    table = spark.createDataFrame(list(enumerate(names)), "id bigint, name string")
    found = sorted(tuple(r) for r in one_edit_links(table, "id", "name").collect())
    assert found == [(i, j) for i, j in itertools.combinations(range(len(names)), 2) if names[i] and names[j] and near(names[i], names[j])]


def test_names_count_by_letters_and_digits(spark):
    # made-up names
    table = spark.createDataFrame([("  ACME-Corp. 12 ",), ("Žluťoučký & Co",), ("--- !",), (None,)], "name string")
    assert [r[0] for r in table.select(name_key("name")).collect()] == ["acmecorp12", "žluťoučkýco", "", None]


def test_groups_match_comparing_all_pairs(spark, sf01, odd, tmp_path):
    for place, folder in enumerate((sf01, odd)):
        names = {int(c): "".join(x for x in n.lower() if x.isalpha() or x.isdecimal())
                 for c, n in run_sql(folder, CURRENT_NAMES_SQL).itertuples(index=False)}
        out = str(tmp_path / str(place))
        got = {r.customer_id: (r.group_id, r.group_size) for r in duplicate_accounts(spark, folder, out_dir=out).collect()}
        assert got == expected_groups(names)
        pairs = spark.read.parquet(f"{out}/duplicate_accounts/linked_pairs").collect()
        assert {c for p in pairs for c in (p.customer_id, p.other_customer_id)} == set(got)


def test_no_name_table_is_broadcast(spark):
    table = spark.createDataFrame([(1, "abc"), (2, "abd"), (3, "xyz")], "id bigint, name string")
    links = one_edit_links(table, "id", "name")
    assert [tuple(r) for r in links.collect()] == [(1, 2)]
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_estimated_size_does_not_grow_with_the_passes(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(100)], "a bigint, b bigint")
    labels = connected_components(chain)
    assert {tuple(r) for r in labels.collect()} == {(i, 0) for i in range(101)}
    assert int(labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) < 1_000_000
