"""Connected components, survivor remapping and sampling against brute-force versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tableclean.operators.graph import connected_components
from tableclean.plans import reports
from tableclean.plans.audit import removed_rows_audit
from tableclean.plans.cleaning import CleaningStages


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for n, vals in links.items():
        for v in vals:
            if v is not None:
                groups.setdefault(v, []).append(n)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: (min(c), len(c)) for c in comp.values() for n in c}


def test_components_small_chain(spark):
    # A chain linked alternately by email and phone, plus an isolated node.
    rows = [("a", "e1", None), ("b", "e1", "p1"), ("c", None, "p1"), ("d", "e2", "p2"), ("e", "e2", None),
            ("f", None, None), ("g", "e3", "p2")]
    df = spark.createDataFrame(rows, "fellow_id string, email string, phone_std string")
    got = {r.fellow_id: (r.cluster_id, r.cluster_size)
           for r in connected_components(df, "fellow_id", ["email", "phone_std"]).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 3), "e": ("d", 3), "g": ("d", 3),
                   "f": ("f", 1)}


def test_identity_clusters_match_union_find(spark, sf_odd):
    st = CleaningStages.from_dir(spark, sf_odd)
    nodes = st.joined.where(F.col("fellow_id").isNotNull()).select("fellow_id", "email", "phone_std").collect()
    keys = {}
    for r in nodes:
        keys[r.fellow_id] = [("e", r.email) if r.email is not None else None,
                             ("p", r.phone_std) if r.phone_std is not None else None]
    want = _union_find([r.fellow_id for r in nodes], keys)
    got = {r.fellow_id: (r.cluster_id, r.cluster_size) for r in reports.identity_clusters(spark, sf_odd).collect()}
    assert got == want


def test_sample_removed_rows(spark, sf_mid):
    removed = removed_rows_audit(spark, sf_mid)
    sizes = {(r.table_name, r.rule): r["count"] for r in removed.groupBy("table_name", "rule").count().collect()}
    s1 = reports.sample_removed_rows(spark, sf_mid, seed=3)
    s2 = reports.sample_removed_rows(spark, sf_mid, seed=3)
    got = {(r.table_name, r.rule): r["count"] for r in s1.groupBy("table_name", "rule").count().collect()}
    assert got == {k: min(50, v) for k, v in sizes.items()}
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))
    assert s1.join(removed, ["table_name", "rule", "src_row"], "left_anti").count() == 0
    assert s1.select("table_name", "src_row").distinct().count() == s1.count()


def test_long_chain_settles_in_few_rounds(spark):
    # A made-up chain of 40 records, neighbours linked alternately by email and phone.
    rows = []
    for i in range(40):
        email = f"e{i // 2}" if i % 2 == 0 else f"e{(i - 1) // 2}"
        phone = f"p{(i + 1) // 2}" if i % 2 == 0 else f"p{(i + 1) // 2}"
        rows.append((f"n{i:02d}", email, phone))
    df = spark.createDataFrame(rows, "fellow_id string, email string, phone_std string")
    got = connected_components(df, "fellow_id", ["email", "phone_std"]).collect()
    assert {r.cluster_id for r in got} == {"n00"} and {r.cluster_size for r in got} == {40}


def test_profile_of_an_empty_table(spark):
    got = reports.column_profile_df([("t", spark.createDataFrame([], "a long, b string"))]).collect()
    assert {tuple(r) for r in got} == {("t", "a", 0, 0, 0), ("t", "b", 0, 0, 0)}
