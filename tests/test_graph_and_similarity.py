"""Connected components against union-find; near-duplicate groups are verified stars."""

import os
import random

import duckdb

from flatstar import session
from flatstar.operators import similarity
from flatstar.operators.graph import connected_components
from flatstar.plans import analytics


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(f"{i:03d}", f"{i + 1:03d}") for i in range(40)] + [("900", f"9{i:02d}") for i in range(1, 30)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_components_of_a_long_path_whose_ends_are_its_smallest_nodes(spark):
    path = ["000", *(f"{i:03d}" for i in range(300, 0, -1))]
    edges = [*zip(path, path[1:]), ("900", "900"), ("901", None), ("302", "301")]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == dict.fromkeys(path, "000") | {"900": "900", "301": "301", "302": "301"}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_supplier_groups_match_union_find(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cells = duckdb.connect().execute(
        f"SELECT adjudicatarios FROM read_parquet('{data_dir}/contract_rows.parquet')"
    ).fetchall()
    from flatstar.functions.cells import MISSING_TOKENS

    edges, nodes = [], set()
    for (cell,) in cells:
        if cell is None or cell in MISSING_TOKENS:
            continue
        codes = sorted({item.split(" - ", 1)[0] for item in cell.split(" | ")} - {""})
        if len(codes) >= 2:
            nodes.update(codes)
            edges += [(codes[0], c) for c in codes[1:]]
    comp = union_find(edges)
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    want = {(n, comp[n], sizes[comp[n]]) for n in nodes}
    got = {tuple(r) for r in analytics.supplier_consortium_groups(spark, data_dir).collect()}
    assert got == want


def test_near_duplicate_groups_are_verified(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    groups = analytics.near_duplicate_descriptions(spark, data_dir).collect()
    assert groups
    by_group = {}
    for r in groups:
        by_group.setdefault(r["group_id"], []).append(r)
    for gid, members in by_group.items():
        assert len(members) == members[0]["group_size"] >= 2
        assert gid in {m["idcontrato"] for m in members}


def test_no_link_of_a_chain_is_lost(spark):
    """Made-up texts a, b, c: each like the next, c only like b. Whoever is like a head is in its group."""
    from flatstar.operators.similarity import near_duplicate_groups

    rnd = random.Random(3)
    word = lambda: "".join(rnd.choices("abcdefghijklmnop", k=7))
    rows = []
    for k in range(300):
        words = [word() for _ in range(80)]
        for step in "abc":
            rows.append((f"{k:03d}{step}", " ".join(words)))
            words = words[4:] + [word() for _ in range(4)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "id string, text string"), "id", "text").collect()
    groups = {}
    for r in got:
        groups.setdefault(r.group_id, set()).add(r.id)
    assert len(got) == sum(map(len, groups.values()))
    assert all(head in members and len(members) > 1 for head, members in groups.items())
    both = [k for k in range(300) if f"{k:03d}b" in groups.get(f"{k:03d}a", ()) and f"{k:03d}c" in groups.get(f"{k:03d}b", ())]
    assert both and all(f"{k:03d}b" in groups[f"{k:03d}b"] for k in both)


def test_equal_texts_are_hashed_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(similarity, "materialize", lambda df: written.append(session.materialize(df)) or written[-1])
    texts = ["supply of school furniture for the northern region", "supply of school furniture for the northern regions", "road repair"]
    docs = spark.createDataFrame([(i, f"{texts[i % 3]} {i}") for i in range(30)], "id int, text string")
    groups = similarity.near_duplicate_groups(docs, "id", "text", threshold=0.5).collect()
    assert {r.id for r in groups if r.group_id == 2} == set(range(2, 30, 3))
    assert [df.count() for df in written if "sig" in df.columns] == [3]
