"""Jobs without reference SQL against brute-force Python versions on the sample tables."""

import datetime as dt
import json
import math
import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cardmill import schemas
from cardmill.jobs import graphs, models, sketches
from cardmill.operators.edits import valid_edits
from cardmill.sources.tables import Inputs

FOLDERS = ["sf0.01", "odd"]


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _key(s):
    return None if s is None else s.rstrip(" ").lower()


def _convert(v, dtype):
    name = dtype.simpleString()
    if v is None:
        return True, None
    if name in ("bigint", "int"):
        if isinstance(v, bool) or not isinstance(v, int):
            return False, None
        limit = 2**63 if name == "bigint" else 2**31
        return -limit <= v < limit, v
    if name == "date":
        try:
            return True, dt.date.fromisoformat(v) if isinstance(v, str) and len(v) == 10 else None
        except ValueError:
            return False, None
    return isinstance(v, str), v


def _apply_patches(rows, patches, table, schema, keys):
    """Apply patches one at a time, as a single-row update each (the specification)."""
    types = {f.name: f.dataType for f in schema.fields}
    for p in sorted((p for p in patches if p["table_name"] == table), key=lambda p: p["patch_id"]):
        try:
            obj = json.loads(p["row_json"])
        except ValueError:
            continue
        pk = p["pk_column"]
        if not isinstance(obj, dict) or pk not in keys or pk not in obj or any(k not in types for k in obj):
            continue
        converted = {}
        ok = True
        for k, v in obj.items():
            good, val = _convert(v, types[k])
            if not good or (types[k].simpleString() == "date" and v is not None and val is None):
                ok = False
            converted[k] = val
        if not ok:
            continue
        for r in rows:
            hit = r["id"] == converted[pk] if pk == "id" else _key(r[pk]) == _key(converted[pk])
            if hit:
                r.update({k: v for k, v in converted.items() if k != "id"})
    return rows


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("folder", FOLDERS)
def test_printing_clusters(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    cards = _table(root, "catalog_cards")
    meta = defaultdict(set)
    for page in _table(root, "product_pages"):
        for e in page["products"] or []:
            if e and e["idMetacard"] is not None and e["idProduct"] is not None:
                meta[e["idMetacard"]].add(e["idProduct"])
    edges = []
    for a in cards:
        for b in cards:
            if a["id"] < b["id"] and (
                (a["cardmarket_id"] is not None and a["cardmarket_id"] == b["cardmarket_id"])
                or a["name"].strip(" ").lower() == b["name"].strip(" ").lower()
                or any(a["cardmarket_id"] in s and b["cardmarket_id"] in s for s in meta.values())
            ):
                edges.append((a["id"], b["id"]))
    want = _components([c["id"] for c in cards], edges)
    got = {r.card_id: (r.cluster_id, r.size) for r in graphs.printing_clusters(spark, root).collect()}
    assert got == want


def test_artist_components_and_sketches(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    valid = valid_edits(Inputs(spark, root).card_edits).select(
        "seq", "card_key", "artist_text", "tags").collect()
    nodes, edges = set(), []
    for r in valid:
        toks = [t.strip(" ") for t in (r.artist_text or "").split(" & ")] if r.artist_text else []
        keys = [_key(t) for t in toks if t != ""]
        nodes.update(keys)
        edges += [(keys[0], k) for k in keys[1:]]
    want = _components(sorted(nodes), edges)
    got = {r.artist_key: (r.component, r.size) for r in graphs.artist_collab_components(spark, root).collect()}
    assert got == want

    exact = defaultdict(set)
    for r in valid:
        exact[r.card_key.split("-")[0]].add(r.card_key)
    est = {r.set_code: r.estimate for r in sketches.approx_distinct_cards_per_set(spark, root).collect()}
    assert set(est) == set(exact)
    for s, cards in exact.items():
        n = len(cards)
        assert est[s] == n if n <= 100 else abs(est[s] - n) <= 0.05 * n

    links = {(r.card_key, _key(t)) for r in valid for t in (r.tags or []) if t is not None}
    counts = defaultdict(int)
    for _, t in links:
        counts[t] += 1
    total = len(links)
    top = {r.tag_key: r.estimate for r in sketches.approx_top_tags(spark, root).collect()}
    for t, c in counts.items():
        if c >= 0.01 * total:
            assert t in top
        if c < 0.005 * total:
            assert t not in top
    for t, e in top.items():
        assert abs(e - counts[t]) <= 0.001 * total


def _shingles(text):
    words = [w for w in text.lower().split() if w]
    if len(words) < 3:
        return {" ".join(words)}
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_duplicate_descriptions(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    cards = [c for c in _table(root, "catalog_cards") if c["description"] is not None]
    got = {(r.card_a, r.card_b): r.estimate for r in sketches.near_duplicate_descriptions(spark, root).collect()}
    for a in cards:
        for b in cards:
            if a["id"] < b["id"]:
                sa, sb = _shingles(a["description"]), _shingles(b["description"])
                j = len(sa & sb) / len(sa | sb)
                if j >= 0.9:
                    assert (a["id"], b["id"]) in got
                if (a["id"], b["id"]) in got:
                    assert j >= 0.7 and abs(got[(a["id"], b["id"])] - j) <= 0.1


def test_price_quantiles_rank_error(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    from cardmill.jobs import market
    latest = {r.id_product: r.trend for r in market.latest_price_per_product(spark, root).collect()}
    rar = {r["id"]: _key(r["name"]) for r in _table(root, "catalog_rarities")}
    vals = defaultdict(list)
    for c in _table(root, "catalog_cards"):
        t = latest.get(c["cardmarket_id"])
        if t is not None and c["rarity_id"] in rar:
            vals[rar[c["rarity_id"]]].append(t)
    got = {r.rarity: r for r in market.approx_price_quantiles(spark, root).collect()}
    assert set(got) == set(vals)
    for k, v in vals.items():
        v.sort()
        n = len(v)
        assert got[k].n == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == getattr(got[k], col)]
            assert any(abs(r - target) <= slack for r in ranks)


def test_models_beat_their_baselines(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    price_metrics = tempfile.mkdtemp(prefix="price-") + "/m"
    pred = models.predict_card_price(spark, root, metrics_path=price_metrics)
    assert pred.count() == Inputs(spark, root).catalog_cards.count()
    m = spark.read.parquet(price_metrics).first()
    assert m.model_median_abs_log_error <= 1.05 * m.baseline_median_abs_log_error
    type_metrics = tempfile.mkdtemp(prefix="type-") + "/m"
    models.classify_card_type(spark, root, metrics_path=type_metrics).count()
    t = spark.read.parquet(type_metrics).first()
    assert t.model_accuracy >= t.majority_accuracy + 0.10
