"""Substitutes against comparing all profiles directly."""

from __future__ import annotations

import math

import pytest
from helpers import data_dir

from shelfline.operators import substitutes
from shelfline.operators.planning import basket_product_pairs
from shelfline.sources.tables import read_retail


@pytest.mark.parametrize("block", [500, 20])
def test_equals_comparing_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(substitutes, "BLOCK", block)
    pairs = basket_product_pairs(read_retail(spark, data_dir("sf0.001"), "sales"))
    profile = {}
    for r in pairs.where("lift > 1").collect():
        profile.setdefault(r.prod_a, {})[r.prod_b] = math.log(r.lift)
        profile.setdefault(r.prod_b, {})[r.prod_a] = math.log(r.lift)
    length = {p: math.sqrt(sum(w * w for w in own.values())) for p, own in profile.items()}
    got = {}
    for r in substitutes.substitute_products(pairs).collect():
        got.setdefault(r.prod_key, {})[r.substitute_key] = r.similarity
    for p, own in profile.items():
        wanted = {q: sum(w * other.get(c, 0) for c, w in own.items()) / length[p] / length[q]
                  for q, other in profile.items() if q != p and q not in own}
        best = sorted((s for s in wanted.values() if s > 1e-12), reverse=True)[:10]
        mine = got.get(p, {})
        assert sorted(mine.values(), reverse=True) == pytest.approx(best)
        assert all(wanted[q] == pytest.approx(s) for q, s in mine.items())
    assert got and set(got) <= set(profile)


def test_no_sales(spark):
    none = spark.createDataFrame([], "prod_a long, prod_b long, lift double")
    assert substitutes.substitute_products(none).collect() == []
