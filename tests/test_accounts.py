"""Accounts of one person, against plain Python over the same tables."""

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from goldleaf.functions.columns import whole_number
from goldleaf.plans import gold
from goldleaf.plans.accounts import merge_accounts, persons
from goldleaf.plans.oracles import with_curated_tables
from goldleaf.plans.star import build_star
from support import assert_same_rows, duck_frame


def people(accounts, landed):
    """Account -> smallest account of its person."""
    parent = {a: a for a in accounts}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    seen = {}
    trimmed = lambda text: re.sub(r"^\s+|\s+$", "", text).upper()
    names = [(a, ("id", trimmed(a))) for a in accounts]
    names += [(a, ("mail", trimmed(m))) for a, m in landed if a and m and re.fullmatch(r"[^@]+@[^@]+", trimmed(m))]
    for account, name in names:
        one, other = sorted((find(account), find(seen.setdefault(name, account))))
        parent[other] = one
    return {a: find(a) for a in accounts}


def test_accounts_are_linked_through_others(spark):
    # Made-up accounts: a chain of shared addresses, ids in other spellings, and addresses that don't count.
    landed = [("a", "x@m"), ("b", " X@M "), ("b", "y@m"), ("c", "y@M"), ("d", "@m"), ("e", "@m"), ("f", "p@q@r"), ("g", "p@q@r"), ("h", None), ("i", "straße@m"), ("j", "STRASSE@M"), (None, "x@m")]
    accounts = ["a", "b", "c", "d", "e", "f", "g", "h", "i", "j", " A", "H\t", "other"]
    frame = spark.createDataFrame([(a,) for a in accounts], "customer_id string")
    rows = persons(frame, spark.createDataFrame(landed, "customer_id string, email string")).collect()
    assert len(rows) == len(accounts)
    assert {r.customer_id: r.person for r in rows} == people(accounts, landed)


def test_accounts_that_share_nothing_are_not_linked(spark, monkeypatch):
    from goldleaf.plans import accounts

    linked, search = [], accounts.smallest_reachable
    monkeypatch.setattr(accounts, "smallest_reachable", lambda links: linked.append(links.where("a <> b").count()) or search(links))
    # Made-up accounts: only a and b have an address in common.
    landed = spark.createDataFrame([("a", "x@m"), ("b", "x@m"), ("c", "y@m")], "customer_id string, email string")
    found = persons(spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "customer_id string"), landed)
    assert {tuple(r) for r in found.collect()} == {("a", "a"), ("b", "a"), ("c", "c"), ("d", "d")} and linked == [1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dimension_and_fact_count_a_person_once(spark, data_dir, folder):
    tables = str(data_dir / folder)
    keys = duck_frame(with_curated_tables("SELECT customer_id, DimCustomerKey FROM dim_customers"), tables)
    own = dict(zip(keys.customer_id, keys.DimCustomerKey, strict=True))
    sold = duck_frame(with_curated_tables("SELECT order_id, customer_id FROM silver_orders"), tables)
    sold["customer_id"] = sold.customer_id.where(sold.customer_id.notna(), None)
    landed = duck_frame("SELECT customer_id, email FROM raw_customers", tables)
    landed = [(a, m if isinstance(m, str) else None) for a, m in landed.itertuples(index=False)]
    accounts = {*own, *sold.customer_id.dropna()}
    person = people(accounts, landed)
    frame = pd.DataFrame({"customer_id": sorted(accounts)})
    frame["DimCustomerKey"] = frame.customer_id.map(own)
    frame["person"] = frame.customer_id.map(person)
    frame["n"] = frame.customer_id.map(sold.customer_id.value_counts()).fillna(0)
    groups = frame.groupby("person")
    frame["person_key"], frame["accounts"], frame["orders"] = groups.DimCustomerKey.transform("min"), groups.customer_id.transform("count"), groups.n.transform("sum")
    expected = frame[["customer_id", "DimCustomerKey", "person_key", "accounts", "orders"]]
    assert (expected.accounts > 1).any()

    star = build_star(spark, tables)
    key_of = dict(zip(frame.customer_id, frame.person_key, strict=True))
    facts = pd.DataFrame({"order_id": sold.order_id, "DimCustomerKey": sold.customer_id.map(key_of)})
    for _ in range(2):  # a second run changes nothing
        assert_same_rows(merge_accounts(star).toPandas(), expected, label=folder)
        assert_same_rows(star.warehouse.current(gold.FACT_ORDERS).select("order_id", "DimCustomerKey").toPandas(), facts, label=folder)
        stored = star.warehouse.current(gold.DIM_CUSTOMERS).select("customer_id", "DimCustomerKey", "person_key").toPandas()
        assert_same_rows(stored, expected[expected.DimCustomerKey.notna()][stored.columns], label=folder)


def test_whole_numbers_in_any_notation(spark):
    cases = {
        "3.0": 3, "1e2": 100, " +4\t": 4, "-1": -1, "1.50e1": 15, "1200e-2": 12, "0e99999999999": 0, "-0.0": 0, "007": 7,
        "2147483647": 2**31 - 1, "2147483648": None, "-2147483648.0": -(2**31), "1e10": None, "1e99999999999": None, "1.5": None,
        "3.00000000000000000000000001": None, "1e-1": None, "12 pcs": None, "two": None, "": None, " ": None, ".5": None, "5.": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "text string").select("text", whole_number(F.col("text")).alias("value"))
    assert {r.text: r.value for r in rows.collect()} == cases
