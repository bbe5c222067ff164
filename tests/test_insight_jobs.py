"""Contract proposals, product pairs and active customers against plain Python."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from datadirs import data_root
from eventsieve.operators import proposal
from eventsieve.plans import drift_jobs, order_jobs, retail


def test_proposed_types_fit_all_values(spark):
    # Made-up rescue texts, some of them broken.
    texts = [
        '{"a": 1, "b": true, "c[3].d": 1.5, "e": "12.50"}',
        '{"a": 1, "b": true, "c[3].d": 1.5, "e": "12.50"}',
        '{"a": 2e0, "b": null, "c[0].d": 7, "f": {"g": [1, [true], {"h": "x"}]}}',
        '{"big": 9223372036854775808, "old": 3, "b": false, "A": 1, "mix": [1, "1", 2]}',
        '{"nan": NaN}', "[1]", '"a"', "{", "", "{}", None,
    ]
    contract = spark.createDataFrame([("old", "STRING"), ("a", "BIGINT"), ("unused", "DOUBLE")], "path string, data_type string")
    found = proposal.proposed_fields(spark.createDataFrame([(t,) for t in texts], "kept string"), "kept", contract)
    assert {tuple(row) for row in found.collect()} == {
        ("a", "BIGINT", "DOUBLE", 3), ("b", None, "BOOLEAN", 3), ("c[].d", None, "DOUBLE", 3), ("e", None, "STRING", 2),
        ("f.g[]", None, "BIGINT", 1), ("f.g[][]", None, "BOOLEAN", 1), ("f.g[].h", None, "STRING", 1), ("big", None, "DOUBLE", 1),
        ("old", "STRING", "STRING", 1), ("A", None, "BIGINT", 1), ("mix[]", None, "STRING", 1),
    }


def test_proposal_names_every_rescued_path(spark, odd):
    found = {row.path: row for row in drift_jobs.propose_contract(spark, odd).collect()}
    kept = [row[0] for row in drift_jobs._bronze_and_prior(spark, odd).select("_rescued_data").collect()]
    paths = Counter()
    for text in filter(None, kept):
        paths.update({re.sub(r"\[\d+\]", "[]", key) for key, value in json.loads(text).items() if value is not None})
    assert {path: row.n_rows for path, row in found.items()} == dict(paths)
    assert found["version"].contract_type == "STRING" == found["version"].proposed_type


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_product_pairs_match_every_order(spark, folder):
    data_dir, orders = str(data_root() / folder), defaultdict(set)
    good = retail.good_rows(retail.bronze_rows(spark, data_dir)).filter("event_type = 'purchase'")
    for order_id, products in good.select("payload.order.order_id", "payload.order.products.product_id").collect():
        if order_id is not None:
            orders[order_id] |= {p for p in products or [] if p is not None}
    alone = Counter(p for held in orders.values() for p in held)
    both = Counter(pair for held in orders.values() for pair in combinations(sorted(held), 2))
    got = {(r.product_a, r.product_b): (r.n_orders, r.lift) for r in order_jobs.products_bought_together(spark, data_dir).collect()}
    assert got == {(a, b): (n, pytest.approx(n * len(orders) / (alone[a] * alone[b]))) for (a, b), n in both.items()}
