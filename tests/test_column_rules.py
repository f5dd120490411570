"""Column rules against a plain search through all sets."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from ledgerlake.operators import rules
from ledgerlake.operators.rules import column_rules
from ledgerlake.plans import runs


def _all_rules(names, rows, largest=3):
    rows = [tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows]
    found = {}
    for size in range(1, largest + 1):
        for chosen in combinations(range(len(names)), size):
            keys = [tuple(r[i] for i in chosen) for r in rows]
            if 2 * len(set(keys)) > len(rows):
                continue
            for target in set(range(len(names))) - set(chosen):
                commonest = Counter(r[target] for r in rows).most_common(1)[0][1] if rows else 0
                if commonest == len(rows) or any((p, target) in found for n in range(1, size) for p in combinations(chosen, n)):
                    continue
                groups = defaultdict(Counter)
                for key, r in zip(keys, rows):
                    groups[key][r[target]] += 1
                broken = len(rows) - sum(max(g.values()) for g in groups.values())
                if broken / (len(rows) - commonest) <= 0.2:
                    found[chosen, target] = broken, broken / (len(rows) - commonest)
    return {(tuple(names[i] for i in c), names[t], *figures) for (c, t), figures in found.items()}


def _found(frame):
    return {(tuple(r.determinant), r.column_name, r.broken_rows, r.broken_share) for r in frame.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rules_of_silver_equal_a_search_through_all_sets(spark, tables_root, folder):
    silver = runs.silver_table(spark, f"{tables_root}/{folder}")
    expected = _all_rules(silver.columns, silver.collect())
    assert _found(runs.column_rules(spark, f"{tables_root}/{folder}")) == expected and expected


def test_planted_rules_of_one_two_and_three_columns(spark):
    pick, rows = random.Random(4), []
    for n in range(600):
        a, b, c = (pick.randrange(4) for _ in range(3))
        slip = pick.random() < 0.05
        single = None if a == 3 else a % 2 * 1.5
        rows.append((a, b, c, single, float("nan") if (a + b) % 3 == 0 else -0.0 if slip else 0.0, (a + b + c) % 4 + 9 * slip, n, "same"))
    frame = spark.createDataFrame(rows, "rows int, `set` int, c0 int, one double, two double, three int, id int, constant string")
    expected = _all_rules(frame.columns, rows)
    assert _found(column_rules(frame)) == expected
    assert {("rows",), ("rows", "set"), ("rows", "set", "c0")} <= {e[0] for e in expected}


def test_tables_without_rows_or_variety_have_no_rules(spark):
    assert column_rules(spark.createDataFrame([], "a int, b string")).count() == 0
    assert column_rules(spark.createDataFrame([(1, "x")] * 5, "a int, b string")).count() == 0


@pytest.mark.parametrize("together", [40, 100_000])
def test_sets_with_many_combinations_are_counted_without_repeating_the_table(spark, monkeypatch, together):
    """Also when some values are too common for one task."""
    repeated, plain = [], rules._set_counts

    def set_counts(rows, wanted):
        repeated.append(rows.count() * len(wanted))
        return plain(rows, wanted)

    monkeypatch.setattr(rules, "_set_counts", set_counts)
    monkeypatch.setattr(rules, "ROWS_TOGETHER", together)
    monkeypatch.setattr(rules, "FEW_COMBINATIONS", 20)
    pick, rows = random.Random(7), []
    for n in range(900):
        a, b, c = min(pick.randrange(60), 30), pick.randrange(12), pick.randrange(3)
        rows.append((a, b, c, None if a == 3 else a % 7 * 1.5, (a + b) % 5 + 9 * (pick.random() < 0.03), (a * b + c) % 4, n))
    frame = spark.createDataFrame(rows, "a int, b int, c int, one double, two int, three int, id int")
    expected = _all_rules(frame.columns, rows)
    assert _found(column_rules(frame)) == expected and {1, 2} <= {len(e[0]) for e in expected}
    if together > len(rows):
        assert sum(repeated) < 15 * len(rows)
