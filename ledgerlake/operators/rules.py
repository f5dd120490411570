"""Rules hidden in a table: which columns settle the value of another, up to a few broken rows.

Sets of columns are tried from small to large. Splitting the groups of a set by
one more column gives the groups of a larger set, so what is known of the small
ones rules out most large ones before any row is counted:

* a set has at least as many value combinations as each of its parts, and
  at most their product;
* a set with few combinations can't settle a column with many common values, nor
  one that splits its groups into many more;
* once a part of a set is a rule, the set says nothing new.

What is left is counted in one pass a size. For sets with few value combinations,
rows are repeated for every set, with only that set's columns filled, and summed
up before they are sent. For the others that would multiply the table. There, rows
that agree on the set's most varied column are brought together once, and a task
counts all sets with that column in the rows it got. A value too common for one
task is spread over several: what they find broken is surely broken, and only for sets
that may still be rules are its rows counted as for small sets.
Only a few lines per set reach the driver.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.plans.workspace import cut_lineage

RULES_SCHEMA = "determinant array<string>, column_name string, broken_rows bigint, broken_share double"

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows that a task compares at once.
ROWS_TOGETHER = 100_000
#: Up to so many value combinations, sums per set are small enough to be sent by every task.
FEW_COMBINATIONS = 5_000

Columns = tuple[int, ...]


def _bits(columns: Iterable[int]) -> int:
    return sum(1 << i for i in columns)


def _has(bits: str, i: int) -> Column:
    return F.col(bits).bitwiseAND(F.lit(1 << i)) != 0


def _set_counts(rows: DataFrame, wanted: Mapping[Columns, Iterable[int]]) -> DataFrame:
    """Rows per value combination of each set; ``set`` and ``targets`` hold a bit per column."""
    used = sorted({i for s in wanted for i in s})
    sets = F.array(*(F.struct(F.lit(_bits(s)).cast("long").alias("set"), F.lit(_bits(t)).cast("long").alias("targets")) for s, t in wanted.items()))
    each = rows.select(F.inline(sets), "rows", *(f"c{i}" for i in used))
    filled = each.select("set", "targets", "rows", *(F.when(_has("set", i), F.col(f"c{i}")).alias(f"c{i}") for i in used))
    return filled.groupBy("set", "targets", *(f"c{i}" for i in used)).agg(F.sum("rows").alias("rows"))


def _single_columns(rows: DataFrame, width: int, percent: int) -> dict[int, tuple[int, int, int]]:
    """Per column: distinct values, rows of the commonest, and how many values a rule for it must tell apart."""
    counts = _set_counts(rows, {(i,): () for i in range(width)})
    alike = counts.groupBy("set", "rows").agg(F.count("*").alias("values"))
    all_rows = Window.partitionBy("set")
    common_first = all_rows.orderBy(F.desc("rows"))
    held = F.sum(F.col("rows") * F.col("values"))
    steps = alike.select(
        "set", "values", F.max("rows").over(all_rows).alias("top"), held.over(all_rows).alias("total"),
        held.over(common_first).alias("held"), F.sum("values").over(common_first).alias("so_far"),
    )
    enough = 100 * (F.col("total") - F.col("held")) <= percent * (F.col("total") - F.col("top"))
    found = steps.groupBy("set").agg(
        F.sum("values").alias("n"), F.max("top").alias("top"),
        F.min(F.when(enough, F.col("so_far") - F.col("values") + 1)).alias("needed"),
    )
    return {r["set"].bit_length() - 1: (r["n"], r["top"], r["needed"]) for r in found.collect()}


def _held_rows(rows: DataFrame, wanted: dict[Columns, set[int]]) -> list[tuple[Columns, int, int, int, int]]:
    """For each set and each of its columns asked for: the groups that the others form, the rows
    holding their group's commonest value of it, and the set's value combinations."""
    counts = _set_counts(rows, wanted)
    values = [c for c in counts.columns if c not in ("set", "targets", "rows")]
    asked = F.array_compact(F.array(*(F.when(_has("targets", int(c[1:])), F.lit(int(c[1:]))) for c in values)))
    each = counts.withColumn("target", F.explode(asked))
    others = [F.when(F.col("target") != int(c[1:]), F.col(c)).alias(c) for c in values]
    groups = each.select("set", "target", "rows", *others).groupBy("set", "target", *values)
    held = groups.agg(F.max("rows").alias("held"), F.count("*").alias("parts")).groupBy("set", "target")
    found = held.agg(F.count("*").alias("n"), F.sum("held").alias("held"), F.sum("parts").alias("parts")).collect()
    sets = {_bits(s): s for s in wanted}
    return [(sets[r["set"]], r["target"], r["n"], r["held"], r["parts"]) for r in found]


def _codes(values: pa.ChunkedArray) -> tuple[np.ndarray, int]:
    """A number for each value, equal for equal values, and how many there are."""
    if pa.types.is_nested(values.type):
        values = pa.chunked_array([pa.array([repr(v) for v in values.to_pylist()], pa.string())])
    coded = values.combine_chunks().dictionary_encode(null_encoding="encode")
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), len(coded.dictionary)


def _count_together(table: pa.Table, wanted: Mapping[Columns, Iterable[int]]) -> Iterator[tuple[int, int, int, int, int]]:
    """For each set and each column asked for: groups of the set, combinations with that column, broken rows."""
    codes = {i: _codes(table.column(f"c{i}")) for i in {i for s, t in wanted.items() for i in (*s, *t)}}
    weights, first = table.column("rows").to_numpy(), table.column("piece").to_numpy() == 0
    for chosen, targets in wanted.items():
        group, n = np.zeros(table.num_rows, np.int64), 1
        for i in chosen:
            found, group = np.unique(group * codes[i][1] + codes[i][0], return_inverse=True)
            n = len(found)
        groups = np.count_nonzero(np.bincount(group[first], minlength=n))
        for target in targets:
            each, values = codes[target]
            keys = group * values + each
            if n * values <= 20 * len(keys):
                held = np.bincount(keys, weights, n * values).reshape(n, values).max(1)
                parts = np.count_nonzero(np.bincount(keys[first], minlength=1))
            else:
                found, place = np.unique(keys, return_inverse=True)
                starts = np.flatnonzero(np.diff(found // values, prepend=-1))
                held = np.maximum.reduceat(np.bincount(place, weights), starts)
                parts = np.count_nonzero(np.bincount(place[first], minlength=1))
            yield _bits(chosen), target, groups, parts, int(weights.sum() - held.sum())


def _broken_together(rows: DataFrame, anchor: int, wanted: Mapping[Columns, set[int]], n_rows: int, allowed: Mapping[int, float], most_groups: int) -> list[tuple[Columns, int, int, int, int]]:
    """As ``_held_rows``, with broken instead of held rows, for sets that all have the column ``anchor``.

    Sets that surely break more than ``allowed`` rows or form more than ``most_groups``
    groups may have too low figures, though still beyond these limits.
    """
    column, used = f"c{anchor}", sorted({i for s, t in wanted.items() for i in (*s, *t)})
    rows = rows.select("rows", *(f"c{i}" for i in used))
    common = cut_lineage(rows.groupBy(F.col(column).alias("common")).agg(F.count("*").alias("n")).filter(F.col("n") > ROWS_TOGETHER))
    marked = rows.join(F.broadcast(common), F.col(column).eqNullSafe(F.col("common")) & F.col("n").isNotNull(), "left")
    pieces = F.ceil(F.col("n") / ROWS_TOGETHER)
    piece = F.when(F.col("n").isNull(), 0).otherwise(F.pmod(F.xxhash64(*(f"c{i}" for i in used)), pieces)).cast("int")
    spread = marked.select(*rows.columns, F.col("n").isNotNull().alias("is_common"), piece.alias("piece"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = list(batches)
        table = pa.Table.from_batches(got) if got else None
        for is_common in (False, True) if got else ():
            some = table.filter(pa.compute.equal(table.column("is_common"), is_common))
            if some.num_rows:
                found = [pa.array(c, pa.int64()) for c in zip(*_count_together(some, wanted))]
                yield pa.RecordBatch.from_arrays([pa.array([is_common] * len(found[0])), *found], ["is_common", "set", "target", "n", "parts", "broken"])

    together = spread.repartition(-(-n_rows // ROWS_TOGETHER), column, "piece")
    counted = together.mapInArrow(count, "is_common boolean, `set` long, target long, n long, parts long, broken long")
    sums = counted.groupBy("set", "target", "is_common").agg(*(F.sum(c).alias(c) for c in ("n", "parts", "broken"))).collect()
    figures = {(r["set"], r["target"], r["is_common"]): np.array([r["n"], r["parts"], r["broken"]]) for r in sums}
    none, found, open_sets = np.zeros(3, int), {}, defaultdict(set)
    for chosen, targets in wanted.items():
        for target in targets:
            rare, often = (figures.get((_bits(chosen), target, c), none) for c in (False, True))
            found[chosen, target] = rare + often
            if often.any() and (rare + often)[0] <= most_groups and (rare + often)[2] <= allowed[target]:
                found[chosen, target] = rare
                open_sets[tuple(sorted((*chosen, target)))].add(target)
    if open_sets:
        often = rows.join(F.broadcast(common), F.col(column).eqNullSafe(F.col("common")), "left_semi")
        total = often.agg(F.sum("rows")).first()[0]
        for whole, target, n, held, parts in _held_rows(often, open_sets):
            chosen = tuple(i for i in whole if i != target)
            if (chosen, target) in found and anchor in chosen:
                found[chosen, target] = found[chosen, target] + (n, parts, total - held)
    return [(chosen, target, *map(int, f)) for (chosen, target), f in found.items()]


def column_rules(table: DataFrame, largest: int = 3, percent: int = 20) -> DataFrame:
    """Smallest column sets that settle another column: determinant, column_name, broken_rows, broken_share.

    Within rows that agree on a set of up to ``largest`` columns, those without the
    commonest value of the other column break the rule. ``broken_share`` compares
    them with the rows that lack the column's commonest value anyway, so 0 is a
    rule without exception and 1 no help at all; up to ``percent`` in a hundred
    is reported. A set must have at most half as many value combinations as the
    table has rows, since a near-unique set settles everything by chance. NULL
    and NaN are values like any other; a column with one value has no rules.
    Columns that can't be grouped by, such as maps, must be left out, and a table
    may have up to 63.
    """
    spark, names = table.sparkSession, table.columns
    plain = table.toDF(*(f"c{i}" for i in range(len(names))))
    single = _single_columns(plain.withColumn("rows", F.lit(1)), len(names), percent) if names else {}
    if not single:
        return spark.createDataFrame([], RULES_SCHEMA)
    total = plain.count()
    settling = [i for i, (n, _, _) in single.items() if n > 1 and 2 * n <= total]
    settled = [i for i, (n, _, needed) in single.items() if n > 1 and 2 * needed <= total]
    in_play = sorted({*settling, *settled})
    rows = cut_lineage(plain.groupBy(*(f"c{i}" for i in in_play)).agg(F.count("*").alias("rows"))) if in_play else plain
    tasks = spark.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < tasks:  # a few rows become many when repeated for every set
        rows = rows.repartition(tasks)

    n_rows = rows.count()
    allowed = {i: percent * (total - top) / 100 for i, (_, top, _) in single.items()}
    least = {(i,): n for i, (n, _, _) in single.items()}
    most = dict(least)

    def combinations_of(chosen: Columns) -> tuple[int, int]:
        """Bounds of the number of value combinations, exact for sets already counted."""
        if chosen not in least:
            parts = [combinations_of(chosen[:at] + chosen[at + 1 :]) for at in range(len(chosen))]
            least[chosen] = max(low for low, _ in parts)
            most[chosen] = min(high * single[i][0] for (_, high), i in zip(parts, chosen))
        return least[chosen], most[chosen]

    rules: dict[tuple[Columns, int], int] = {}
    for size in range(1, largest + 1):
        wanted: dict[Columns, set[int]] = {}
        for chosen in combinations(settling, size):
            low, high = combinations_of(chosen)
            if 2 * low > total:
                continue
            groups = min(high, total // 2)
            for target in settled:
                if target in chosen or any((part, target) in rules for n in range(1, size) for part in combinations(chosen, n)):
                    continue
                whole = tuple(sorted((*chosen, target)))
                # Each combination beyond one a group has a row that breaks the rule.
                surely_broken = combinations_of(whole)[0] - groups
                if groups >= single[target][2] and 100 * surely_broken <= percent * (total - single[target][1]):
                    wanted.setdefault(whole, set()).add(target)
        few = {whole: targets for whole, targets in wanted.items() if combinations_of(whole)[1] <= FEW_COMBINATIONS}
        counted = [(whole, target, n, parts, total - held) for whole, target, n, held, parts in (_held_rows(rows, few) if few else [])]
        many: dict[int, dict[Columns, set[int]]] = defaultdict(lambda: defaultdict(set))
        for whole in wanted.keys() - few.keys():
            for target in wanted[whole]:
                chosen = tuple(i for i in whole if i != target)
                many[max(chosen, key=lambda i: (single[i][0], i))][chosen].add(target)
        for anchor, sets in many.items():
            found = _broken_together(rows, anchor, dict(sets), n_rows, allowed, total // 2)
            counted += [(tuple(sorted((*chosen, target))), target, *figures) for chosen, target, *figures in found]
        for whole, target, n, parts, broken in counted:
            least[whole] = max(least[whole], parts)
            if 2 * n <= total and broken <= allowed[target]:
                rules[tuple(i for i in whole if i != target), target] = broken
    found = [
        ([names[i] for i in chosen], names[target], broken, broken / (total - single[target][1]))
        for (chosen, target), broken in sorted(rules.items())
    ]
    return spark.createDataFrame(found, RULES_SCHEMA)
