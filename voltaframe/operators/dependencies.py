"""Which columns of a table determine others, and how many rows break the rule."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The share of rows that may have to be removed, in percent.
EXCEPTIONS = 1

# Rows that are counted together.
ROWS_A_PART = 100_000
# Values of a column that are counted apart, at most; others fit a task.
FREQUENT = 1_000

COUNTS = ["rule", "exceptions", "shared"]

# A set of columns and the column it may determine, all by number.
Rule = tuple[tuple[int, ...], int]


def column_dependencies(rows: DataFrame, columns: Sequence[str], percent: float = EXCEPTIONS) -> DataFrame:
    """The smallest sets of ``columns`` that determine another column.

    A set determines a column if removing at most ``percent`` of the rows leaves no two
    that agree in the set but differ in the column. A set is left out if a smaller one
    within it determines the column. Values compare exactly; nulls are equal, and so are
    NaNs. Returns ``determinant`` (names joined by ','), ``dependent``, ``exceptions`` and
    ``shared_records``, the rows that agree with another row in the whole set.

    A column added to a set never adds exceptions. So what holds for a set holds for all
    larger ones, and what fails for a set fails for all within it: only sets that no
    earlier count decides are counted. Single columns come first, then the largest sets.
    Rows are dealt by a column of the set, which keeps its groups whole. Those with a value
    that very many rows share stay where they are and are combined before a shuffle.
    """
    # Null has a code of its own; a hash would skip it.
    codes = [F.xxhash64(F.col(c).isNull(), c).alias(f"c{i}") for i, c in enumerate(columns)]
    coded = rows.groupBy(*codes).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    different, total = coded.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = _frequent_values(coded, len(columns), different) if total else []
    holds: dict[Rule, tuple[int, int]] = {}
    fails: set[Rule] = set()
    while total and (tried := [(s, d) for d in range(len(columns)) for s in _next_sets(len(columns), d, holds, fails)]):
        for rule, exceptions, shared in _count(coded, tried, frequent, different):
            if 100 * exceptions <= percent * total:
                holds[rule] = exceptions, shared
            else:
                fails.add(rule)
    smallest = [(s, d) for s, d in holds if not any(d == other and set(known) < set(s) for known, other in holds)]
    rows_out = [(",".join(columns[c] for c in s), columns[d], *holds[s, d]) for s, d in sorted(smallest, key=lambda r: (len(r[0]), r))]
    return rows.sparkSession.createDataFrame(rows_out, "determinant string, dependent string, exceptions bigint, shared_records bigint")


def _next_sets(columns: int, dependent: int, holds: dict[Rule, tuple[int, int]], fails: set[Rule]) -> list[tuple[int, ...]]:
    """Single columns at first, then the largest sets not decided by those already counted."""
    others = [c for c in range(columns) if c != dependent]
    held = [set(s) for s, d in holds if d == dependent]
    failed = [set(s) for s, d in fails if d == dependent]
    if not held and not failed:
        return [(c,) for c in others]
    for size in range(len(others), 1, -1):
        sets = [s for s in combinations(others, size) if not any(h <= set(s) for h in held) and not any(f >= set(s) for f in failed)]
        if sets:
            return sets
    return []


def _frequent_values(coded: DataFrame, columns: int, different: int) -> list[tuple[int, list[int]]]:
    """Columns, the best to deal rows by first, and those of their codes that may be in too
    many rows for one task."""
    names = [f"c{c}" for c in range(columns)]
    support = min(1.0, max(1 / FREQUENT, 2 * ROWS_A_PART / different))
    found = [list(codes) for codes in coded.freqItems(names, support).first()]
    rows = coded.agg(*(F.count_if(F.col(n).isin(codes)) for n, codes in zip(names, found))).first()
    return [(c, found[c]) for c in sorted(range(columns), key=lambda c: rows[c])]


class _Part:
    """Rows whose groups are numbered once for each set of columns."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows, self.n = rows, rows["n"].to_numpy()
        self.numbered: dict[tuple[int, ...], tuple[np.ndarray, np.ndarray]] = {}

    def groups(self, columns: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """A hash of the columns' codes, and the number of its group, for every row."""
        if columns not in self.numbered:
            # Codes are random, so a sum with odd factors tells sets of them apart.
            factors = np.random.default_rng(1).integers(1 << 62, size=max(columns) + 1) * 2 + 1
            codes = sum(self.rows[f"c{c}"].to_numpy() * factors[c] for c in columns)
            self.numbered[columns] = codes, np.unique(codes, return_inverse=True)[1]
        return self.numbered[columns]


class _Groups:
    """Rows grouped by a set of columns and, within, by the value of another column."""

    def __init__(self, part: _Part, rule: Rule) -> None:
        (self.held, group), (self.codes, value) = part.groups(rule[0]), part.groups((rule[1],))
        both = group * (value.max() + 1) + value
        order = np.argsort(both)
        starts = np.flatnonzero(np.diff(both[order], prepend=-1))
        self.first, self.n = order[starts], np.add.reduceat(part.n[order], starts)
        self.starts = np.flatnonzero(np.diff(group[self.first], prepend=-1))

    def counts(self) -> tuple[int, int]:
        """Exceptions and shared records."""
        sizes = np.add.reduceat(self.n, self.starts)
        return int((sizes - np.maximum.reduceat(self.n, self.starts)).sum()), int(sizes[sizes > 1].sum())


def _count(coded: DataFrame, rules: Sequence[Rule], frequent: list[tuple[int, list[int]]], different: int) -> Iterator[tuple[Rule, int, int]]:
    """Exceptions and shared records of each rule."""
    codes = dict(frequent)
    by_column: dict[int, list[int]] = {}
    for i, (held, _) in enumerate(rules):
        by_column.setdefault(next(c for c in codes if c in held), []).append(i)

    def whole(rows: pa.Table) -> pa.Table:
        part, tried = _Part(rows), by_column[rows["dealt_by"][0].as_py()]
        counts = [(i, *_Groups(part, rules[i]).counts()) for i in tried]
        return pa.table([pa.array(x, pa.int64()) for x in zip(*counts)], COUNTS)

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _gathered(batches):
            for column, tried in by_column.items():
                chosen = rows.filter(pc.is_in(rows[f"c{column}"], pa.array(codes[column], pa.int64())))
                part = _Part(chosen)
                for i in tried if len(chosen) else []:
                    groups = _Groups(part, rules[i])
                    columns = np.full(len(groups.n), i), groups.held[groups.first], groups.codes[groups.first], groups.n
                    yield from pa.table(list(columns), ["rule", "held", "value", "n"]).to_batches(10_000)

    # A row goes once to each column that deals it, unless its value there is frequent.
    part = lambda c: F.pmod(F.xxhash64(f"c{c}"), F.lit(1 + different // ROWS_A_PART))
    keys = [F.when(~F.col(f"c{c}").isin(codes[c]), F.struct(F.lit(c).alias("dealt_by"), part(c).alias("part"))) for c in by_column]
    dealt = coded.select("*", F.explode(F.array_compact(F.array(*keys))).alias("key")).select(*coded.columns, "key.*")
    counted = dealt.groupBy("dealt_by", "part").applyInArrow(whole, ", ".join(f"{c} long" for c in COUNTS))
    values = coded.mapInArrow(parts, "rule long, held long, value long, n long").groupBy("rule", "held", "value").agg(F.sum("n").alias("n"))
    groups = values.groupBy("rule", "held").agg(F.sum("n").alias("n"), F.max("n").alias("kept"))
    split = groups.select("rule", F.col("n") - F.col("kept"), F.when(F.col("n") > 1, F.col("n")).otherwise(0))
    counts = counted.union(split).groupBy("rule").agg(F.sum("exceptions").alias("exceptions"), F.sum("shared").alias("shared"))
    # One row for each rule.
    return ((rules[r.rule], r.exceptions, r.shared) for r in counts.collect())


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about ``ROWS_A_PART`` rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= ROWS_A_PART:
            yield pa.Table.from_batches(waiting)
            waiting.clear()
    if waiting:
        yield pa.Table.from_batches(waiting)
