"""Feature preparation: indicators, scaling, vocabularies, one-hot, splits.

Fitting a feature step (levels, means, a vocabulary) is a small aggregate;
applying it is a column expression with the fitted values inlined, or a
join against the vocabulary table.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.operators.reports import levels_of


def dummies(df: DataFrame, cols: list[str], drop_first: bool = True) -> DataFrame:
    """Replace each categorical column with ``col_level`` 0/1 indicators.

    Levels are the sorted non-null values; with ``drop_first`` the first is
    dropped.  A null value gives zeros in every indicator.
    """
    out = df
    found_all = levels_of(df, cols)
    for c in cols:
        found = found_all[c]
        keep = found[1:] if drop_first else found
        out = out.withColumns({f"{c}_{v}": F.col(c).cast("string").eqNullSafe(F.lit(v)).cast("int") for v in keep}).drop(c)
    return out


def standardize(df: DataFrame, cols: list[str], ddof: int = 0) -> DataFrame:
    """Z-scores with the population (``ddof=0``) or sample (``ddof=1``) deviation."""
    sd = F.stddev_pop if ddof == 0 else F.stddev_samp
    row = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), sd(c).alias(f"s_{c}"))]).first()
    return df.withColumns({
        c: F.try_divide(F.col(c) - F.lit(row[f"m_{c}"]), F.lit(row[f"s_{c}"])) for c in cols})


def fit_vocab(df: DataFrame, col: str, name: str = "airport", index: str = "idx") -> DataFrame:
    """Alphabetical 0-based index of the distinct non-null values of ``col``.

    Sorted in binary (code point) order.  The distinct values are few, so
    the ranking window runs over a small table.
    """
    distinct = df.where(F.col(col).isNotNull()).select(F.col(col).alias(name)).distinct()
    w = Window.orderBy(F.col(name).cast("binary"))
    return distinct.select(name, (F.row_number().over(w) - 1).cast("int").alias(index))


def collect_vocab(vocab: DataFrame, name: str = "airport", index: str = "idx") -> list[str]:
    """Vocabulary codes in index order."""
    return [r[name] for r in vocab.orderBy(index).collect()]


def one_hot(c: Column, codes: list[str]) -> Column:
    """Full-width indicator array: 1 at the code's index, zeros when unknown."""
    lookup = F.create_map(*[x for i, v in enumerate(codes) for x in (F.lit(v), F.lit(i))])
    pos = F.try_element_at(lookup, c)
    return F.transform(F.sequence(F.lit(0), F.lit(len(codes) - 1)),
                       lambda i: F.when(pos.isNotNull() & (i == pos), F.lit(1)).otherwise(F.lit(0)))


def monomials(width: int, degree: int) -> list[tuple[int, ...]]:
    """Index tuples of all products of 1..degree entries (with repetition).

    Ordered by length, then lexicographically; no constant term.
    """
    return [t for d in range(1, degree + 1) for t in combinations_with_replacement(range(width), d)]


def polynomial(x: Column, width: int, degree: int) -> Column:
    """Expand an array column of ``width`` doubles into its monomials, in the order of :func:`monomials`.

    The products of each length are made from those one shorter, by array functions, so the plan stays small however many
    terms there are.
    """
    def once(value: Column, function) -> Column:
        """``function`` of a value that is computed once."""
        return F.transform(F.array(value), function)[0]

    def extended(entries: Column, shorter: Column, length: int) -> Column:
        # An entry goes before all shorter products that begin with itself or a later entry: the last ones.
        count = math.comb(width + length - 2, length - 1)
        begins = F.array(*[F.lit(count - math.comb(width - i + length - 2, length - 1) + 1) for i in range(width)])
        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.transform(
            F.slice(shorter, begins[i], F.lit(count)), lambda y: entries[i] * y)))

    def with_longer(entries: Column, products: Column, length: int) -> Column:
        if length == degree:
            return products
        return once(extended(entries, products, length + 1),
                    lambda longer: F.concat(products, with_longer(entries, longer, length + 1)))

    return once(x, lambda entries: with_longer(entries, entries, 1))


def split_random(df: DataFrame, key: list[str], fraction: float = 0.3, seed: int = 0,
                 name: str = "set", labels: tuple[str, str] = ("fit", "validation")) -> DataFrame:
    """Reproducible split: a row goes to the second set when the hash of its
    key and the seed falls below ``fraction``.

    The decision depends only on the key and seed, never on partitioning or
    row order, so reruns give identical sets.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    u = (F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30))
    return df.withColumn(name, F.when(u < fraction, F.lit(labels[1])).otherwise(F.lit(labels[0])))
