"""Model inputs in manifest order.

A manifest fixes the model's inputs, so aligned rows are built straight from
the wide feature row: each manifest name becomes one column expression (a
numeric feature, a one-hot test on a rank slot, or 0 for a name nothing
provides) and the expressions are packed into one array in manifest order.
This avoids materialising every one-hot column and keeps the schema static.

Scaling bounds are fitted with one global aggregate (partial per task) over
the rows that define them, the way a min-max scaler is fitted; the resulting
pair of numbers per input is applied as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators.encoding import split_one_hot_name
from flowlens.schema import FEATURES, SLOTS


def input_value(name: str) -> Column:
    """Value of one model input on a wide row with the 33 features and ten slots.

    Missing numbers become 0; a one-hot name is 1 when its slot holds the
    value; a name that nothing provides is 0.
    """
    if name in FEATURES:
        v = F.col(name).cast("double")
        return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)
    slot, value = split_one_hot_name(name)
    if slot is not None:
        return (F.col(slot) == F.lit(value)).cast("double")
    return F.lit(0.0)


def provided(name: str) -> bool:
    """Whether ``name`` is a numeric feature or a one-hot slot name."""
    return name in FEATURES or split_one_hot_name(name)[0] is not None


def aligned_values(names: list[str]) -> Column:
    """Unscaled inputs in manifest order, as ``array<double>``."""
    return F.array(*[input_value(n) for n in names]) if names else F.array().cast("array<double>")


@dataclass(frozen=True)
class Bounds:
    """Per-input minimum and maximum of a fitted min-max scaler."""

    names: tuple[str, ...]
    lo: tuple[float, ...]
    hi: tuple[float, ...]

    def scaled(self, name: str) -> Column:
        i = self.names.index(name)
        lo, hi = self.lo[i], self.hi[i]
        if lo is None or hi is None or hi == lo:
            return F.lit(0.0)
        return (input_value(name) - F.lit(lo)) / F.lit(hi - lo)

    def vector(self, names: list[str]) -> Column:
        """Scaled inputs in manifest order, as ``array<double>``."""
        return F.array(*[self.scaled(n) for n in names]) if names else F.array().cast("array<double>")


def fit_bounds(sources: list[DataFrame], names: list[str]) -> Bounds:
    """Fit min-max bounds of each input over the union of ``sources``.

    Each source is a wide row set. Inputs are exploded to ``(position,
    value)`` rows and reduced with one grouped aggregate (partial per task,
    one group per input), which keeps the plan small however many inputs a
    manifest lists; only one row per input comes back.
    """
    unique = list(dict.fromkeys(names))
    values = F.posexplode(F.array(*[input_value(n) for n in unique]))
    union = None
    for df in sources:
        part = df.select(values.alias("j", "x"))
        union = part if union is None else union.unionByName(part)
    rows = {r.j: r for r in union.groupBy("j").agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect()}
    lo = tuple(rows[j].lo if j in rows else None for j in range(len(unique)))
    hi = tuple(rows[j].hi if j in rows else None for j in range(len(unique)))
    return Bounds(tuple(unique), lo, hi)


def to_float_vector(values: Column) -> Column:
    """Each value converted to the nearest 32-bit float."""
    return values.cast("array<float>")
