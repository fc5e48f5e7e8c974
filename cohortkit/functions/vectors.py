"""Vectors stored as ``array<double>`` and the distances k-means needs.

The helpers take column names and return one SQL expression each, so building a plan costs
one call into the JVM per expression however many lambdas it holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.text import COMMA, DECIMAL_TEXT, split_fields


def _q(name: str) -> str:
    """A column name quoted for SQL, with dotted struct paths kept as paths."""
    return ".".join(f"`{part}`" for part in name.split("."))


def comma_fields(line: Column | str) -> Column:
    """Every comma-separated field of a line, trailing empty ones included."""
    return split_fields(line, COMMA)


def is_decimal_vector(fields: Column) -> Column:
    """True when every field is ASCII decimal text with a finite value."""
    return F.forall(
        fields,
        lambda f: f.rlike(DECIMAL_TEXT) & (F.abs(f.try_cast("double")) < F.lit(float("inf"))),
    )


def to_vector(fields: Column) -> Column:
    """Fields as ``array<double>`` (call only on fields that pass ``is_decimal_vector``)."""
    return F.transform(fields, lambda f: f.try_cast("double"))


def sq_dist_sql(a: str, b: str) -> str:
    """SQL for the squared Euclidean distance: the sum of ``(a_i - b_i)^2`` in index order."""
    return f"aggregate(zip_with({a}, {b}, (x, y) -> (x - y) * (x - y)), 0D, (acc, v) -> acc + v)"


def nearest(features: str, centers: str) -> Column:
    """The nearest of ``centers`` (array of struct<cluster_id, center, ...>) to ``features``.

    Returns struct<sq_dist, cluster_id>; the least squared distance wins and a tie goes to the
    lowest cluster_id, because structs compare field by field.
    """
    d = sq_dist_sql(_q(features), "c.center")
    return F.expr(
        f"array_min(transform({_q(centers)}, c -> named_struct('sq_dist', {d}, 'cluster_id', c.cluster_id)))"
    )


def distances(features: str, centers: str) -> Column:
    """Every center's ``struct<cluster_id, sq_dist>`` for ``features``, in array order."""
    d = sq_dist_sql(_q(features), "c.center")
    return F.expr(f"transform({_q(centers)}, c -> named_struct('cluster_id', c.cluster_id, 'sq_dist', {d}))")


def moved_sql(new: str, old: str, tol: float = 0.0) -> str:
    """SQL: true when some coordinate moved by more than ``tol`` (exact inequality when 0)."""
    if tol == 0.0:
        return f"exists(zip_with({new}, {old}, (x, y) -> x != y), m -> m)"
    return f"exists(zip_with({new}, {old}, (x, y) -> abs(x - y) > {float(tol)!r}D), m -> m)"


def vector_text(v: str, sep: str = COMMA) -> Column:
    """A vector as delimited text, each coordinate printed as Spark prints a double."""
    return F.expr(f"array_join(transform({_q(v)}, x -> cast(x as string)), '{sep}')")
