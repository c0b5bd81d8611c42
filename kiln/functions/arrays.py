"""Array column functions for scores and small dense vectors: rescaling, affine maps, activations, arg-max.

All are JVM-side higher-order expressions; each intermediate array is
computed once and passed in, not recomputed inside a lambda.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def rescale(arr: Column, divisor: float) -> Column:
    """Every element divided by a constant (for example bytes / 255)."""
    return F.transform(arr, lambda x: x / F.lit(float(divisor)))


def dot(a: Column, b: Column) -> Column:
    """Inner product of two equal-length arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def affine(x: Column, weights: Sequence[Sequence[float]], bias: Sequence[float]) -> Column:
    """``W x + b`` for a fixed weight matrix given row by row (one output per row)."""
    outs = []
    for row, b in zip(weights, bias):
        w = F.array(*[F.lit(float(v)) for v in row])
        outs.append(dot(w, x) + F.lit(float(b)))
    return F.array(*outs)


def relu(arr: Column) -> Column:
    return F.transform(arr, lambda x: F.greatest(x, F.lit(0.0)))


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def softmax(arr: Column) -> Column:
    """Softmax with the maximum subtracted before ``exp``; the result sums to 1."""
    m = F.array_max(arr)
    shifted = F.transform(arr, lambda x: F.exp(x - m))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(shifted, lambda x: x / total)


def argmax(arr: Column) -> Column:
    """0-based position of the first maximum."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def reshape(arr: Column, width: int) -> Column:
    """A flat array as rows of ``width`` elements (the last row may be short)."""
    n = F.size(arr)
    return F.transform(F.sequence(F.lit(0), F.ceil(n / width).cast("int") - 1), lambda i: F.slice(arr, i * width + 1, width))
