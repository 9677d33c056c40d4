"""Index into the Cartesian product of a row's arrays without materializing it.

Positions are 1-based and in row-major order: the last axis varies fastest.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, expr, lit, nullifzero, size


def _size_product_sql(axes: Sequence[str]) -> str:
    return " * ".join(["1L", *(f"size({axis})" for axis in axes)])


def grid_size(axes: Sequence[str]) -> Column:
    """Return the size of the Cartesian product of `axes`."""
    return expr(_size_product_sql(axes))


def grid_point(axes: Sequence[str], position: str) -> dict[str, Column]:
    """Return the value of each axis for the combination at `position`."""
    return {
        axis: expr(
            f"{axis}[int(({position} - 1) div ({_size_product_sql(axes[index + 1 :])}) % size({axis}))]"
        )
        for index, axis in enumerate(axes)
    }


def grid_position(point: Mapping[str, Column]) -> Column:
    """Return the position of a combination of axis values, or null if it isn't in the grid."""
    offset = lit(0)
    for axis, element in point.items():
        offset = offset * size(axis) + nullifzero(array_position(axis, element)) - 1
    return offset + 1
