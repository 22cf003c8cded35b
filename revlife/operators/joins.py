"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a checked side may have and still be broadcast.
MAX_BROADCAST_ROWS = 1_000_000


_held: ContextVar[list[DataFrame] | None] = ContextVar("held", default=None)


@contextmanager
def released_joins() -> Iterator[None]:
    """Release the sides that :func:`join_checked` cached within the block at its end.

    Use it around work that ends with a write, such as one micro-batch; a
    stream would otherwise fill the executors with sides it no longer needs.
    """
    held: list[DataFrame] = []
    token = _held.set(held)
    try:
        yield
    finally:
        _held.reset(token)
        for side in held:
            side.unpersist()


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is small.

    ``small`` is cached and counted first; beyond ``max_rows`` rows the join
    is a shuffle join instead. Use it where the side's size depends on the
    input, such as the pages touched by one micro-batch.
    """
    small = small.cache()
    if (held := _held.get()) is not None:
        held.append(small)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
