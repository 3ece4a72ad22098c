"""Summary statistics and exponential moving averages (EMAs) over array columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EMA_CHUNK_SIZE = 16


def _array_sum(values: Column, transform: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        values, F.lit(0.0), lambda acc, value: acc + transform(value.cast("double"))
    )


def _sorted_min(values: Column) -> Column:
    return F.get(values, 0)


def _sorted_max(values: Column) -> Column:
    return F.get(values, F.size(values) - 1)


def _mean(values: Column) -> Column:
    return F.try_divide(_array_sum(values, lambda value: value), F.size(values))


def _median(values: Column) -> Column:
    median_low = F.get(values, F.shiftright(F.size(values) - 1, 1)).cast("double")
    median_high = F.get(values, F.shiftright(F.size(values), 1))
    return (median_low + median_high) / 2


def _stddev(values: Column) -> Column:
    """Return the sample standard deviation, shifting by the minimum for numerical stability."""
    n, shift = F.size(values), _sorted_min(values)
    shifted_sum = _array_sum(values, lambda value: value - shift)
    shifted_sum_sq = _array_sum(values, lambda value: (value - shift) * (value - shift))
    return F.when(n > 1, F.sqrt((shifted_sum_sq - F.pow(shifted_sum, 2) / n) / (n - 1)))


# Each function expects a sorted array without nulls and returns null for an empty array.
SORTED_ARRAY_STATISTICS: dict[str, Callable[[Column], Column]] = {
    "mean": _mean,
    "median": _median,
    "std": _stddev,
    "min": _sorted_min,
    "max": _sorted_max,
}


def _initial_ema_state(spans: Sequence[int]) -> Column:
    emas = [F.lit(None).cast("double").alias(f"ema_{span}") for span in spans]
    return F.struct(F.lit(1).alias("age"), *emas)


def _update_ema_state(state: Column, value: Column, spans: Sequence[int]) -> Column:
    """Update the EMAs with one observation. A null leaves them unchanged but decays their weight."""

    def compute_next_state(age: int | Column) -> Column:
        emas = []
        for span in spans:
            name, alpha = f"ema_{span}", 2 / (span + 1)
            weight = (1 - alpha) ** age
            ema = (weight * state[name] + alpha * value) / (weight + alpha)
            emas.append(F.coalesce(ema, value).alias(name))
        return F.struct(F.lit(1).alias("age"), *emas)

    # Use a fast path with constant weights for the common case, age == 1.
    age = state["age"]
    decayed_state = state.withField("age", age + 1)
    return (
        F.when(value.isNull(), decayed_state)
        .when(age == 1, compute_next_state(1))
        .otherwise(compute_next_state(age))
    )


def final_emas(values: Column, spans: Sequence[int]) -> Column:
    """Return a struct with the final EMA of `values` in an `ema_<span>` field for each span."""
    values = values.cast("array<double>")
    return F.aggregate(
        values,
        _initial_ema_state(spans),
        lambda state, value: _update_ema_state(state, value, spans),
    )


def running_emas(values: Column, spans: Sequence[int]) -> Column:
    """Return one struct per value, containing the EMAs of the preceding values.

    Appending to an array copies it, so results are built in small chunks and flattened once.
    """

    def append_state(states: Column, value: Column) -> Column:
        last_state = F.array(F.element_at(states, -1))
        return F.concat(
            states,
            F.transform(
                last_state, lambda state: _update_ema_state(state, value, spans)
            ),
        )

    def append_chunk(state_chunks: Column, chunk: Column) -> Column:
        states = F.aggregate(
            chunk, F.slice(F.element_at(state_chunks, -1), -1, 1), append_state
        )
        return F.concat(state_chunks, F.array(F.slice(states, 2, EMA_CHUNK_SIZE)))

    def split_into_chunks(array: Column) -> Column:
        def get_chunk(start: Column) -> Column:
            indices = F.sequence(start, start + EMA_CHUNK_SIZE - 1)
            return F.transform(indices, lambda index: F.get(array, index))

        return F.transform(
            F.sequence(F.lit(0), F.size(array), F.lit(EMA_CHUNK_SIZE)), get_chunk
        )

    value_chunks = F.transform(
        F.array(values.cast("array<double>")), split_into_chunks
    )[0]
    state_chunks = F.aggregate(
        value_chunks, F.array(F.array(_initial_ema_state(spans))), append_chunk
    )
    return F.slice(F.flatten(state_chunks), 1, F.size(values))
