"""Rolling statistics and exponential moving averages (EMAs) over a sorted partition's batches.

The arithmetic mirrors `add_rolling` and `add_emas` step by step, so both implementations produce
the same model features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def with_trailing(
    batches: Iterator[pa.RecordBatch],
    target: str,
    windows: Sequence[int],
    statistics: Sequence[str],
    spans: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Yield the rows where `_kept` is true, appending rolling statistic columns and then EMAs.

    `_before` is the number of preceding rows in the same series. Only the longest window's values
    and the EMA states are carried over between batches.
    """
    max_window = max(windows, default=0)
    carryover = []
    ema_states = [_EmaState(span) for span in spans]
    for batch in batches:
        batch_values = batch[target]
        preceding_counts = batch["_before"].to_numpy()
        output_indices = np.flatnonzero(batch["_kept"].to_numpy(zero_copy_only=False))
        # The leading null is a sentinel for window positions before the start of a series.
        values = pa.concat_arrays(
            [pa.nulls(1, batch_values.type), *carryover, batch_values]
        )
        lags = np.arange(max_window, 0, -1)[:, None]
        lag_indices = np.where(
            lags <= preceding_counts[output_indices],
            len(values) - len(batch_values) + output_indices - lags,
            0,
        )
        features = {}
        for size in windows:
            with np.errstate(all="ignore"):
                window_stats = _compute_window_stats(values, lag_indices[-size:])
            features |= {
                f"rolling_{name}_{size}": window_stats[name] for name in statistics
            }
        float_values = np.where(
            batch_values.is_null(), None, _to_float_array(batch_values)
        ).tolist()
        for span, ema_state in zip(spans, ema_states, strict=True):
            features[f"ema_{span}"] = ema_state.before_each(
                float_values, preceding_counts.tolist()
            ).take(output_indices)
        rows = batch.take(output_indices)
        carryover = [values.slice(max(len(values) - max_window, 0))]
        yield pa.record_batch(
            [*rows.columns, *features.values()], [*rows.column_names, *features]
        )


class _EmaState:
    """Running EMA state. A null leaves the average unchanged but decays its weight."""

    def __init__(self, span: int):
        self.rate = 2 / (span + 1)
        self.level = None
        self.age = 1

    def before_each(
        self, values: list[float | None], preceding_counts: list[int]
    ) -> pa.Array:
        alpha = self.rate
        ema = self.level
        age = self.age
        decay = 1 - self.rate
        emas = []
        for value, has_history in zip(values, preceding_counts, strict=True):
            emas.append(ema := ema if has_history else None)
            if value is None:
                age += 1
            elif ema is None:
                ema, age = value, 1
            else:
                weight = decay if age == 1 else decay**age
                ema = (weight * ema + alpha * value) / (weight + alpha)
                age = 1
        self.level, self.age = ema, age
        return pa.array(emas, pa.float64())


def _to_float_array(values: pa.Array) -> np.ndarray:
    """Convert to a float64 NumPy array, filling nulls with 0."""
    return values.cast(pa.float64(), safe=False).fill_null(0.0).to_numpy()


def _compute_window_stats(values: pa.Array, windows: np.ndarray) -> dict[str, pa.Array]:
    """Compute statistics per window. Each column of `windows` indexes `values`, oldest first."""
    float_values = _to_float_array(values)
    valid_mask = values.is_valid().to_numpy(zero_copy_only=False)
    n, total, mean, sum_sq_dev = np.zeros((4, windows.shape[1]))
    for indices in windows:
        value = float_values.take(indices)
        is_valid = valid_mask.take(indices)
        n += is_valid
        total += value
        delta = np.where(is_valid, value - mean, 0.0)
        mean_delta = delta / np.maximum(n, 1.0)
        mean += mean_delta
        sum_sq_dev += delta * (delta - mean_delta)

    # Sort ranks instead of values to keep min and max exact for any data type. Nulls rank last.
    order = pc.sort_indices(values).to_numpy().astype(np.intp)
    ranks = np.argsort(order).astype(np.int32).take(windows).T.copy()
    ranks.sort()
    window_ids = np.arange(len(n))
    last_valid = np.maximum(n.astype(np.intp) - 1, 0)
    min_idx, median_low_idx, median_high_idx, max_idx = (
        order[ranks[window_ids, k]]
        for k in (0, last_valid // 2, (last_valid + 1) // 2, last_valid)
    )
    return {
        "mean": pa.array(total / n, mask=n == 0),
        "median": pa.array(
            (float_values[median_low_idx] + float_values[median_high_idx]) / 2,
            mask=n == 0,
        ),
        "std": pa.array(np.sqrt(sum_sq_dev / (n - 1)), mask=n < 2),
        "min": values.take(min_idx),
        "max": values.take(max_idx),
    }
