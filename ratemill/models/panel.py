"""Vectorised evaluation of a recurrence over many series within a task."""

from collections.abc import Callable
from copy import copy
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from ratemill.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_VALUES_PER_PANEL = 400_000


def panel_udf(kernel: Callable[..., pa.Array], result_type: str, **options) -> Callable:
    """Create an Arrow UDF that applies `kernel(panel, **options)` to a column of series arrays.

    Spark sizes batches by row count, but a kernel holds dozens of arrays with one element per
    value. Each batch is therefore split into panels of bounded size to limit memory use.
    """

    def apply_kernel(lists: pa.Array) -> pa.Array:
        panel_ids = np.cumsum(lists.value_lengths().to_numpy()) // _VALUES_PER_PANEL
        boundaries = [0, *(np.flatnonzero(np.diff(panel_ids)) + 1), len(lists)]
        return pa.concat_arrays(
            [kernel(Panel(lists[a:b]), **options) for a, b in pairwise(boundaries)]
        )

    return arrow_udf(apply_kernel, result_type)


class Panel:
    """Variable-length series packed in time-major order without padding.

    Series are indexed from longest to shortest, so those still active at a time step always form a
    prefix. `steps` holds each step's slice of `values` and its number of active series. Nulls are
    stored as NaN.
    """

    def __init__(self, lists: pa.ListArray):
        lengths = lists.value_lengths().to_numpy()
        self.size = len(lengths)
        self._number = np.argsort(np.argsort(-lengths, kind="stable"))
        self._offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)

        step = np.arange(self._offsets[-1]) - np.repeat(self._offsets[:-1], lengths)
        widths = np.bincount(step)
        starts = np.cumsum(widths) - widths
        series = np.repeat(self._number, lengths)
        self._place = starts[step] + series

        self.steps = _step_slices(widths)
        self.series = np.empty_like(series)
        self.series[self._place] = series
        self.values = np.empty(len(series))
        self.values[self._place] = lists.flatten().to_numpy(zero_copy_only=False)

    def only(self, series: np.ndarray) -> tuple["Panel", np.ndarray]:
        """Return a compute-only sub-panel of `series` and its values' positions in this panel.

        `series` must be sorted in ascending order.
        """
        index_map = np.full(self.size, -1)
        index_map[series] = np.arange(len(series))
        (positions,) = np.nonzero(index_map[self.series] >= 0)
        subset = copy(self)
        subset.size, subset.series = len(series), index_map[self.series[positions]]
        subset.values = self.values[positions]
        widths = np.diff(
            positions.searchsorted([step.stop for step, _ in self.steps]), prepend=0
        )
        subset.steps = _step_slices(widths[widths > 0])
        return subset, positions

    def total(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of `values` for each series."""
        return np.bincount(self.series, values, self.size)

    def as_lists(self, values: np.ndarray) -> pa.ListArray:
        """Convert per-value results to a list array with the shape and order of the input."""
        return pa.ListArray.from_arrays(self._offsets, values[self._place])

    def as_column(self, values: np.ndarray) -> pa.Array:
        """Convert per-series results to an Arrow array in input order."""
        return pa.array(values[self._number])


def _step_slices(widths: np.ndarray) -> list[tuple[slice, int]]:
    stops = np.cumsum(widths).tolist()
    return [
        (slice(stop - width, stop), width)
        for stop, width in zip(stops, widths.tolist())
    ]
