"""Scalar column functions: time parsing, reporting periods, elapsed time,
net amounts and histogram bins.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from valuecast.functions.amounts import exact_sum, net_amount
from valuecast.functions.bins import (bin_index_edges, log2_bin_index,
                                      uniform_bin_index)
from valuecast.functions.periods import PERIOD_SCALES, time_bucket
from valuecast.functions.timeparse import parse_utc_timestamp
from valuecast.functions.elapsed import elapsed_days, elapsed_seconds

__all__ = [
    "exact_sum", "net_amount", "bin_index_edges", "log2_bin_index",
    "uniform_bin_index", "PERIOD_SCALES", "time_bucket",
    "parse_utc_timestamp", "elapsed_days", "elapsed_seconds",
]
