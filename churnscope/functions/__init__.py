"""Column-level helpers: dates, codes, rounding, buckets and quantiles."""

from churnscope.functions.codes import encode_category, segment_of
from churnscope.functions.dates import full_years, parse_compact_date
from churnscope.functions.numeric import bucket_index, flag, percentage, range_edges, ratio, round2
from churnscope.functions.stats import exact_z, tabled_z

__all__ = [
    "encode_category",
    "segment_of",
    "full_years",
    "parse_compact_date",
    "bucket_index",
    "flag",
    "percentage",
    "range_edges",
    "ratio",
    "round2",
    "exact_z",
    "tabled_z",
]
