"""Schema-generic ``DataFrame -> DataFrame`` operators.

Each operator is written so that it keeps working when one key holds a large
share of the rows: keyed reductions use aggregates (which combine on the map
side before the shuffle) rather than windows over a key, and global orderings
are computed with range partitioning plus per-partition offsets instead of a
window without a partition.
"""
