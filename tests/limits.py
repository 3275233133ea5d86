"""Low size thresholds that let a few rows exercise the code paths for large files and skewed keys."""

TINY_LIMITS = {
    "loadgate.operators.graphs.TASK_LINKS": 8,
    "loadgate.operators.merge.PLAIN_REWRITE_BYTES": 0,
    "loadgate.operators.ordering.SLICE_ROWS": 2,
    "loadgate.operators.overwrites.CROWD_ROWS": 0,
    "loadgate.operators.spatial.EDGES_PER_BAND": 2,
    "loadgate.plans.table_merge.NARROWING_BYTES": 0,
    "loadgate.plans.table_merge.NARROWING_RATIO": 0,
    "loadgate.sources.archive.PART_LINES": 4,
    "loadgate.sources.delimited.PIECE_LINES": 2,
    "loadgate.sources.delimited.WHOLE_FILE_BYTES": 150,
}
