"""DataFrame -> DataFrame operators: dedup, snapshot diffs, statistics and text analytics."""
