"""Incremental maintenance of the staged tables and the purchase fact from
arriving batches or a file stream, with exactly-once, restartable progress."""
