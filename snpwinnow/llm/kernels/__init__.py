"""Compute kernels for the text operators, run inside a task on batches of bounded size."""
