"""Array kernels that run inside tasks, on bounded-size chunks partitioned and shuffled by Spark."""
