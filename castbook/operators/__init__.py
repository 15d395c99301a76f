"""DataFrame-to-DataFrame building blocks: counts, cast lists, leaderboards,
monitoring, approximate statistics, the co-star graph and year imputation."""
