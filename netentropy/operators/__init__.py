"""DataFrame operators of the detection: packet tagging, bucketing, profiles, PCA, ranking."""
