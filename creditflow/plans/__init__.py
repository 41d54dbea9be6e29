"""Ready-to-run jobs, each a function of ``(spark, data_dir)`` returning a DataFrame:
``reports`` (marts, reports, fact checks and repairs), ``messages`` (request file,
topics and landed rows), ``loads`` (merges into the fact), ``models`` (training,
evaluation and scoring) and ``streams`` (streaming joins, scoring and merges)."""
