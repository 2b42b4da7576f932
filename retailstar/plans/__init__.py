"""The jobs: each takes (spark, source_folder) and returns a DataFrame.

star: the full load and its dimensions; steps: single load steps; incremental:
upserts and batch-ordered loads; quality: data-quality reports; sales, customers,
reports: analyses; approx: approximate answers; models: learned segments, churn
and forecast; refresh: every report written to its own folder.
"""
