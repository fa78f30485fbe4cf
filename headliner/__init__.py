"""headliner: offline news-recommendation retrieval and evaluation on Spark.

The library turns raw article catalogs and click logs (a text "mind" format and
a typed "ebnerd" format) into one schema, splits impressions by time, builds
user features, retrieves and reranks articles with BM25 and vector similarity,
and measures the rankings with accuracy and beyond-accuracy metrics, audience
slices and bootstrap intervals.  Every step is a DataFrame-in, DataFrame-out
function so that Catalyst plans the whole job.
"""

from headliner.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
