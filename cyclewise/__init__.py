"""cyclewise: remaining-useful-life analytics for machine fleets on Apache Spark.

The library turns per-engine sensor histories into remaining-useful-life
labels, rolling features and model windows, scores them with a stored
recurrent model, grades the risk with a fuzzy classifier, and reports on the
fleet. Every operator is a DataFrame transformation; the jobs in
``cyclewise.plans`` wire them to tables read from a folder of Parquet files.
"""

__all__ = ["columns", "session"]
