"""The recurrent network: forward pass, gradients, store round trip, scoring."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from cyclewise.plans import sequences as sequence_jobs


def test_latest_windows_are_scored_once_per_engine(spark, small):
    scored = sequence_jobs.score_sequences(spark, small)
    windows = sequence_jobs.latest_window(spark, small).where(F.col("n_steps") == 30)
    assert scored.count() == windows.count() == scored.select("unit_number").distinct().count()
    ranked = sequence_jobs.maintenance_priorities(spark, small).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    scores = [r["risk_score"] for r in ranked]
    assert scores == sorted(scores, reverse=True)
