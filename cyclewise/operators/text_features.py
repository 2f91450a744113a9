"""Model features straight from raw sensor text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.columns import CYCLE, UNIT
from cyclewise.operators import layout as L
from cyclewise.operators.features import FEATURES, MAX_RUL, feature_rows
from cyclewise.operators.readings import current_readings
from cyclewise.sources import sensor_text as st


def features_from_lines(lines: DataFrame, names=FEATURES, max_rul: int = MAX_RUL) -> DataFrame:
    """One row per file, unit and cycle with the split, the model inputs and the RUL.

    Unit numbers are local to a file, so an engine is named by both. The last
    line of a cycle counts. Test engines with a truth are labelled from it,
    all others from their last cycle. Lines whose unit or cycle is no 32-bit
    number belong to no engine.
    """
    engine = lambda file: F.concat(file, F.lit(":"), "unit_number").alias(UNIT)
    parsed = st.parse_sensor_lines(lines).where(F.col(UNIT).isNotNull() & F.col(CYCLE).isNotNull())
    keyed = parsed.withColumns({UNIT: engine("file_name"), "reading_id": F.col("line_no"), "received_at": F.lit(0)})
    truth = st.read_rul_truth(lines).where("true_rul IS NOT NULL").select(engine("test_file"), "true_rul")
    rows = feature_rows(current_readings(keyed), max_rul, truth, names).where(~F.col(L.HALO))
    return rows.select(
        F.regexp_extract(UNIT, r"(?s)^(.*):", 1).alias("file_name"),
        F.substring_index(UNIT, ":", -1).cast("int").alias(UNIT),
        CYCLE, "split", "features", "RUL",
    )
