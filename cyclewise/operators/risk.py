"""Risk grading of RUL predictions: fuzzy memberships, rules, centroid, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.functions import fuzzy as Z


def fuzzy_memberships(preds: DataFrame, rul: str = "predicted_rul", unc: str = "uncertainty",
                      keep=("prediction_id",)) -> DataFrame:
    """Six membership degrees per prediction."""
    deg = Z.memberships(F.col(rul), F.col(unc))
    return preds.select(*keep, *[c.alias(n) for n, c in deg.items()])


def fuzzy_rule_strengths(preds: DataFrame, rul: str = "predicted_rul", unc: str = "uncertainty",
                         keep=("prediction_id",)) -> DataFrame:
    """Activation of every risk and action term per prediction."""
    deg = Z.memberships(F.col(rul), F.col(unc))
    bound = F.struct(*[c.alias(n) for n, c in deg.items()])
    acts = Z.bind(bound, lambda d: F.struct(*[c.alias(n) for n, c in Z.activations({k: d[k] for k in deg}).items()]))
    names = [f"risk_{t}" for t in Z.RISK_TERMS] + [f"action_{t}" for t in Z.ACTION_TERMS]
    return preds.select(*keep, acts.alias("_acts")).select(*keep, *[F.col("_acts")[n].alias(n) for n in names])


def classify_risk(preds: DataFrame, rul: str = "predicted_rul", unc: str = "uncertainty") -> DataFrame:
    """Add fuzzy scores, labels and a recommendation to a prediction table.

    ``uncertainty`` is replaced by its defaulted value (0.2 when missing);
    ``predicted_rul`` is kept as given.
    """
    graded = preds.withColumn("_grade", Z.grade(F.col(rul), F.col(unc)))
    out = graded.withColumns(
        {
            unc: Z.uncertainty_default(F.col(unc)),
            "risk_level": F.col("_grade.risk_level"),
            "maintenance_action": F.col("_grade.maintenance_action"),
            "risk_label": F.col("_grade.risk_label"),
            "action_label": F.col("_grade.action_label"),
        }
    ).drop("_grade")
    return out.withColumn("recommendation", Z.recommendation(F.col("risk_label")))


def classify_threshold(preds: DataFrame, rul: str = "predicted_rul") -> DataFrame:
    """Add crisp-band labels and scores, the fallback when fuzzy grading is off."""
    cols = Z.threshold_columns(F.col(rul))
    out = preds.withColumns(cols)
    return out.withColumn("recommendation", Z.recommendation(F.col("risk_label")))


def with_risk_score(df: DataFrame, label: str = "risk_label") -> DataFrame:
    """Add the display rank of the risk label."""
    return df.withColumn("risk_score", Z.risk_score(F.col(label)))


CLASSIFIED_COLUMNS = [
    "prediction_id", "unit_number", "predicted_rul", "uncertainty", "risk_level",
    "maintenance_action", "risk_label", "action_label", "recommendation",
]
