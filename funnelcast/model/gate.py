"""Quality gate that requires a minimum ROC-AUC before a model is promoted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from funnelcast.errors import QualityGateError

MIN_ROC_AUC = 0.65


def verdict(roc_auc: Column, min_roc_auc: float = MIN_ROC_AUC) -> Column:
    return (
        when(roc_auc.isNull(), "missing")
        .when(roc_auc < min_roc_auc, "below_gate")
        .otherwise("passed")
    )


def passes(roc_auc: float | None, min_roc_auc: float = MIN_ROC_AUC) -> bool:
    return roc_auc is not None and roc_auc >= min_roc_auc


def require_passed(roc_auc: float | None, min_roc_auc: float = MIN_ROC_AUC) -> None:
    if not passes(roc_auc, min_roc_auc):
        actual = "missing" if roc_auc is None else f"{roc_auc:.4f}"
        raise QualityGateError(
            f"The model needs a test ROC-AUC of at least {min_roc_auc}, but it is {actual}"
        )
