"""Shared settings: which columns are features, label, date and id.

The risk model's preset mirrors the prepared training table: nine amount and
day-count features, then the label, then the encoded education level.  Feature
order is part of the model interface: it fixes the model's input order and the
order in which drift checks report.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Model input features, in signature order.
RISK_FEATURES = (
    "client_income",
    "credit_amount",
    "loan_annuity",
    "age_days",
    "employed_days",
    "registration_days",
    "id_days",
    "phone_change",
    "credit_bureau",
    "education_days",
)

MODEL_NAME = "risk-model"
PRODUCTION = "production"
DEPRECATED = "deprecated"
PROMOTED = "promoted_to_production"
NOT_PROMOTED = "not_promoted_to_production"

# Drift monitor defaults: ten decile bins, a deployed threshold of 0.05 and a
# minimum of 1,000 recent rows before a verdict is given.
PSI_BUCKETS = 10
PSI_SMOOTHING = 1e-6
DRIFT_THRESHOLD = 0.05
DRIFT_MIN_ROWS = 1000

HOLDOUT_FRACTION_TENTHS = 1  # the most recent tenth of the slice is the holdout
CV_FOLDS = 3


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles of a training table.

    ``features`` is ordered; ``label`` is a 0/1 integer; ``time`` is a date
    used for cutoffs and ordering; ``id`` is a unique row key used to break
    ties in time order.
    """

    features: tuple[str, ...] = RISK_FEATURES
    label: str = "label"
    time: str = "app_date"
    id: str = "row_index"
    extra: tuple[str, ...] = field(default=())

    @property
    def order(self) -> tuple[str, str]:
        return (self.time, self.id)


RISK_SPEC = FeatureSpec()


@dataclass(frozen=True)
class TreeParams:
    """Boosted-tree settings; defaults are the production training settings."""

    max_depth: int = 3
    learning_rate: float = 0.01
    n_estimators: int = 100
    subsample: float = 0.8
    colsample: float = 0.8
    seed: int = 42
    max_bins: int = 32

    def as_params(self) -> dict[str, str]:
        """Run-record form: every setting as a string."""
        return {
            "max_depth": str(self.max_depth),
            "learning_rate": str(self.learning_rate),
            "n_estimators": str(self.n_estimators),
            "subsample": str(self.subsample),
            "colsample_bytree": str(self.colsample),
            "random_state": str(self.seed),
        }
