"""User-configurable settings for the study and vendor files. The defaults define the standard study."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from functools import partial

from factorloom.functions.dates import DATE_FORMATS
from factorloom.operators import folds, forest, imputation, linear, ranking, svr
from factorloom.operators.panel import TARGETS
from factorloom.sources.benchmark_files import BENCHMARKS
from factorloom.sources.factor_files import STANDARD_FACTORS, FactorLayout

# Each model function takes input rows, folds and feature names, and returns the scored test rows.
MODELS = {
    "ols": linear.forecast_linear,
    "forest": forest.forecast_forest,
    "svr": svr.forecast_svr,
}
HOLDOUT_MODELS = MODELS | {
    "svr": partial(svr.forecast_svr, settings=svr.HOLDOUT_SVR_SETTINGS)
}
IMPUTERS = {
    "exact": imputation.impute,
    "within_month": partial(imputation.impute, within_month=True),
    "approximate": partial(
        imputation.impute, approximation=imputation.DEFAULT_APPROXIMATION
    ),
}


def _setting_field(default, description: str, choices=None):
    return field(
        default=default,
        metadata={"meaning": description, "choices": choices and tuple(choices)},
    )


@dataclass(frozen=True)
class FileSettings:
    """Format options for parsing vendor files."""

    factors: tuple[str, ...] = _setting_field(
        STANDARD_FACTORS, "header names of the factors in factor files"
    )
    benchmarks: tuple[str, ...] = _setting_field(
        BENCHMARKS, "header names of the benchmarks in benchmark text files"
    )
    date_formats: tuple[str, ...] = _setting_field(
        DATE_FORMATS, "formats of factor and return dates, tried in order"
    )
    quoted: bool = _setting_field(
        False, "whether fields of factor and return files may stand in double quotes"
    )

    def __post_init__(self):
        for name, setting in self.__dataclass_fields__.items():
            value = getattr(self, name)
            choices = setting.metadata["choices"]
            if choices and value not in choices:
                raise ValueError(
                    f"{name} must be one of {', '.join(choices)}, not {value!r}"
                )
            if type(value) is not type(setting.default):
                raise ValueError(
                    f"{name} must be a {type(setting.default).__name__}, not {value!r}"
                )
        FactorLayout(self.factors, self.date_formats)

    @property
    def layout(self) -> FactorLayout:
        return FactorLayout(self.factors, self.date_formats, self.quoted)


@dataclass(frozen=True)
class StudySettings(FileSettings):
    """Settings shared by all strategies for preprocessing, train/test splits and portfolio construction."""

    target: str = _setting_field(
        "ret_score",
        "the score to forecast, where no named strategy has its own",
        TARGETS,
    )
    filling: str = _setting_field(
        "exact", "how missing factors are filled from the nearest rows", IMPUTERS
    )
    holdout_start: date = _setting_field(
        folds.HOLDOUT_STARTS[0], "first day of the hold-out split's training"
    )
    holdout_months: int = _setting_field(
        folds.HOLDOUT_MONTHS, "month ends from that day to the test month"
    )
    start: date = _setting_field(
        folds.STUDY_START, "walk-forward training starts strictly after this day"
    )
    end: date = _setting_field(
        folds.STUDY_END, "walk-forward training starts strictly before this day"
    )
    cutoff: int = _setting_field(
        ranking.CUTOFF, "stocks above this percentile are held"
    )
    return_lag: int = _setting_field(
        0, "months from a pick to the return that it earns"
    )

    def __post_init__(self):
        super().__post_init__()
        if self.start >= self.end:
            raise ValueError(f"start ({self.start}) must come before end ({self.end})")
        if self.holdout_months < 1 or self.return_lag < 0 or not 0 <= self.cutoff < 100:
            raise ValueError(
                "holdout_months must be at least 1, return_lag at least 0, and cutoff from 0 to 99"
            )


@dataclass(frozen=True)
class Experiment(StudySettings):
    """Settings for a study with a single target and model."""

    model: str = _setting_field("ols", "the kind of model", MODELS)


STANDARD_FILES = FileSettings()
STANDARD_STUDY = StudySettings()
STANDARD_EXPERIMENT = Experiment()
