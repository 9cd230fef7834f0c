"""Settings for training runs and alert decisions."""

from collections.abc import Collection
from dataclasses import dataclass, fields
from pathlib import Path

SEED = 42
SPLIT_MODES = ("temporal", "stratified")
BALANCE_STRATEGIES = ("none", "class_weight", "undersample", "smote", "adasyn")
THRESHOLD_STRATEGIES = ("default", "f1", "f2", "recall", "cost")
CLASSIFIERS = ("logistic", "forest", "extra_trees", "boosting", "subsampled_boosting")
NOVELTY_MODELS = ("novelty_forest", "novelty_distance", "novelty_kernel")
STANDARD_REPORTS = ("profile", "curves", "cross_validation", "drift", "explanations")
REPORTS = (*STANDARD_REPORTS, "balancing")


def require_choice(description: str, value: str, choices: Collection[str]) -> None:
    """Raise ``ValueError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ValueError(
            f"unknown {description} {value!r}; choose from {', '.join(choices)}"
        )


@dataclass(frozen=True)
class DecisionRule:
    """Alert threshold selection strategy and the costs of alerts and false negatives.

    ``review_cost`` is the cost per alert; ``fn_factor`` is the loss per unit of missed fraud amount.
    """

    strategy: str = "cost"
    review_cost: float = 5.0
    fn_factor: float = 1.0
    recall_target: float = 0.8

    def __post_init__(self) -> None:
        require_choice("threshold strategy", self.strategy, THRESHOLD_STRATEGIES)


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a training run.

    ``test_size`` is a fraction of all rows, ``val_size`` a fraction of the remainder. ``balance_ratio`` is the
    target ratio of fraudulent to legitimate rows after resampling.
    """

    split_mode: str = "temporal"
    test_size: float = 0.25
    val_size: float = 0.2
    models: tuple[str, ...] = ("logistic", "forest", "extra_trees", "boosting")
    novelty_models: tuple[str, ...] = ("novelty_forest", "novelty_distance")
    ensemble_size: int = 3
    balance_strategy: str = "class_weight"
    balance_ratio: float = 1.0
    threshold_strategy: str = DecisionRule.strategy
    review_cost: float = DecisionRule.review_cost
    fn_factor: float = DecisionRule.fn_factor
    recall_target: float = DecisionRule.recall_target
    n_bootstrap: int = 300
    cv_folds: int = 4
    reports: tuple[str, ...] = STANDARD_REPORTS
    seed: int = SEED

    def __post_init__(self) -> None:
        require_choice("split mode", self.split_mode, SPLIT_MODES)
        require_choice("balancing strategy", self.balance_strategy, BALANCE_STRATEGIES)
        require_choice(
            "threshold strategy", self.threshold_strategy, THRESHOLD_STRATEGIES
        )
        for name in self.models:
            require_choice("model", name, CLASSIFIERS)
        for name in self.novelty_models:
            require_choice("novelty model", name, NOVELTY_MODELS)
        for name in self.reports:
            require_choice("report", name, REPORTS)
        if not self.models:
            raise ValueError("choose at least one model")
        if not (0 < self.test_size < 1 and 0 < self.val_size < 1):
            raise ValueError("test_size and val_size must lie between 0 and 1")
        if (
            min(self.ensemble_size, self.balance_ratio, self.n_bootstrap, self.cv_folds)
            <= 0
        ):
            raise ValueError(
                "ensemble_size, balance_ratio, n_bootstrap and cv_folds must be positive"
            )

    @property
    def decision_rule(self) -> DecisionRule:
        return DecisionRule(
            self.threshold_strategy,
            self.review_cost,
            self.fn_factor,
            self.recall_target,
        )


def load_settings(path: str | None = None, **overrides) -> RunSettings:
    """Load run settings. Non-None keyword arguments override the YAML file, which overrides the defaults."""
    config = _read_yaml(path) if path else {}
    config |= {name: value for name, value in overrides.items() if value is not None}
    for name in config:
        require_choice("setting", name, [field.name for field in fields(RunSettings)])
    return RunSettings(
        **{name: tuple(v) if isinstance(v, list) else v for name, v in config.items()}
    )


def _read_yaml(path: str) -> dict:
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "reading a settings file needs the PyYAML package"
        ) from error
    return yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
