"""User-configurable experiment settings and their defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any, TypeVar

# Characters that injection payloads use to break out of their context.
SPECIAL_CHARACTERS = ("'", '"', "<", ">", ";", "(", ")", "=", "%")

# Fragments typical of SQL injection and cross-site scripting.
SUSPICIOUS_KEYWORDS = (
    "select",
    "union",
    "insert",
    "update",
    "delete",
    "drop",
    "sleep",
    "benchmark",
    "script",
    "iframe",
    "<img",
    "onerror",
    "onload",
)

# Lexical features to build histograms for, with their bin counts.
HISTOGRAM_BINS = (
    ("request_length", 60),
    ("url_length", 60),
    ("body_length", 60),
    ("special_char_count", 60),
    ("special_char_ratio", 50),
    ("parameter_count", 40),
    ("unique_special_char_count", 30),
    ("digit_ratio", 50),
    ("uppercase_ratio", 50),
    ("suspicious_keyword_count", 40),
    ("entropy", 60),
)

ANALYZERS = ("char_wb", "char", "word")
PENALTIES = ("l2", "l1", "none")
SEARCH_METRICS = (
    "accuracy",
    "precision",
    "recall",
    "f1",
    "f1_macro",
    "f1_weighted",
    "balanced_accuracy",
    "matthews_corrcoef",
    "roc_auc",
    "average_precision",
    "neg_log_loss",
)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class CleaningSettings:
    """Settings for cleaning raw requests.

    An empty ``duplicate_key`` disables deduplication. With ``strict_labels``, an invalid
    label fails the job after the row has been quarantined.
    """

    label_column: str = "classification"
    duplicate_key: tuple[str, ...] = ("url", "content", "classification")
    strict_labels: bool = False

    def __post_init__(self) -> None:
        _require(
            isinstance(self.duplicate_key, tuple | list),
            "duplicate_key must list columns",
        )


@dataclass(frozen=True)
class SamplingSettings:
    """Downsampling and train/test split settings. Omit ``sample_size`` to skip downsampling."""

    sample_size: int | None = None
    test_share: float = 0.2
    stratify: bool = True
    seed: int = 42

    def __post_init__(self) -> None:
        _require(0 < self.test_share < 1, "test_share must lie between 0 and 1")
        _require((self.sample_size or 0) >= 0, "sample_size must not be negative")


@dataclass(frozen=True)
class LexicalSettings:
    """Settings for lexical feature extraction.

    ``special_strings`` are literal and case-sensitive. ``keywords`` are regular
    expressions; both patterns and text are lowercased before matching. Entropy is computed
    over the first ``entropy_window`` code points.
    """

    special_strings: tuple[str, ...] = SPECIAL_CHARACTERS
    keywords: tuple[str, ...] = SUSPICIOUS_KEYWORDS
    entropy_window: int = 2048

    def __post_init__(self) -> None:
        _require(
            all(self.special_strings), "special_strings must not hold an empty string"
        )
        _require(all(self.keywords), "keywords must not hold an empty pattern")
        _require(self.entropy_window > 0, "entropy_window must be positive")


@dataclass(frozen=True)
class TextSettings:
    """Settings for tokenization and vocabulary selection.

    ``char_wb`` extracts character n-grams within space-padded words, ``char`` extracts them
    across the whole text and ``word`` extracts word n-grams. ``min_requests`` is the minimum
    document frequency; ``max_terms=None`` keeps every term that meets it.
    """

    analyzer: str = "char_wb"
    ngram_range: tuple[int, int] = (3, 5)
    min_requests: int = 10
    max_terms: int | None = 300

    def __post_init__(self) -> None:
        min_n, max_n = self.ngram_range
        _require(self.analyzer in ANALYZERS, f"analyzer must be one of {ANALYZERS}")
        _require(1 <= min_n <= max_n, "ngram_range must be positive and ascending")
        _require(self.min_requests >= 1, "min_requests must be at least 1")
        _require(
            self.max_terms is None or self.max_terms > 0, "max_terms must be positive"
        )


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for model features: term weights, HTTP method and optional lexical features."""

    text: TextSettings = TextSettings()
    lexical: LexicalSettings = LexicalSettings()
    use_lexical: bool = False


@dataclass(frozen=True)
class ClassifierSettings:
    """Settings for a logistic regression minimizing ``penalty + c_value * weighted log loss``.

    ``class_weight`` is ``balanced``, ``none`` or a (benign, attack) pair of weights.
    A fit converges when the next step's expected relative improvement is below ``tolerance``
    and the coefficients barely change. Otherwise it stops with a warning at ``max_iterations``.
    """

    c_value: float = 1.0
    penalty: str = "l2"
    class_weight: str | tuple[float, float] = "balanced"
    penalize_intercept: bool = True
    max_iterations: int = 200
    tolerance: float = 1e-10

    def __post_init__(self) -> None:
        _require(self.c_value > 0, "c_value must be positive")
        _require(self.penalty in PENALTIES, f"penalty must be one of {PENALTIES}")
        _require(self.max_iterations > 0, "max_iterations must be positive")
        _require(0 < self.tolerance < 1, "tolerance must lie between 0 and 1")
        weights = self.class_weight
        _require(
            weights in ("balanced", "none")
            or (isinstance(weights, tuple) and len(weights) == 2 and min(weights) > 0),
            "class_weight must be 'balanced', 'none' or two positive weights",
        )


@dataclass(frozen=True)
class SearchSettings:
    """Settings for tuning the regularization parameter by cross-validation."""

    c_values: tuple[float, ...] = (0.1, 1.0, 10.0)
    folds: int = 5
    metrics: tuple[str, ...] = ("accuracy", "f1", "roc_auc")
    select_by: str = "roc_auc"

    def __post_init__(self) -> None:
        for name, values in (("c_values", self.c_values), ("metrics", self.metrics)):
            _require(
                0 < len(values) == len(set(values)), f"{name} must list distinct values"
            )
        _require(min(self.c_values) > 0, "c_values must be positive")
        _require(self.folds >= 2, "folds must be at least 2")
        _require(
            set(self.metrics) <= set(SEARCH_METRICS),
            f"metrics must be in {SEARCH_METRICS}",
        )
        _require(self.select_by in self.metrics, "select_by must be one of metrics")


@dataclass(frozen=True)
class ReportSettings:
    """Size limits and bin counts for experiment reports."""

    raw_sample_size: int = 10_000
    exported_coefficients: int = 25
    charted_coefficients: int = 15
    histogram_bins: tuple[tuple[str, int], ...] = HISTOGRAM_BINS
    score_bins: int = 30

    def __post_init__(self) -> None:
        sizes = (
            self.raw_sample_size,
            self.exported_coefficients,
            self.charted_coefficients,
        )
        bins = (self.score_bins, *dict(self.histogram_bins).values())
        _require(
            min(*sizes, *bins) > 0, "report sizes and numbers of bins must be positive"
        )


@dataclass(frozen=True)
class ExperimentSettings:
    """The full configuration that, with the input data, determines an experiment's results."""

    cleaning: CleaningSettings = CleaningSettings()
    sampling: SamplingSettings = SamplingSettings()
    features: FeatureSettings = FeatureSettings()
    classifier: ClassifierSettings = ClassifierSettings()
    search: SearchSettings = SearchSettings()
    reports: ReportSettings = ReportSettings()


Settings = TypeVar("Settings")


def override(settings: Settings, overrides: Mapping[str, Any]) -> Settings:
    """Return a copy of any settings object with nested, JSON-style overrides applied."""
    class_name = type(settings).__name__
    _require(
        isinstance(overrides, Mapping),
        f"{class_name} takes named settings, not {overrides!r}",
    )
    unknown_keys = sorted(set(overrides) - {field.name for field in fields(settings)})
    _require(not unknown_keys, f"{class_name} has no setting {', '.join(unknown_keys)}")
    updates = {}
    for name, value in overrides.items():
        current = getattr(settings, name)
        if is_dataclass(current):
            updates[name] = override(current, value)
        else:
            expects_bool = isinstance(current, bool)
            _require(
                expects_bool == isinstance(value, bool), f"{name} cannot be {value!r}"
            )
            updates[name] = _lists_to_tuples(value)
    try:
        return replace(settings, **updates)
    except TypeError as exc:
        raise ValueError(
            f"{class_name} got a value of the wrong type in {overrides}"
        ) from exc


def _lists_to_tuples(value: Any) -> Any:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
