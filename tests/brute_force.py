"""Brute-force reference implementations of the jobs, operating on lists of dictionaries."""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache

import numpy as np

from reqsift.settings import (
    ClassifierSettings,
    FeatureSettings,
    LexicalSettings,
    TextSettings,
)


@cache
def terms(text: str, settings: TextSettings = TextSettings()) -> Counter:
    min_n, max_n = settings.ngram_range

    def build_ngrams(tokens):
        sizes = range(min_n, max_n + 1)
        return [
            tokens[start : start + size]
            for size in sizes
            for start in range(len(tokens) - size + 1)
        ]

    if settings.analyzer == "word":
        return Counter(map(" ".join, build_ngrams(re.findall(r"\w\w+", text.lower()))))
    if settings.analyzer == "char":
        return Counter(build_ngrams(re.sub(r"\s\s+", " ", text.lower())))
    padded_words = (f" {word} " for word in text.lower().split())
    return Counter(
        term for word in padded_words for term in build_ngrams(word) or [word]
    )


def lexical(
    url: str, body: str, settings: LexicalSettings = LexicalSettings()
) -> dict[str, float]:
    text = f"{url} {body}".strip()
    window = text[: settings.entropy_window]
    length = len(text) or 1
    special_counts = [text.count(substring) for substring in settings.special_strings]
    keyword_counts = [
        len(re.findall(keyword.lower(), text.lower())) for keyword in settings.keywords
    ]
    return {
        "url_length": len(url),
        "body_length": len(body),
        "request_length": len(text),
        "special_char_count": sum(special_counts),
        "special_char_ratio": sum(special_counts) / length,
        "parameter_count": len(re.findall("[=&]", text)),
        "unique_special_char_count": sum(map(bool, special_counts)),
        "digit_count": sum(map(str.isdigit, text)),
        "digit_ratio": sum(map(str.isdigit, text)) / length,
        "uppercase_ratio": sum(map(str.isupper, text)) / length,
        "suspicious_keyword_count": sum(keyword_counts),
        "entropy": sum(n * math.log2(len(window) / n) for n in Counter(window).values())
        / (len(window) or 1),
    }


class ReferenceModel:
    """Reference feature encoder and logistic regression objective for a training set."""

    def __init__(
        self, rows, features=FeatureSettings(), classifier=ClassifierSettings()
    ):
        self.features = features
        self.classifier = classifier
        doc_freq, term_freq = Counter(), Counter()
        for row in rows:
            term_counts = terms(row["raw_request"], features.text)
            doc_freq.update(term_counts.keys())
            term_freq.update(term_counts)
        candidates = (
            term for term in doc_freq if doc_freq[term] >= features.text.min_requests
        )
        vocabulary = sorted(candidates, key=lambda t: (-term_freq[t], t))[
            : features.text.max_terms
        ]
        self.idf = {
            t: math.log((1 + len(rows)) / (1 + doc_freq[t])) + 1 for t in vocabulary
        }
        lexical_rows = [
            lexical(row["url"], row["body"]) for row in rows if features.use_lexical
        ]
        self.scales = {
            name: max(row[name] for row in lexical_rows) or 1
            for name in next(iter(lexical_rows), ())
        }
        self.names = sorted({name for row in rows for name in self.values(row)})
        self.matrix = self.encode(rows)
        self.labels = np.array([row["true_label"] for row in rows])
        weight_presets = {
            "balanced": len(rows) / 2 / np.bincount(self.labels),
            "none": (1, 1),
        }
        class_weights = weight_presets.get(
            classifier.class_weight, classifier.class_weight
        )
        self.weights = classifier.c_value * np.take(class_weights, self.labels)
        is_feature = np.array(self.names) != "intercept"
        self.penalized = (is_feature | classifier.penalize_intercept).astype(float)

    def values(self, row) -> dict[str, float]:
        term_counts = terms(row["raw_request"], self.features.text)
        tfidf = {
            term: n * self.idf[term]
            for term, n in term_counts.items()
            if term in self.idf
        }
        norm = math.hypot(*tfidf.values())
        lexical_features = lexical(row["url"], row["body"]) if self.scales else {}
        return {
            **{
                f"numeric__{name}": value / self.scales[name]
                for name, value in lexical_features.items()
            },
            **{f"tfidf__{term}": weight / norm for term, weight in tfidf.items()},
            f"categorical__method_{row['method']}": 1.0,
            "intercept": 1.0,
        }

    def encode(self, rows) -> np.ndarray:
        feature_index = {name: index for index, name in enumerate(self.names)}
        matrix = np.zeros((len(rows), len(feature_index)))
        for vector, values in zip(matrix, map(self.values, rows)):
            known_features = values.keys() & feature_index.keys()
            vector[[feature_index[name] for name in known_features]] = [
                values[name] for name in known_features
            ]
        return matrix

    def objective(self, coef: np.ndarray) -> float:
        loss = self.weights @ np.logaddexp(
            0, (1 - 2 * self.labels) * (self.matrix @ coef)
        )
        penalties = {"l1": np.abs(coef), "l2": coef**2 / 2, "none": 0 * coef}
        return loss + self.penalized @ penalties[self.classifier.penalty]

    def loss_gradient(self, coef: np.ndarray) -> np.ndarray:
        return self.weights * (sigmoid(self.matrix @ coef) - self.labels) @ self.matrix

    def optimum(self) -> np.ndarray:
        """Solve for the L2-regularized coefficients to high precision using Newton's method."""
        coef = np.zeros(len(self.names))
        while (
            np.abs(gradient := self.loss_gradient(coef) + self.penalized * coef).max()
            > 1e-8
        ):
            scores = sigmoid(self.matrix @ coef)
            hessian = (
                self.matrix.T * (self.weights * scores * (1 - scores)) @ self.matrix
            )
            coef -= np.linalg.solve(hessian + np.diag(self.penalized), gradient)
        return coef

    def l1_lower_bound(self, coef: np.ndarray) -> float:
        """Return a lower bound on the L1-regularized objective, derived from convex duality."""
        errors = np.abs(sigmoid(self.matrix @ coef) - self.labels)
        errors /= max(np.abs(self.loss_gradient(coef)).max(), 1)
        return -self.weights @ (
            errors * np.log(errors) + (1 - errors) * np.log1p(-errors)
        )

    def best_scores(self, rows) -> np.ndarray:
        return sigmoid((self.encode(rows) * self.optimum()).sum(axis=1))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    pairwise_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.sign(pairwise_diffs).mean() + 1) / 2


def metrics(rows, scores: np.ndarray) -> dict[str, float]:
    labels = np.array([row["true_label"] for row in rows])
    predictions = scores > 0.5
    true_positives = labels @ predictions
    class_masks = ((labels == 0, ~predictions), (labels == 1, predictions))
    f1_scores = [
        2 * np.sum(y_true & y_pred) / (y_true.sum() + y_pred.sum())
        for y_true, y_pred in class_masks
    ]
    return {
        "accuracy": np.mean(labels == predictions),
        "precision": true_positives / max(predictions.sum(), 1),
        "recall": true_positives / labels.sum(),
        "f1": 2 * true_positives / (labels.sum() + predictions.sum()),
        "f1_macro": np.mean(f1_scores),
        "f1_weighted": np.average(f1_scores, weights=np.bincount(labels)),
        "matthews_corrcoef": (
            np.corrcoef(labels, predictions)[0, 1] if predictions.std() else 0.0
        ),
        "balanced_accuracy": (
            predictions[labels == 1].mean() + 1 - predictions[labels == 0].mean()
        )
        / 2,
        "roc_auc": roc_auc(labels, scores),
        "average_precision": np.mean(
            [labels[scores >= s].mean() for s in scores[labels == 1]]
        ),
        "neg_log_loss": np.log(np.where(labels, scores, 1 - scores)).mean(),
    }
