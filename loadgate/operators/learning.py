"""Lightweight models that help repair rejected uploads.

Training is count-based, so each model is a table built by aggregation and applied with joins.
The models are deterministic: the same input gives the same results under any partitioning.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadgate.functions.sqltext import is_finite, literal, matches, is_in
from loadgate.operators.joins import join_aggregates

# Fixed-point scale for weights and log-likelihoods, so that their sums don't depend on order.
UNIT = 1_000_000
# Additive smoothing for every (role, feature) pair, measured in training columns.
FEATURE_SMOOTHING = 1e-4

_PLAIN_NUMBER = "[+-]?[0-9]{1,15}(?:[.][0-9]*+)?"


def _array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _argmax_class(classes: Sequence[str], scores: str) -> str:
    index = f"int(array_position({scores}, array_max({scores})))"
    return f"element_at({_array(map(literal, classes))}, {index})"


def cell_features(cell: str) -> str:
    """Build a SQL expression for the feature array of a cleaned cell.

    Numbers are described by their decimal places and approximate magnitude. Other text is
    described by its character classes and, if it is a single word, by the word itself.
    """
    decimals = f"least(length({cell}) - length(substring_index({cell}, '.', 1)), 4)"
    magnitude = (
        f"int(rint(if(startswith({cell}, '-'), -4, 4) * log2(1 + abs(double({cell})))))"
    )
    has_digit = f"{cell} RLIKE '[0-9]'"
    has_space = f"contains({cell}, ' ')"
    char_classes = f"concat('kinds ', int({has_digit}), int({has_space}), int({cell} RLIKE '[A-Z]'))"
    return (
        f"CASE WHEN {cell} IS NULL THEN array('blank') WHEN {matches(cell, _PLAIN_NUMBER)} "
        f"THEN array(concat('decimals ', {decimals}), concat('size ', {magnitude})) "
        f"ELSE array({char_classes}, if({has_digit} OR {has_space}, 'mixed', concat('word ', {cell}))) END"
    )


def count_cell_features(cells: DataFrame, column_key: Sequence[str]) -> DataFrame:
    """Count the cells with each feature (``trait``) in each file column (``column_key``)."""
    features = cells.selectExpr(
        *column_key, f"explode({cell_features('cell')}) AS trait"
    )
    return features.groupBy(*column_key, "trait").agg(expr("count(*) AS cells"))


class ColumnRoleClassifier:
    """Naive Bayes classifier that predicts a column's role from its cell features.

    Training columns are weighted equally, so that one very large file can't dominate the model.
    """

    def __init__(
        self, feature_counts: DataFrame, column_key: Sequence[str], roles: Sequence[str]
    ):
        """Train on the output of ``count_cell_features`` for columns labeled with a ``role``."""
        self._column = column_key
        labeled = feature_counts.filter(is_in("role", roles))
        column_totals = labeled.groupBy(*column_key).agg(
            expr("sum(cells) AS all_cells")
        )
        weights = join_aggregates(
            labeled, column_totals, column_key, "inner"
        ).selectExpr("role", "trait", f"ceil(cells / all_cells * {UNIT}) AS weight")
        role_totals = dict(weights.groupBy("role").sum("weight").collect())
        # Without training data, all roles are equally likely.
        self._roles = sorted(role_totals or roles)
        log_likelihoods = (
            f"bigint({UNIT} * ln((sum(if(role = {literal(role)}, weight, 0)) "
            f"+ {FEATURE_SMOOTHING * UNIT}d) / {role_totals.get(role, UNIT)})) AS score_{i}"
            for i, role in enumerate(self._roles)
        )
        self._scores = weights.groupBy("trait").agg(*map(expr, log_likelihoods))

    def predict(self, feature_counts: DataFrame) -> DataFrame:
        """Return each column's ``predicted_role``, ignoring features not seen in training."""
        score_sums = (
            f"coalesce(sum(cells * score_{i}), 0)" for i in range(len(self._roles))
        )
        return (
            join_aggregates(feature_counts, self._scores, ["trait"])
            .groupBy(*self._column)
            .agg(expr(f"{_array(score_sums)} AS scores"))
            .selectExpr(
                *self._column,
                f"{_argmax_class(self._roles, 'scores')} AS predicted_role",
            )
        )


@dataclass(frozen=True)
class FeatureGroup:
    """Columns to group class counts by, with the prior's weight in rows as ``inertia``."""

    columns: tuple[str, ...]
    inertia: float


def count_classes(
    df: DataFrame, label: str, classes: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Count each class per combination of features. Training needs only these counts."""
    conditions = (f"{label} = {literal(name)}" for name in classes)
    counts = (
        expr(f"count_if({condition}) AS count_{i}")
        for i, condition in enumerate(conditions)
    )
    return df.filter(is_in(label, classes)).groupBy(*features).agg(*counts)


def suggest_class(
    df: DataFrame,
    counts: DataFrame,
    classes: Sequence[str],
    feature_groups: Sequence[FeatureGroup],
) -> DataFrame:
    """Add the ``suggested`` class and its ``confidence``, using the output of ``count_classes``.

    The estimate starts from the class priors and is refined by each feature group in turn,
    weighted by its matching training rows. Null and unseen values back off to the coarser estimate.
    """
    count_cols = [f"count_{i}" for i in range(len(classes))]
    prob_cols = [f"share_{i}" for i in range(len(classes))]
    sums = [
        expr(f"coalesce(sum({count_col}), 0) AS {count_col}")
        for count_col in count_cols
    ]
    class_totals = counts.agg(*sums).first()
    priors = (
        f"{(count + 1) / (sum(class_totals) + len(classes))!r}d"
        for count in class_totals
    )
    df = df.selectExpr("*", *map("{} AS {}".format, priors, prob_cols))
    for group in feature_groups:
        group_counts = (
            counts.dropna(subset=list(group.columns)).groupBy(*group.columns).agg(*sums)
        )
        weight = f"({' + '.join(count_cols)} + {group.inertia}d)"
        posteriors = {
            prob_col: expr(
                f"coalesce(({count_col} + {group.inertia}d * {prob_col}) / {weight}, {prob_col})"
            )
            for count_col, prob_col in zip(count_cols, prob_cols, strict=True)
        }
        df = (
            join_aggregates(df, group_counts, group.columns)
            .withColumns(posteriors)
            .drop(*count_cols)
        )
    probs = _array(prob_cols)
    prediction = (
        f"{_argmax_class(classes, probs)} AS suggested",
        f"array_max({probs}) AS confidence",
    )
    return df.selectExpr("*", *prediction).drop(*prob_cols)


@dataclass(frozen=True)
class LinearFit:
    """A least-squares linear fit. ``spread`` is its root mean squared error (RMSE)."""

    intercept: float
    slope: float
    spread: float

    def at(self, x: str) -> str:
        return f"({self.intercept!r}d + {self.slope!r}d * {x})"


def fit_linear_regression(df: DataFrame, x: str, y: str) -> LinearFit | None:
    """Regress ``y`` on ``x`` where both are finite. Return None unless ``x`` varies."""
    points = df.selectExpr(f"double({x}) AS x", f"double({y}) AS y")
    points = points.filter(f"{is_finite('x')} AND {is_finite('y')}")
    x_varies, intercept, slope = points.selectExpr(
        "min(x) < max(x)", "regr_intercept(y, x)", "regr_slope(y, x)"
    ).first()
    if not x_varies:
        return None
    # Use a second pass: subtracting sums of squares causes catastrophic cancellation on close fits.
    residual = f"y - {LinearFit(intercept, slope, 0.0).at('x')}"
    return LinearFit(
        intercept, slope, points.selectExpr(f"sqrt(avg(pow({residual}, 2)))").first()[0]
    )


def flag_outliers(
    df: DataFrame, fit: LinearFit | None, x: str, y: str, rmse_factor: float
) -> DataFrame:
    """Add the ``expected`` value and an ``implausible`` flag for ``y``; both null without a fit."""
    expected, threshold = (
        (fit.at(x), rmse_factor * fit.spread) if fit else ("double(NULL)", 0.0)
    )
    return df.selectExpr(
        "*",
        f"{expected} AS expected",
        f"abs(double({y}) - {expected}) > {threshold!r}d AS implausible",
    )
