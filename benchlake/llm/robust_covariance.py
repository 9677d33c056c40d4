"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using only DataFrame functions.

A cohort's estimate is the mean and covariance of the fixed-fraction subset of its rows with the smallest covariance
determinant. The search runs concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) from two deterministic
initializations, then reweights the result. Each step scans all rows and aggregates their moments into narrow distance
bins, so a cohort of any size shrinks to a few hundred rows before the shuffle. The estimates stay in a DataFrame.

Features are the columns x0, x1, ...; an estimate consists of the means m<i> and the Cholesky factor c<i>_<j>.
"""

import math
from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, row_number

from benchlake.operators.frames import union_all
from benchlake.operators.joins import salted_join
from benchlake.session import stage, stage_with_cleanup, stage_and_count

SUPPORT_FRACTION = 0.6
REWEIGHTED_SHARE = 0.975

# The search has converged once a C-step reduces the log determinant by less than this.
_TOLERANCE = 0.05
_BINS_PER_E_FOLD = 32


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    terms = (
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in count()
    )
    return sum(takewhile(bool, terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


class RobustCovariance:
    """Per-cohort MCD estimator with diagonal regularization.

    `noise_floors` holds one standard deviation per feature, added to every estimate as independent noise. It keeps
    the covariance invertible when a feature is nearly constant, and sets the scale of negligible differences.
    """

    def __init__(self, noise_floors: Sequence[float]):
        self.floors = noise_floors
        self.axes = range(len(noise_floors))
        self.cells = [(i, j) for i in self.axes for j in range(i + 1)]
        self.moments = {"n": "1d", **{f"s{i}": f"x{i}" for i in self.axes}}
        self.moments |= {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self.cells}

    def _estimates(
        self, moment_sums: DataFrame, fraction: float, *extra_columns: str
    ) -> DataFrame:
        """Compute estimates from the moments of the central `fraction` of rows, with a Gaussian consistency factor."""
        n_features = len(self.floors)
        correction = (
            fraction
            / chi_square_cdf(chi_square_quantile(fraction, n_features), n_features + 2)
            if fraction < 1
            else 1
        )
        columns = [f"s{i} / n AS m{i}" for i in self.axes]
        for i, j in self.cells:
            cross_terms = "".join(f" - c{i}_{k} * c{j}_{k}" for k in range(j))
            residual = f"{correction}d * (s{i}_{j} / n - m{i} * m{j}){cross_terms}"
            entry = (
                f"sqrt({residual} + {self.floors[i] ** 2}d)"
                if i == j
                else f"({residual}) / c{j}_{j}"
            )
            columns.append(f"{entry} AS c{i}_{j}")
        log_determinant = (
            f"2 * ln({' * '.join(f'c{i}_{i}' for i in self.axes)}) AS log_determinant"
        )
        return moment_sums.selectExpr(
            "cohort", *extra_columns, *columns, log_determinant
        )

    def with_distances(
        self, points: DataFrame, estimates: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `points` to their cohort's estimates and add the squared Mahalanobis distance as `squared_distance`."""
        cross_terms = [
            "".join(f" - c{i}_{j} * z{j}" for j in range(i)) for i in self.axes
        ]
        whitened = [
            f"(x{i} - m{i}{cross_terms[i]}) / c{i}_{i} AS z{i}" for i in self.axes
        ]
        sum_of_squares = " + ".join(f"z{i} * z{i}" for i in self.axes)
        joined = salted_join(
            points, estimates, ["cohort"], [f"x{i}" for i in self.axes], how
        )
        return joined.selectExpr(
            "*", *whitened, f"{sum_of_squares} AS squared_distance"
        )

    def _sums(self, points: DataFrame, *keys: str) -> DataFrame:
        return points.groupBy(*keys).agg(
            *(expr(f"sum({term}) AS {name}") for name, term in self.moments.items())
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates: the sample mean and covariance, and the medians (quantized to bound memory)."""
        grid_steps = [floor / 10 for floor in self.floors]
        medians = (
            expr(f"median(rint(x{i} / {step}d)) * {step}d AS x{i}")
            for i, step in enumerate(grid_steps)
        )
        centres = points.groupBy("cohort").agg(*medians)
        combined = union_all(
            [
                points.selectExpr("*", "'mean' AS start"),
                centres.selectExpr("*", "'median' AS start"),
            ]
        )
        estimates = self._estimates(self._sums(combined, "cohort", "start"), 1, "start")
        return estimates.withColumn("log_determinant", lit(math.inf))

    def _concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step: re-estimate from the nearest rows, giving the boundary bin a fractional weight."""
        binned = self.with_distances(points, estimates).selectExpr(
            "*",
            "log_determinant AS previous",
            f"floor({_BINS_PER_E_FOLD} * log1p(squared_distance)) AS bin",
        )
        window = Window.partitionBy("cohort", "start")
        rows_needed = (
            SUPPORT_FRACTION * F.sum("n").over(window)
            - F.sum("n").over(window.orderBy("bin"))
            + col("n")
        )
        bin_sums = self._sums(binned, "cohort", "start", "previous", "bin")
        nearest = bin_sums.withColumn(
            "part", least(rows_needed / col("n"), lit(1.0))
        ).where("part > 0")
        moment_sums = nearest.groupBy("cohort", "start", "previous").agg(
            *(expr(f"sum(part * {name}) AS {name}") for name in self.moments)
        )
        updated = self._estimates(moment_sums, SUPPORT_FRACTION, "start", "previous")
        return updated.withColumn(
            "improving", expr(f"previous - log_determinant > {_TOLERANCE}")
        ).drop("previous")

    def _smallest_determinants(self, points: DataFrame) -> DataFrame:
        estimates = stage(self._starts(points))
        improving_count = True
        steps = []
        while improving_count:
            step, improving_count = stage_and_count(
                self._concentrate(points, estimates), "improving"
            )
            steps.append(step)
            estimates = step.where("improving")
        by_determinant = Window.partitionBy("cohort").orderBy(
            F.round("log_determinant", 9), "start"
        )
        converged = union_all(steps).where("NOT improving")
        return converged.withColumn("place", row_number().over(by_determinant)).where(
            "place = 1"
        )

    def _reweight(self, points: DataFrame, raw_estimates: DataFrame) -> DataFrame:
        threshold = chi_square_quantile(REWEIGHTED_SHARE, len(self.floors))
        inliers = self.with_distances(points, raw_estimates).where(
            col("squared_distance") <= threshold
        )
        return self._estimates(self._sums(inliers, "cohort"), REWEIGHTED_SHARE)

    def fit(self, points: DataFrame) -> DataFrame:
        """Return the reweighted MCD estimate for each cohort in `points` (cohort, x0, x1, ...)."""
        return stage_with_cleanup(
            lambda: self._reweight(points, self._smallest_determinants(points))
        )
