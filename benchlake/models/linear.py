"""Generalized linear models over a run's hardware, workload and settings.

MLlib fits the coefficients shared by all workloads. Per-workload corrections are then fitted from grouped aggregates
of the residuals. The corrections stay in a DataFrame regardless of the number of workloads, so scoring is a join
and one SQL expression.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, lit, transform, when, zip_with

from benchlake.functions.settings import KERNEL_COLUMNS
from benchlake.operators.frames import create_literal_df, repartition_across_cores
from benchlake.operators.joins import salted_join
from benchlake.session import materialize, stage
from benchlake.sources.snapshots import publish, read_current


def _centered_log_sql(expr: str, baseline: int) -> str:
    """Return SQL for the log transform of `expr` centered on `baseline`, which is also used to impute nulls."""
    return f"ln((greatest(coalesce({expr}, {baseline}), 0) + 1D) / {baseline + 1})"


_BASE_FEATURES = {
    "throughput": _centered_log_sql("least(max_tput_mbps, provisioned_tput_mbps)", 150),
    "iops": _centered_log_sql("least(max_iops, provisioned_iops)", 15_000),
    "burst": _centered_log_sql("least(max_tput_mbps, burst_tput_mbps)", 150),
    "disk_size": _centered_log_sql("size_gb", 256),
    "cpus": _centered_log_sql("ncpu", 8),
    "memory": _centered_log_sql("memory_gib", 32),
    "nr_requests": _centered_log_sql("kernel_nr_requests", 128),
    "max_sectors": _centered_log_sql("kernel_max_sectors_kb", 256),
    "read_ahead": _centered_log_sql("kernel_read_ahead_kb", 256),
    "queue_depth": _centered_log_sql("kernel_queue_depth", 64),
    "write_throttle": "double(kernel_wbt_lat_usec > 0)",
    "rotational": "double(kernel_rotational > 0)",
    "mq_deadline": "double(kernel_io_scheduler = 'mq-deadline')",
    "bfq": "double(kernel_io_scheduler = 'bfq')",
}

# Size settings have an optimum that depends on device speed, so they get quadratic and IOPS interaction terms.
_SIZE_FEATURES = ("nr_requests", "max_sectors", "read_ahead", "queue_depth")
TERMS = {
    "constant": "1D",
    **_BASE_FEATURES,
    **{f"{name}_squared": f"pow({_BASE_FEATURES[name]}, 2)" for name in _SIZE_FEATURES},
    **{
        f"{name}_by_iops": f"{_BASE_FEATURES[name]} * {_BASE_FEATURES['iops']}"
        for name in _SIZE_FEATURES
    },
}

# Terms whose coefficients can vary by workload.
WORKLOAD_TERMS = ("constant", "disk_size", "read_ahead", "queue_depth", "bfq")

# Workloads differ far more in intercept than in slope, so the intercept's regularization is weaker by this factor.
LEVEL_FREEDOM = 20

# Number of alternating fits of the shared model and the corrections; later iterations separate their effects.
BACKFIT_ITERATIONS = 2

_SALT_COLUMNS = ("max_iops", "size_gb", *KERNEL_COLUMNS)
_CORRECTION_SCHEMA = "workload_id bigint, correction array<double>"
_CORRECTION_SQL = (
    "nvl("
    + " + ".join(
        f"correction[{i}] * {TERMS[term]}" for i, term in enumerate(WORKLOAD_TERMS)
    )
    + ", 0)"
)


class Family(NamedTuple):
    """A GLM family: its MLlib name, plus SQL for the inverse link of `value` and the per-row loss curvature."""

    name: str
    mean: str
    curvature: str


GAUSSIAN = Family("gaussian", "value", "1D")
# Average the expected and observed variance so a Newton step can't overshoot on unexpected failures.
BINOMIAL = Family(
    "binomial", "1 / (1 + exp(-value))", "(mean + label * (1 - 2 * mean)) / 2"
)


def _feature_vector(terms: Iterable[str]) -> Column:
    return array_to_vector(F.expr(f"array({', '.join(TERMS[term] for term in terms)})"))


def _solve_linear_system(augmented_matrix: Column, size: int) -> Column:
    """Solve a positive definite system, given as an augmented matrix, by Gauss-Jordan elimination."""

    def eliminate(rows: Column, pivot: Column) -> Column:
        def reduce_row(row: Column, row_index: Column) -> Column:
            factor = when(row_index == pivot, 0).otherwise(
                row[pivot] / rows[pivot][pivot]
            )
            return zip_with(
                row,
                rows[pivot],
                lambda entry, pivot_entry: entry - factor * pivot_entry,
            )

        return transform(rows, reduce_row)

    diagonal = aggregate(
        lit(list(range(size))), augmented_matrix.cast("array<array<double>>"), eliminate
    )
    return transform(diagonal, lambda row, row_index: row[size] / row[row_index])


@dataclass(frozen=True)
class LinearModel:
    """A linear model with `shared` coefficients for `TERMS` and per-workload `corrections` for `WORKLOAD_TERMS`."""

    shared: Mapping[str, float]
    corrections: DataFrame

    @classmethod
    def fit(
        cls, examples: DataFrame, family: Family, penalty: float, prior_strength: float
    ) -> Self:
        """Fit on `examples` with `label` and `weight` columns. Empty input produces an all-zero model.

        `penalty` is the L2 penalty on the shared coefficients; `prior_strength` shrinks the corrections toward 0.
        """
        examples = materialize(repartition_across_cores(examples))
        model = cls(
            {}, create_literal_df(examples.sparkSession, [], _CORRECTION_SCHEMA)
        )
        if examples.isEmpty():
            return model
        # Drop zero-variance terms: they make the system singular, so MLlib would only approximate the solution.
        stats = examples.select(
            Summarizer.metrics("min", "max").summary(_feature_vector(TERMS))
        ).first()[0]
        terms = [
            term
            for term, low, high in zip(TERMS, stats.min, stats.max, strict=True)
            if low < high
        ]
        features = _feature_vector(terms or ["constant"]).alias("features")
        ridge = GeneralizedLinearRegression(
            family=family.name, weightCol="weight", offsetCol="own", regParam=penalty
        )
        for _ in range(BACKFIT_ITERATIONS):
            with_offset = model._with_corrections(examples).withColumn(
                "own", F.expr(_CORRECTION_SQL)
            )
            fitted = ridge.fit(
                materialize(with_offset.select("label", "weight", "own", features))
            )
            shared = {
                "constant": fitted.intercept,
                **dict(zip(terms, map(float, fitted.coefficients), strict=False)),
            }
            model = cls(
                shared,
                stage(
                    cls(shared, model.corrections)._newton_step(
                        examples, family, prior_strength
                    )
                ),
            )
        return model

    def _with_corrections(self, df: DataFrame) -> DataFrame:
        return salted_join(df, self.corrections, ["workload_id"], _SALT_COLUMNS, "left")

    def _value(self) -> Column:
        shared_terms = (
            f"{weight!r}D * {TERMS[term]}"
            for term, weight in sorted(self.shared.items())
        )
        return F.expr(" + ".join([*shared_terms, _CORRECTION_SQL]))

    def _newton_step(
        self, examples: DataFrame, family: Family, prior_strength: float
    ) -> DataFrame:
        """Return updated corrections by solving each workload's normal equations. Exact for the Gaussian family."""
        df = self._with_corrections(examples).withColumn("value", self._value())
        df = df.selectExpr(
            "workload_id",
            f"{family.mean} AS mean",
            f"weight * {family.curvature} AS curvature",
            f"weight * (label - mean) + curvature * {_CORRECTION_SQL} AS pull",
            *(f"{TERMS[term]} AS {term}" for term in WORKLOAD_TERMS),
        )

        def build_equation(term: str) -> Column:
            penalty = (
                prior_strength / LEVEL_FREEDOM if term == "constant" else prior_strength
            )
            lhs = (
                f"sum(curvature * {term} * {other}) + {penalty * (term == other)}D"
                for other in WORKLOAD_TERMS
            )
            return F.expr(f"array({', '.join(lhs)}, sum(pull * {term}))")

        systems = df.groupBy("workload_id").agg(
            array(*map(build_equation, WORKLOAD_TERMS)).alias("equations")
        )
        return systems.select(
            "workload_id",
            _solve_linear_system(col("equations"), len(WORKLOAD_TERMS)).alias(
                "correction"
            ),
        )

    def with_value(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the linear predictor as `output_column`. Requires workload, settings, VM and disk columns."""
        return (
            self._with_corrections(df)
            .withColumn(output_column, self._value())
            .drop("correction")
        )

    def save(self, spark: SparkSession, table: str) -> None:
        """Publish the model as one table: a row per workload, plus a null-workload row for the shared coefficients."""
        shared_df = create_literal_df(
            spark, [(dict(self.shared),)], "shared map<string, double>"
        )
        publish(
            self.corrections.unionByName(shared_df, allowMissingColumns=True), table
        )

    @classmethod
    def load(cls, spark: SparkSession, table: str) -> Self:
        """Load the latest model saved to `table`."""
        saved = read_current(spark, table)
        return cls(
            saved.where("shared IS NOT NULL").first().shared,
            saved.where("shared IS NULL").drop("shared"),
        )
