"""Resample a corpus to match target domain and source weights, using only Spark SQL.

Each source and each domain is a *group*. A document has membership 1 in its source, and its
membership in each domain is the classifier's posterior. At a given sampling rate, it contributes
rate x tokens x membership to a group's expected token count. The rates minimize

    sum over groups of (expected tokens - target)^2 / original tokens,    with rates >= 0,

and are fitted by projected gradient descent from a uniform rate. Each iteration is one aggregation
over a narrow table. The update history is stored in a DataFrame of groups, so the number of sources
is unbounded; only the domain updates are collected to the driver. Document rates are recomputed
from this history, so no per-document state is stored between iterations. Texts are not shuffled as
long as Spark can broadcast the sources; otherwise they are shuffled once, and Spark splits the
partitions of skewed sources.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.domains import DomainClassifier, number_array
from tillhouse.scratch import materialize

Weights = Mapping[str, float] | Callable[[Column], Column] | None

_GROUP_KEYS = ["is_source", "name"]
# A group's excess over its target as a fraction of its original tokens; 0 if it has no target.
_RESIDUAL_SQL = "nvl(try_divide(tokens - target, own), 0)"


def temperature_weights(exponent: float) -> Callable[[Column], Column]:
    """Weight groups by a power of their token counts: 1 preserves the mix, 0 makes it uniform."""
    return lambda tokens: tokens**exponent


@dataclass(frozen=True)
class MixtureTargets:
    """Target weights and stopping criteria for fitting a mixture.

    Weights are relative, and given as a mapping by name, as a function of a group's token count, or
    as None (unconstrained). Omitted groups get a target of zero, and the weight of a group with no
    tokens is redistributed to the others. A null source is keyed by the empty string. ``budget`` is
    the mixture size as a multiple of the corpus token count. Fitting stops when every group is
    within ``tolerance`` of its target (relative to its original token count), when the residuals
    stop changing, or after ``max_iterations``.
    """

    domains: Weights = None
    sources: Weights = None
    budget: float = 1.0
    tolerance: float = 1e-3
    max_iterations: int = 100


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. ``miss`` is the largest group error, as a fraction of original tokens."""

    members: DataFrame
    domains: tuple[str, ...]
    rate: Column
    iterations: int
    miss: float

    def rates(self, seed: int = 0) -> DataFrame:
        """Return each input row with ``n_tokens``, ``posteriors``, ``rate`` and ``copies``."""
        new_columns = {
            "n_tokens": F.col("n_tokens"),
            "posteriors": F.map_from_arrays(
                _string_array_literal(self.domains), "posterior"
            ),
            "rate": self.rate,
            "copies": self._copies(seed),
        }
        row = F.col("row")
        for name, value in new_columns.items():
            row = row.withField(name, value)
        return self.members.select(F.inline(F.array(row)))

    def sample(self, seed: int = 0) -> DataFrame:
        """Return the resampled corpus: each input row, unchanged, once per sampled copy."""
        repeats = F.explode(F.array_repeat(F.lit(True), self._copies(seed)))
        return self.members.select("row", repeats).select("row.*")

    def _copies(self, seed: int) -> Column:
        """Stochastically round the rate using a hash of ``doc_id``, preserving its mean."""
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(f"mix {seed}"), "row.doc_id"), 11)
            / 2**53
        )
        return F.floor(self.rate + uniform).cast("int")


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixtureTargets,
    keep: Sequence[str] = ("*",),
) -> Mixture:
    """Fit a sampling rate for each row of ``doc_id``, ``text`` and ``source``.

    ``keep`` lists the input columns to retain. Tokens are words. A null or empty text has zero
    tokens, uses the prior as its posterior and still gets a rate. Rows with duplicate or null ids
    share the same random draw. Infeasible targets get a least-squares fit, and ``miss`` reports
    the remaining error. Empty input produces an empty mixture.
    """
    if targets.budget < 0:
        raise ValueError("the budget is not negative")
    source = F.lit("") if targets.sources is None else F.expr("nvl(string(source), '')")
    members = materialize(
        docs.select(
            F.struct(*keep).alias("row"),
            source.alias("source"),
            F.inline(F.array(classifier.membership("text"))),
        )
    )
    domains = classifier.domains
    initial_rate = F.lit(float(targets.budget))
    original_tokens = materialize(_expected_tokens(members, domains, F.lit(1.0)))
    groups, n_group_types = _with_targets(
        original_tokens.withColumnRenamed("tokens", "own"), targets
    )
    # After scaling by group size, the curvature is at most the number of group types with targets.
    step_size = 2 / (1 + n_group_types)
    initial_state = {"residual": F.lit(0.0), "steps": F.array().cast("array<double>")}
    groups = _append_update_step(
        groups.withColumns(initial_state | {"tokens": initial_rate * F.col("own")}),
        step_size,
    )

    members_with_steps = members
    rate = initial_rate
    iterations = 0
    while True:
        max_residual, max_change, domain_steps = groups.selectExpr(
            "nvl(max(abs(residual)), 0)",
            "nvl(max(moved), 0)",
            "map_from_entries(collect_list(struct(name, steps)) FILTER (WHERE NOT is_source))",
        ).first()
        converged = (
            max_residual <= targets.tolerance or max_change <= targets.tolerance / 10
        )
        if converged or iterations >= targets.max_iterations:
            return Mixture(members_with_steps, domains, rate, iterations, max_residual)
        iterations += 1
        sources = groups.filter("is_source").selectExpr("name AS source", "steps")
        members_with_steps = members.join(sources, "source")
        rate = _replay_update_steps(
            initial_rate, [domain_steps[domain] for domain in domains], iterations
        )
        group_tokens = groups.join(
            _expected_tokens(members_with_steps, domains, rate), _GROUP_KEYS
        )
        groups = materialize(_append_update_step(group_tokens, step_size))


def _expected_tokens(
    members: DataFrame, domains: Sequence[str], rate: Column
) -> DataFrame:
    """Compute the expected ``tokens`` per source and per domain at the given sampling rates."""

    def build_membership(is_source: bool, name: Column, share: Column) -> Column:
        group_type = F.lit(is_source).alias("is_source")
        return F.struct(group_type, name.alias("name"), share.alias("share"))

    source_entry = build_membership(True, F.col("source"), F.lit(1.0))
    domain_entries = (
        build_membership(False, F.lit(d), F.col("posterior")[i])
        for i, d in enumerate(domains)
    )
    weighted = members.withColumn("drawn", rate * F.col("n_tokens"))
    memberships = weighted.select(
        "drawn", F.inline(F.array(source_entry, *domain_entries))
    )
    return memberships.groupBy(_GROUP_KEYS).agg(F.expr("sum(drawn * share) AS tokens"))


def _with_targets(groups: DataFrame, targets: MixtureTargets) -> tuple[DataFrame, int]:
    """Add ``target`` (null if unconstrained) and count group types (source, domain) with targets."""
    source_weight = _weight_column(targets.sources)
    domain_weight = _weight_column(targets.domains)
    weight = F.when(F.col("is_source"), source_weight).otherwise(domain_weight)
    groups = groups.withColumn("weight", F.when(F.col("own") >= 0.5, weight))
    by_group_type = groups.filter("weight IS NOT NULL").groupBy("is_source")
    type_stats = by_group_type.agg(
        F.expr("min(weight) AS least"),
        F.expr("nvl(try_divide(sum(own), sum(weight)), 0) AS unit"),
    ).collect()
    if any(row.least < 0 for row in type_stats):
        raise ValueError("weights are not negative")
    scales = {row.is_source: targets.budget * row.unit for row in type_stats}
    scale = F.when(F.col("is_source"), scales.get(True, 0.0)).otherwise(
        scales.get(False, 0.0)
    )
    return groups.withColumn("target", scale * F.col("weight")), len(type_stats)


def _weight_column(weights: Weights) -> Column:
    if weights is None:
        return F.lit(None).cast("double")
    if callable(weights):
        return weights(F.col("own"))
    values = F.lit([float(weight) for weight in weights.values()]).cast("array<double>")
    weight_map = F.map_from_arrays(_string_array_literal(list(weights)), values)
    return F.nvl(F.try_element_at(weight_map, F.col("name")), F.lit(0.0))


def _append_update_step(groups: DataFrame, step_size: float) -> DataFrame:
    """Append the gradient step for each group's current ``tokens`` to its ``steps``."""
    return groups.selectExpr(
        *_GROUP_KEYS,
        "own",
        "target",
        f"abs({_RESIDUAL_SQL} - residual) AS moved",
        f"{_RESIDUAL_SQL} AS residual",
        # Round so that the fit is reproducible regardless of Spark's summation order.
        f"array_append(steps, round({step_size}D * {_RESIDUAL_SQL}, 7)) AS steps",
    )


def _replay_update_steps(
    initial_rate: Column, domain_steps: Sequence[Sequence[float]], iterations: int
) -> Column:
    """Compute a document's rate by replaying the gradient ``steps`` of its source and domains."""
    step_arrays = list(map(number_array, domain_steps))

    def apply_step(rate: Column, step: Column) -> Column:
        domain_updates = (
            F.col("posterior")[i] * steps[step] for i, steps in enumerate(step_arrays)
        )
        return F.greatest(rate - sum(domain_updates, F.col("steps")[step]), F.lit(0.0))

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(iterations - 1)), initial_rate, apply_step
    )


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")
