"""Per-feature drift between a base sample and new data: PSI and the two-sample KS statistic.

Both work on a long (feature, value) layout. PSI needs only per-bin counts (partial+final
aggregates) and a per-feature min/max of the base, a table with one row per feature. KS needs
the two empirical distributions at every distinct value; their running counts are computed
per value range of each feature, so a feature with very many distinct values is not
gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.operators.prefix import running_aggregates
from sparktab.sources.workspace import materialize

PSI_FLOOR = 1e-6
THRESHOLD = 0.1


def long_values(df: DataFrame, features, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (row, feature) with the value as a double; NULL and NaN values dropped."""
    out = df.select(*by, F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for f in features])))
    return out.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def base_ranges(base_values: DataFrame) -> DataFrame:
    """Minimum and maximum of each feature in the base: one row per feature."""
    return base_values.groupBy("feature").agg(F.min("value").alias("_min"),
                                              F.max("value").alias("_max"))


def bin_values(values: DataFrame, ranges: DataFrame, categorical=(), bins: int = 10
               ) -> DataFrame:
    """Add ``bin``: the value itself for categorical features, else one of ``bins``
    equal-width bins over the base range (outer bins open-ended; one bin when the range is a
    single value)."""
    width = (F.col("_max") - F.col("_min")) / F.lit(bins)
    idx = F.floor((F.col("value") - F.col("_min")) / width)
    numeric_bin = F.when(F.col("_max") == F.col("_min"), F.lit(0)) \
        .otherwise(F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1))).cast("double")
    is_cat = F.col("feature").isin(list(categorical)) if categorical else F.lit(False)
    # the range table has one row per feature, so broadcasting it is always small
    j = values.join(F.broadcast(ranges), "feature", "left")
    return j.withColumn("bin", F.when(is_cat, F.col("value")).otherwise(numeric_bin)) \
        .drop("_min", "_max")


def bin_counts(binned: DataFrame, by: tuple[str, ...] = (), name: str = "n") -> DataFrame:
    return binned.groupBy(*by, "feature", "bin").agg(F.count(F.lit(1)).alias(name))


def psi_from_counts(base_counts: DataFrame, new_counts: DataFrame, by: tuple[str, ...] = (),
                    floor: float = PSI_FLOOR) -> DataFrame:
    """PSI from per-bin counts: ``base_counts`` (feature, bin, cb) and ``new_counts``
    (by..., feature, bin, cn). Shares are floored at ``floor``; the sum runs over the bins
    present on either side. Also returns the new rows per group as ``rows``."""
    nb = base_counts.groupBy("feature").agg(F.sum("cb").alias("nb"))
    nn = new_counts.groupBy(*by, "feature").agg(F.sum("cn").alias("nn"))
    # every group of new rows is compared with every base bin of its feature
    grid = nn.select(*by, "feature").join(base_counts, "feature") if by else base_counts
    full = grid.join(new_counts, [*by, "feature", "bin"], "full_outer").fillna(0, ["cb", "cn"])
    full = full.join(nb, "feature", "left").join(nn, [*by, "feature"], "left")
    p = F.greatest(F.col("cb") / F.col("nb"), F.lit(floor))
    q = F.greatest(F.col("cn") / F.col("nn"), F.lit(floor))
    out = full.groupBy(*by, "feature").agg(F.sum((q - p) * F.log(q / p)).alias("statistic"),
                                           F.first("nn").alias("rows"))
    return out.withColumn("drifted", F.col("statistic") > F.lit(THRESHOLD))


def value_counts(base: DataFrame, new: DataFrame, features, by: tuple[str, ...] = ()
                 ) -> DataFrame:
    """How often each value of a feature occurs in the base (``cb``) and in the new rows
    (``cn``, per ``by`` group), written once: each sample is read a single time."""
    old = long_values(base, features).withColumns({"_b": F.lit(1), "_n": F.lit(0)})
    fresh = long_values(new, features, by).withColumns({"_b": F.lit(0), "_n": F.lit(1)})
    return materialize(fresh.unionByName(old, allowMissingColumns=True)
                       .groupBy(*by, "feature", "value")
                       .agg(F.sum("_b").alias("cb"), F.sum("_n").alias("cn")))


def psi_of_values(counts: DataFrame, categorical=(), by: tuple[str, ...] = (), bins: int = 10,
                  floor: float = PSI_FLOOR) -> DataFrame:
    """Population stability index per feature (and ``by`` group) from ``value_counts``."""
    old, new = counts.filter("cb > 0"), counts.filter("cn > 0")
    ranges = base_ranges(old)
    binned = lambda side, keys, n: bin_values(side, ranges, categorical, bins) \
        .groupBy(*keys, "feature", "bin").agg(F.sum(n).alias(n))
    return psi_from_counts(binned(old, (), "cb"), binned(new, by, "cn"), by, floor)


def psi(base: DataFrame, new: DataFrame, features, categorical=(), by: tuple[str, ...] = (),
        bins: int = 10, floor: float = PSI_FLOOR) -> DataFrame:
    """Population stability index per feature (and per ``by`` group of the new rows).

    Categorical features get one bin per value; the others ``bins`` equal-width bins over
    the base's range, values outside it falling into the outer bins.
    """
    return psi_of_values(value_counts(base, new, features, by), categorical, by, bins, floor)


def ks(base: DataFrame, new: DataFrame, features) -> DataFrame:
    """Exact two-sample Kolmogorov-Smirnov statistic per feature: the largest gap between
    the shares of base and new values at or below any value."""
    return ks_of_values(value_counts(base, new, features))


def ks_of_values(counts: DataFrame) -> DataFrame:
    """Kolmogorov-Smirnov statistic per feature from ``value_counts``."""
    totals = counts.groupBy("feature").agg(F.sum("cb").alias("nb"), F.sum("cn").alias("nn"))
    cum = running_aggregates(counts, ["feature"], ["value"],
                             {"cum_b": ("sum", "cb"), "cum_n": ("sum", "cn")}, inclusive=True)
    gap = F.abs(F.col("cum_b") / F.col("nb") - F.col("cum_n") / F.col("nn"))
    out = cum.join(totals, "feature").groupBy("feature").agg(F.max(gap).alias("statistic"))
    return out.withColumn("drifted", F.col("statistic") > F.lit(THRESHOLD))


def profile(base: DataFrame, features) -> DataFrame:
    """How often each value of a feature occurs in the base: all that drift from it needs. The
    table has one row per distinct value and can be kept, and merged with those of other parts."""
    return long_values(base, features).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("cb"))


def merge_profiles(*profiles: DataFrame) -> DataFrame:
    """The profile of all rows from those of disjoint parts, in any order."""
    return reduce(DataFrame.unionByName, profiles).groupBy("feature", "value").agg(
        F.sum("cb").alias("cb"))


def drift_from_profile(base: DataFrame, new: DataFrame, features, by: tuple[str, ...],
                       categorical=(), bins: int = 10) -> DataFrame:
    """PSI and KS of every ``by`` group of ``new`` from the ``profile`` of the base: (by..., feature,
    method, new_rows, statistic, drifted). Each group is compared at its own values only."""
    counts = materialize(long_values(new, features, by).groupBy(*by, "feature", "value").agg(
        F.count(F.lit(1)).alias("cn")))
    ranges = base_ranges(base)
    binned = lambda side, keys, n: bin_values(side, ranges, categorical, bins) \
        .groupBy(*keys, "feature", "bin").agg(F.sum(n).alias(n))
    shifted = psi_from_counts(binned(base, (), "cb"), binned(counts, by, "cn"), by)

    # the base's share at and just below every value that some group has
    places = materialize(base.select("feature", "value", "cb").unionByName(
        counts.select("feature", "value", F.lit(0).alias("cb")).distinct())
        .groupBy("feature", "value").agg(F.sum("cb").alias("cb")))
    base_upto = running_aggregates(places, ["feature"], ["value"], {"b": ("sum", "cb")},
                                   inclusive=True)
    new_upto = running_aggregates(counts, [*by, "feature"], ["value"], {"n": ("sum", "cn")},
                                  inclusive=True)
    nb = base.groupBy("feature").agg(F.sum("cb").alias("nb"))
    nn = counts.groupBy(*by, "feature").agg(F.sum("cn").alias("nn"))
    # between two values of a group only the base's share moves, so the gap is widest at their ends
    gap = F.greatest(
        F.abs(F.col("b") / F.col("nb") - F.col("n") / F.col("nn")),
        F.abs((F.col("b") - F.col("cb")) / F.col("nb") - (F.col("n") - F.col("cn")) / F.col("nn")))
    apart = (new_upto.join(base_upto, ["feature", "value"]).join(F.broadcast(nb), "feature")
             .join(nn, [*by, "feature"]).groupBy(*by, "feature")
             .agg(F.max(gap).alias("statistic"), F.first("nn").alias("rows"))
             .withColumn("drifted", F.col("statistic") > F.lit(THRESHOLD)))
    parts = [df.select(*by, "feature", F.lit(method).alias("method"), F.col("rows").alias("new_rows"),
                       "statistic", "drifted") for method, df in (("psi", shifted), ("ks", apart))]
    return parts[0].unionByName(parts[1])
