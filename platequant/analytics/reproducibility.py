"""Variance components of calibrator results across sites, instruments, plates and wells.

The log result is modeled as a sum of nested random effects. Variances are estimated by equating each level's sum
of squares to its expectation given the actual group sizes (Henderson's Method I). This requires only sums,
which are rolled up one level at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.analytics.common import with_site
from platequant.functions.columns import alias_columns
from platequant.operators.outliers import kept_wells
from platequant.plans.keys import broadcast_if_small
from platequant.schemas import SAMPLE_KEY

ZERO_TOLERANCE = 1e-9


def estimate_variance_components(
    flagged_wells: DataFrame,
    calibrators: DataFrame,
    plates: DataFrame,
    instruments: DataFrame,
) -> DataFrame:
    """Estimate the four variance components and the total SD for each calibrator replicated at every level.

    Negative estimates are clamped to 0, but only after all components have been solved.
    """
    calibrator_names = broadcast_if_small(calibrators.select("sample"))
    wells = (
        kept_wells(flagged_wells).where("pct_is > 0").join(calibrator_names, "sample")
    )
    by_plate = wells.groupBy(*SAMPLE_KEY).agg(
        *alias_columns(
            n="count(*)",
            total="sum(ln(pct_is))",
            ss_well="count(*) * var_pop(ln(pct_is))",
        )
    )
    enriched = by_plate.join(
        with_site(plates, instruments).select("plate_id", "site", "instrument_id"),
        "plate_id",
    )
    # Columns such as ``plates_in_site`` hold sum(child group size ** 2) / parent group size, summed over parents.
    by_instrument = _roll_up_level(
        enriched.drop("plate_id"),
        ["sample", "site", "instrument_id"],
        "plate",
        plates_in_instrument="plate_squares / n",
    )
    by_site = _roll_up_level(
        by_instrument.drop("instrument_id"),
        ["sample", "site"],
        "instrument",
        plates_in_site="plate_squares / n",
        instruments_in_site="instrument_squares / n",
    )
    overall = _roll_up_level(by_site.drop("site"), ["sample"], "site")

    estimates = {
        "var_well": "ss_well / (n - n_plates)",
        "var_plate": "(ss_plate - (n_plates - n_instruments) * var_well) / (n - plates_in_instrument)",
        "var_instrument": """(ss_instrument - (n_instruments - n_sites) * var_well
                              - (plates_in_instrument - plates_in_site) * var_plate) / (n - instruments_in_site)""",
        "var_site": """(ss_site - (n_sites - 1) * var_well - (plates_in_site - plate_squares / n) * var_plate
                        - (instruments_in_site - instrument_squares / n) * var_instrument) / (n - site_squares / n)""",
    }
    components = overall.where(
        "1 < n_sites AND n_sites < n_instruments AND n_instruments < n_plates AND n_plates < n"
    )
    for name, estimate in estimates.items():
        components = components.withColumn(name, F.expr(estimate))
    variances = {
        name: f"IF({name} < {ZERO_TOLERANCE}, 0D, {name})"
        for name in reversed(estimates)
    }
    return components.select(
        "sample",
        "n_sites",
        "n_instruments",
        "n_plates",
        *alias_columns(
            n_wells="n",
            **variances,
            reproducibility_sd=f"sqrt({' + '.join(variances.values())})",
        ),
    )


def _roll_up_level(
    groups: DataFrame, keys: list[str], level: str, **derived_columns: str
) -> DataFrame:
    """Aggregate one level into its parent, adding the group count, sum of squared sizes and sum of squares."""
    sums = {name: f"sum({name})" for name in groups.columns if name not in keys}
    level_stats = {
        f"n_{level}s": "count(*)",
        f"{level}_squares": "sum(double(n) * n)",
        f"ss_{level}": "sum(total * total / n) - sum(total) * sum(total) / sum(n)",
    }
    return (
        groups.groupBy(*keys)
        .agg(*alias_columns(**sums, **level_stats))
        .select("*", *alias_columns(**derived_columns))
    )
