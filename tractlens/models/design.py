"""Model specifications, model frames and treatment-coded design matrices.

A :class:`ModelSpec` names the cohort, the response and the feature sets; it
replaces formula strings. :func:`build_design` discovers the factor levels
with one small distinct-count aggregate (the level lists are bounded by the
labels in the data, not by the row count) and returns a :class:`Design` whose
encoding is a single array expression, so encoding a row stays inside the JVM
and the same expression scores scenario rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.functions import targets
from tractlens.schemas import HOUSE_LABELS, HOUSE_NUMERIC

# Neighborhood quality-of-life measures used as model controls.
NEIGHBORHOOD_FEATURES = (
    "population_density",
    "proficiency_elementary_school",
    "proficiency_middle_school",
    "student_absenteeism",
    "neighborhood_school_attendance",
    "fire_call_rate",
    "x311_request_rate",
    "grocery_proximity",
    "early_care_proximity",
    "low_cost_healthcare_proximity",
    "fincancial_services_proximity",
    "park_proximity",
    "pharmacy_proximity",
    "school_age_proximity",
    "transit_proximity",
    "library_card_prevalence",
    "voter_participation",
    "board_committee_participation",
    "job_density",
    "public_health_insurance",
    "public_nutrition_assistance",
    "subsidized_housing",
    "property_crime_rate",
    "violent_crime_rate",
    "age_of_death",
    "births_to_adolescents",
    "low_birthweight",
    "prenatal_care",
    "commercial_construction",
    "foreclosures",
    "new_residential",
    "rental_houses",
    "housing_age",
    "housing_density",
    "housing_size",
    "vacant_land",
    "tree_canopy",
    "residential_demolitions",
    "single_family_housing",
    "residential_renovation",
    "residential_tree_canopy",
    "bicycle_friendliness",
)
# Neighborhood demographic shares, in percent.
DEMOGRAPHIC_FEATURES = ("asian_population", "white_population", "hispanic_latino", "black_population")

BASE_RACE = "Black/African American"
BASE_PARTY_TYPE = "iBuyer"


@dataclass(frozen=True)
class ModelSpec:
    """What one price model fits: cohort, response, feature sets and the race by party-type factors."""

    cohort: str = "sold_by_person"
    target: str = "log_sp"
    house: bool = True
    neighborhood: bool = False
    demographics: bool = False
    year_factor: bool = True
    group: str = "npa_id"

    @property
    def race_col(self) -> str:
        return "race_desc_buyer" if self.cohort == "sold_to_person" else "race_desc_seller"

    @property
    def type_col(self) -> str:
        return "seller_full_entity_type" if self.cohort == "sold_to_person" else "buyer_full_entity_type"

    @property
    def numeric(self) -> tuple[str, ...]:
        cols: tuple[str, ...] = ()
        if self.house:
            cols += HOUSE_NUMERIC
        if self.neighborhood:
            cols += NEIGHBORHOOD_FEATURES
        if self.demographics:
            cols += DEMOGRAPHIC_FEATURES
        return cols

    @property
    def factors(self) -> tuple[str, ...]:
        cols: tuple[str, ...] = HOUSE_LABELS if self.house else ()
        if self.year_factor:
            cols += ("sale_year",)
        return cols + (self.race_col, self.type_col)

    @property
    def race_base(self) -> str:
        return BASE_RACE

    @property
    def type_base(self) -> str:
        return BASE_PARTY_TYPE

    @property
    def products(self) -> tuple[tuple[str, str], ...]:
        """Pairs of numeric columns whose product is a term, named ``a:b``."""
        return ()

    @property
    def needs_indicators(self) -> bool:
        return self.neighborhood or self.demographics

    @property
    def name(self) -> str:
        sets = "_".join(s for s, on in (("house", self.house), ("nbhd", self.neighborhood), ("demo", self.demographics)) if on)
        return f"{self.cohort}_{sets}_{self.target}"


@dataclass(frozen=True)
class OutcomeSpec(ModelSpec):
    """The resale model: whether the end buyer is an institution, by seller race and intermediation.

    ``variant`` 'housing' controls for the house (numeric attributes, labels
    and sale year); 'assessment' for the prior assessed value, the days since
    that assessment, and their product.
    """

    cohort: str = "resales"
    target: str = "sold_to_institutional"
    variant: str = "housing"

    @property
    def race_col(self) -> str:
        return "race_desc_seller"

    @property
    def type_col(self) -> str:
        return "ib_intermediary"

    @property
    def type_base(self) -> str:
        return "0"

    @property
    def numeric(self) -> tuple[str, ...]:
        if self.variant == "assessment":
            return ("prev_assessed_value", "days_since_prev_assessment")
        return HOUSE_NUMERIC

    @property
    def products(self) -> tuple[tuple[str, str], ...]:
        return (("prev_assessed_value", "days_since_prev_assessment"),) if self.variant == "assessment" else ()

    @property
    def factors(self) -> tuple[str, ...]:
        base = HOUSE_LABELS + ("sale_year",) if self.variant == "housing" else ()
        return base + (self.race_col, self.type_col)

    @property
    def name(self) -> str:
        return f"{self.cohort}_{self.variant}_{self.target}"


def model_frame(rows: DataFrame, spec: ModelSpec, indicators_wide: DataFrame | None = None) -> DataFrame:
    """Cohort rows with response ``y`` and every model column present; 'NA' text is a value."""
    frame = rows.withColumn("y", targets.target(spec.target))
    if spec.needs_indicators:
        if indicators_wide is None:
            raise ValueError("this specification needs the wide indicator table")
        ind = indicators_wide.select(F.col("npa").alias(spec.group), *[F.col(f"`{c}`") for c in spec.numeric if c in indicators_wide.columns])
        frame = frame.drop(*[c for c in ind.columns if c != spec.group and c in frame.columns]).join(ind, spec.group, "inner")
    needed = ["y", spec.group, *spec.numeric, *spec.factors]
    keep = ["deed_id", *dict.fromkeys(needed + ["sale_price"])]
    frame = frame.select(*keep)
    finite = None
    for c in ["y", *spec.numeric]:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        finite = ok if finite is None else (finite & ok)
    present = finite
    for c in [spec.group, *spec.factors]:
        present = present & F.col(c).isNotNull()
    return frame.where(present)


@dataclass
class Design:
    """Term names and the encoding of a model frame row into a numeric vector."""

    spec: ModelSpec
    levels: dict[str, list[str]]
    bases: dict[str, str]
    terms: list[str] = field(default_factory=list)

    def __post_init__(self) -> None:
        terms = ["intercept", *self.spec.numeric, *[f"{a}:{b}" for a, b in self.spec.products]]
        for f in self.spec.factors:
            terms += [f"{f}={lvl}" for lvl in self.levels[f] if lvl != self.bases[f]]
        r, t = self.spec.race_col, self.spec.type_col
        for rl in self.levels[r]:
            if rl == self.bases[r]:
                continue
            for tl in self.levels[t]:
                if tl == self.bases[t]:
                    continue
                terms.append(f"{r}={rl}:{t}={tl}")
        self.terms = terms

    def encode(self) -> Column:
        """Array of the row's term values, in ``terms`` order."""
        parts: list[Column] = [F.lit(1.0)]
        parts += [F.col(c).cast("double") for c in self.spec.numeric]
        parts += [F.col(a).cast("double") * F.col(b).cast("double") for a, b in self.spec.products]
        for f in self.spec.factors:
            v = F.col(f).cast("string")
            parts += [(v == lvl).cast("double") for lvl in self.levels[f] if lvl != self.bases[f]]
        r, t = self.spec.race_col, self.spec.type_col
        rv, tv = F.col(r).cast("string"), F.col(t).cast("string")
        for rl in self.levels[r]:
            if rl == self.bases[r]:
                continue
            for tl in self.levels[t]:
                if tl == self.bases[t]:
                    continue
                parts.append(((rv == rl) & (tv == tl)).cast("double"))
        return F.array(*parts)

    def places(self) -> Column:
        """Array with the place of each factor's value among its levels, from 1."""
        return F.array(*(F.array_position(F.array(*map(F.lit, self.levels[f])), F.col(f).cast("string")) for f in self.spec.factors))

    def expand(self, numeric: np.ndarray, places: np.ndarray) -> np.ndarray:
        """What ``encode`` gives, as a matrix, from the numeric columns and ``places`` of many rows."""
        spec, n = self.spec, len(numeric)
        held = {f: {lvl: at == i for i, lvl in enumerate(self.levels[f], 1) if lvl != self.bases[f]} for f, at in zip(spec.factors, places.T)}
        at = {c: i for i, c in enumerate(spec.numeric)}
        columns = [np.ones(n), *numeric.T, *(numeric[:, at[a]] * numeric[:, at[b]] for a, b in spec.products)]
        columns += [v for f in spec.factors for v in held[f].values()]
        columns += [r & t for r in held[spec.race_col].values() for t in held[spec.type_col].values()]
        out = np.empty((n, len(columns)))
        for i, column in enumerate(columns):
            out[:, i] = column
        return out


def build_design(frame: DataFrame, spec: ModelSpec) -> Design:
    """Discover factor levels present in ``frame`` and fix the base levels.

    Bases: race 'Black/African American', party type 'iBuyer', sale_year the
    least year, any other factor its least level in binary order.
    """
    stacked = frame.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).cast("string").alias("v")) for f in spec.factors])).alias("_l")
    ).select("_l.*")
    found = stacked.distinct().collect()  # one row per level, as many as the design has terms
    levels: dict[str, list[str]] = {f: [] for f in spec.factors}
    for row in found:
        levels[row["f"]].append(row["v"])
    for f in levels:
        if f == "sale_year":
            levels[f].sort(key=int)
        else:
            levels[f].sort(key=lambda s: s.encode("utf-8"))
    bases = {}
    for f, lv in levels.items():
        if f == spec.race_col:
            bases[f] = spec.race_base
        elif f == spec.type_col:
            bases[f] = spec.type_base
        else:
            bases[f] = lv[0] if lv else None
    return Design(spec, levels, bases)


def with_features(frame: DataFrame, design: Design) -> DataFrame:
    return frame.withColumn("x", design.encode())


def design_long(frame: DataFrame, design: Design) -> DataFrame:
    """(deed_id, term, value) for every nonzero term value of every row."""
    names = F.array(*[F.lit(t) for t in design.terms])
    return (
        frame.select("deed_id", F.arrays_zip(names.alias("term"), design.encode().alias("value")).alias("_z"))
        .select("deed_id", F.explode("_z").alias("_t"))
        .select("deed_id", F.col("_t.term").alias("term"), F.col("_t.value").alias("value"))
        .where(F.col("value") != 0)
    )


def decode_factors(long: DataFrame, design: Design, variables: Sequence[str], row_id: str = "deed_id") -> DataFrame:
    """Recover model variables from the long design ``(row_id, term, value)`` of :func:`design_long`.

    A factor is the level of its one main-effect dummy that is set (the
    race by party-type products are ignored), or the base level when none
    is; a numeric term passes its value through, 0.0 when it is absent from
    the long form (which keeps nonzero values only). A name that is not a
    model variable gives no column. Every row is found through its
    intercept, and all variables come out of one aggregation by ``row_id``.
    """
    spec = design.spec
    numeric = set(spec.numeric)
    outs = []
    for v in variables:
        if v in numeric:
            outs.append(F.coalesce(F.max(F.when(F.col("term") == v, F.col("value"))), F.lit(0.0)).alias(v))
        elif v in spec.factors:
            prefix = f"{v}="
            # Levels may hold a colon themselves, so dummies are told from products by name.
            main = F.col("term").isin([prefix + level for level in design.levels[v]]) & (F.col("value") == 1.0)
            level = F.max(F.when(main, F.substring(F.col("term"), len(prefix) + 1, 1 << 20)))
            outs.append(F.coalesce(level, F.lit(design.bases[v])).alias(v))
    if not outs:
        return long.select(row_id).where(F.lit(False))
    return long.groupBy(row_id).agg(*outs)
