"""Party classification, cohorts, resale chains and ownership-flow jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.operators import describe, parties, shares
from tractlens.plans import inputs
from tractlens.plans.sqlparts import (
    ANALYSIS_CHAIN,
    BUYER_TYPE,
    CHAINS_CTE,
    CURRENT_DEEDS_CTE,
    ENTITIES_CTE,
    LINKED_DEEDS_CTE,
    SELLER_TYPE,
    TYPED_CTE,
    trim,
)
from tractlens.sources import tables

ANALYSIS_COLUMNS = (
    "deed_id",
    "npa_id",
    "sale_year",
    "sale_price",
    "race_desc_seller",
    "race_desc_buyer",
    "entity_type_coarse_seller",
    "entity_type_coarse_buyer",
    "buyer_full_entity_type",
    "seller_full_entity_type",
    "buyer_entity",
    "seller_entity",
    "profit",
    "days_until_next_sale",
)


def flag_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each party of each current deed labelled iBuyer or Non-iBuyer from its flag."""
    return parties.flag_labels(inputs.current_deeds(spark, data_dir))


FLAG_LABELS_SQL = f"""WITH {CURRENT_DEEDS_CTE}
SELECT deed_id,
       CASE ibuyer_buyer WHEN 1 THEN 'iBuyer' WHEN 0 THEN 'Non-iBuyer' END AS purchaser,
       CASE ibuyer_seller WHEN 1 THEN 'iBuyer' WHEN 0 THEN 'Non-iBuyer' END AS seller_label
FROM cur"""


def party_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each party's five-way type from its iBuyer label and coarse entity type."""
    return parties.party_types(inputs.current_deeds(spark, data_dir))


PARTY_TYPES_SQL = f"""WITH {CURRENT_DEEDS_CTE}
SELECT deed_id, {BUYER_TYPE} AS buyer_full_entity_type, {SELLER_TYPE} AS seller_full_entity_type FROM cur"""


def party_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each party's named entity or fallback class by ordered rules."""
    return parties.party_entities(inputs.current_deeds(spark, data_dir))


PARTY_ENTITIES_SQL = f"""WITH {CURRENT_DEEDS_CTE},
{TYPED_CTE},
{ENTITIES_CTE}
SELECT deed_id, buyer_entity, seller_entity FROM entities"""


def resale_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit of each sale at the parcel's next sale."""
    return parties.resale_profit(inputs.current_deeds(spark, data_dir))


RESALE_PROFIT_SQL = f"""WITH {CURRENT_DEEDS_CTE},
{LINKED_DEEDS_CTE}
SELECT deed_id, next_sale_price - sale_price AS profit FROM linked"""


def group_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """White/Black seller and buyer indicators per current deed."""
    return parties.group_indicators(inputs.current_deeds(spark, data_dir))


GROUP_INDICATORS_SQL = f"""WITH {CURRENT_DEEDS_CTE}
SELECT deed_id,
       coalesce({trim("race_desc_seller")} = 'White', false) AS white_seller,
       coalesce({trim("race_desc_seller")} = 'Black/African American', false) AS black_seller,
       coalesce({trim("race_desc_buyer")} = 'White', false) AS white_buyer,
       coalesce({trim("race_desc_buyer")} = 'Black/African American', false) AS black_buyer
FROM cur"""


def analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared sales table the models read, with missing text as 'NA'."""
    return inputs.analysis(spark, data_dir).select(*ANALYSIS_COLUMNS)


ANALYSIS_TABLE_SQL = f"WITH {ANALYSIS_CHAIN}\nSELECT {', '.join(ANALYSIS_COLUMNS)} FROM analysis"


def cohort_sold_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """First model cohort: a person sells to a person or an institution."""
    return parties.cohort_sold_by_person(inputs.analysis(spark, data_dir)).select("deed_id", "sale_price")


SOLD_BY_PERSON_SQL = f"""WITH {ANALYSIS_CHAIN}
SELECT deed_id, sale_price FROM analysis
WHERE entity_type_coarse_seller = 'Personal' AND entity_type_coarse_buyer IN ('Personal', 'Institutional')"""


def cohort_sold_to_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second model cohort: a person buys from a person or an institution."""
    return parties.cohort_sold_to_person(inputs.analysis(spark, data_dir)).select("deed_id", "sale_price")


SOLD_TO_PERSON_SQL = f"""WITH {ANALYSIS_CHAIN}
SELECT deed_id, sale_price FROM analysis
WHERE entity_type_coarse_buyer = 'Personal' AND entity_type_coarse_seller IN ('Personal', 'Institutional')"""


def resale_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller -> iBuyer -> end buyer chains beside direct sales between non-iBuyers."""
    return inputs.chains(spark, data_dir)


RESALE_CHAINS_SQL = f"WITH {CURRENT_DEEDS_CTE},\n{CHAINS_CTE}\nSELECT * FROM chains"


def cohort_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resale model cohort with the sold-to-institution outcome."""
    return parties.cohort_resales(inputs.chains(spark, data_dir)).select(
        "first_deed_id", "ib_intermediary", "sold_to_institutional"
    )


RESALE_COHORT_SQL = f"""WITH {CURRENT_DEEDS_CTE},
{CHAINS_CTE}
SELECT first_deed_id, ib_intermediary, coalesce(sold_to = 'Institutional', false) AS sold_to_institutional
FROM chains WHERE bought_from = 'Personal' AND sold_to IN ('Personal', 'Institutional')"""


def comparison_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-cohort sales labelled '<race> to <type>' for the White/Black by iBuyer/person comparison."""
    return parties.comparison_groups(parties.cohort_sold_by_person(inputs.analysis(spark, data_dir)))


COMPARISON_GROUPS_SQL = f"""WITH {ANALYSIS_CHAIN}
SELECT deed_id,
       CASE race_desc_seller WHEN 'White' THEN 'White' ELSE 'Black' END || ' to ' ||
       CASE buyer_full_entity_type WHEN 'iBuyer' THEN 'iBuyer' ELSE 'Personal' END AS comparison_group
FROM analysis
WHERE entity_type_coarse_seller = 'Personal' AND entity_type_coarse_buyer IN ('Personal', 'Institutional')
  AND race_desc_seller IN ('White', 'Black/African American')
  AND buyer_full_entity_type IN ('iBuyer', 'Non-iBuyer (Personal)')"""


def transition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of chains (1) and direct sales (0) from each seller type ending with each buyer class."""
    return shares.transition_shares(inputs.chains(spark, data_dir)).select(
        "ib_intermediary", "bought_from", "sold_to", "count", "total", "pct"
    )


TRANSITION_SHARES_SQL = f"""WITH {CURRENT_DEEDS_CTE},
{CHAINS_CTE},
c AS (
    SELECT ib_intermediary, bought_from,
           CASE WHEN sold_to = 'Institutional' THEN 'Institutional' ELSE 'Personal' END AS sold_to,
           count(parcel_id) AS count
    FROM chains WHERE bought_from IS NOT NULL GROUP BY ALL)
SELECT *, sum(count) OVER (PARTITION BY ib_intermediary, bought_from) AS total,
       count * 100.0 / sum(count) OVER (PARTITION BY ib_intermediary, bought_from) AS pct
FROM c"""


def overall_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall share of institutional versus personal end buyers, for chains and direct sales."""
    return shares.overall_shares(inputs.chains(spark, data_dir)).select(
        "ib_intermediary", "sold_to", "count", "total", "pct"
    )


OVERALL_SHARES_SQL = f"""WITH {CURRENT_DEEDS_CTE},
{CHAINS_CTE},
c AS (
    SELECT ib_intermediary, CASE WHEN sold_to = 'Institutional' THEN 'Institutional' ELSE 'Personal' END AS sold_to,
           count(parcel_id) AS count
    FROM chains GROUP BY ALL)
SELECT *, sum(count) OVER (PARTITION BY ib_intermediary) AS total,
       count * 100.0 / sum(count) OVER (PARTITION BY ib_intermediary) AS pct
FROM c"""


def alias_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalized alias terms of instant-offer buyers."""
    return parties.alias_terms(tables.read_firm_aliases(spark, data_dir))


def norm_sql(col: str) -> str:
    return rf"upper(regexp_replace({trim(col)}, '\s+', ' ', 'g'))"


ALIAS_TERMS_SQL = f"""
SELECT DISTINCT {norm_sql("term")} AS term FROM firm_aliases
WHERE {trim("term")} IS NOT NULL AND NOT starts_with({trim("term")}, '#')"""


def alias_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parties whose normalized name equals an alias of an instant-offer buyer."""
    terms = parties.alias_terms(tables.read_firm_aliases(spark, data_dir))
    return parties.alias_flags(inputs.current_deeds(spark, data_dir), terms)


ALIAS_FLAGS_SQL = f"""WITH {CURRENT_DEEDS_CTE},
terms AS ({ALIAS_TERMS_SQL})
SELECT deed_id,
       CASE WHEN {norm_sql("cleaned_name_buyer")} IN (SELECT term FROM terms) THEN 1 ELSE 0 END AS alias_buyer,
       CASE WHEN {norm_sql("cleaned_name_seller")} IN (SELECT term FROM terms) THEN 1 ELSE 0 END AS alias_seller
FROM cur"""


def observed_group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed share of resale-cohort rows sold to institutions by intermediation, race and both."""
    rows = parties.cohort_resales(inputs.chains(spark, data_dir))

    def measure():
        return [F.count(F.lit(1)).alias("rows"), F.avg(F.col("sold_to_institutional").cast("double")).alias("share")]

    return shares.grouped_summaries(rows, ("intermediation", "ib_intermediary"), ("race", "race_desc_seller"), measure)


OBSERVED_GROUP_SHARES_SQL = f"""WITH {CURRENT_DEEDS_CTE},
{CHAINS_CTE},
r AS (
    SELECT CAST(ib_intermediary AS VARCHAR) AS ib, coalesce(race_desc_seller, 'NA') AS race,
           CASE WHEN sold_to = 'Institutional' THEN 1.0 ELSE 0.0 END AS inst
    FROM chains WHERE bought_from = 'Personal' AND sold_to IN ('Personal', 'Institutional'))
SELECT 'intermediation' AS grouping, ib AS group_label, count(*) AS rows, avg(inst) AS share FROM r GROUP BY ib
UNION ALL SELECT 'race', race, count(*), avg(inst) FROM r GROUP BY race
UNION ALL SELECT 'both', race || ' / ' || ib, count(*), avg(inst) FROM r GROUP BY race, ib"""


# Display rank of group labels used by every table and figure.
DISPLAY_RANKS = {
    "White": 1,
    "Black/African American": 2,
    "Unknown": 3,
    "Other": 4,
    "Multiple": 5,
    "Institutional": 6,
    "iBuyer": 7,
}


def ordinal_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller race and buyer type labels with their display rank; unranked labels follow in binary order."""
    return describe.ordinal_labels(
        inputs.current_deeds(spark, data_dir), ["race_desc_seller", "entity_type_coarse_buyer"], DISPLAY_RANKS
    )


_RANK_CASE = "CASE label " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in DISPLAY_RANKS.items()) + " END"

LABEL_RANKS_SQL = f"""WITH {CURRENT_DEEDS_CTE},
l AS (
    SELECT DISTINCT 'race_desc_seller' AS column_name, race_desc_seller AS label FROM cur WHERE race_desc_seller IS NOT NULL
    UNION
    SELECT DISTINCT 'entity_type_coarse_buyer', entity_type_coarse_buyer FROM cur WHERE entity_type_coarse_buyer IS NOT NULL),
r AS (SELECT *, {_RANK_CASE} AS declared FROM l)
SELECT column_name, label,
       CAST(coalesce(declared, 7 + row_number() OVER (PARTITION BY column_name, declared IS NULL
                                                     ORDER BY CAST(label AS BLOB))) AS INTEGER) AS rank
FROM r"""


# Written tables -------------------------------------------------------------


def write_analysis_table(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the prepared sales table partitioned by sale_year."""
    analysis_table(spark, data_dir).write.mode("overwrite").partitionBy("sale_year").parquet(out_path)


def write_resale_chains(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the resale table."""
    resale_chains(spark, data_dir).write.mode("overwrite").parquet(out_path)
