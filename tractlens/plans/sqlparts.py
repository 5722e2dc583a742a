"""Reusable pieces of the SQL that states, in plain DuckDB SQL, what each job returns.

The jobs themselves run on Spark; these texts are used by the test suite to
check them on small tables. Each job module composes its own complete
statement from these pieces.
"""

from __future__ import annotations

from tractlens.schemas import DEEDS, FLAG_COLUMNS


def trim(col: str) -> str:
    """Trim white space at both ends; empty becomes null."""
    return rf"NULLIF(regexp_replace({col}, '^\s+|\s+$', '', 'g'), '')"


def _clean_deed_columns() -> str:
    parts = []
    for f in DEEDS.fields:
        if f.name in FLAG_COLUMNS:
            parts.append(f"CASE WHEN {f.name} IN (0, 1) THEN {f.name} END AS {f.name}")
        elif f.dataType.simpleString() == "string":
            parts.append(f"{trim(f.name)} AS {f.name}")
        else:
            parts.append(f.name)
    return ",\n           ".join(parts)


DEED_COLUMNS = ", ".join(f.name for f in DEEDS.fields)

# cur: the current deed table, one row per deed_id at its latest recorded version.
CURRENT_DEEDS_CTE = f"""cur AS (
    SELECT {DEED_COLUMNS} FROM (
        SELECT {_clean_deed_columns()},
           row_number() OVER (PARTITION BY deed_id ORDER BY recorded_at DESC) AS rn_
        FROM deeds) WHERE rn_ = 1)"""

# linked: current deeds with the parcel's next sale and latest prior valued assessment.
LINKED_DEEDS_CTE = """nxt AS (
    SELECT deed_id,
           lead(sale_price) OVER w AS next_sale_price,
           CAST(date_diff('day', sale_date, lead(sale_date) OVER w) AS INTEGER) AS days_until_next_sale
    FROM cur WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_date, deed_id)),
prior AS (
    SELECT deed_id, assessed_value AS prev_assessed_value,
           CAST(date_diff('day', assessed_on, sale_date) AS INTEGER) AS days_since_prev_assessment
    FROM (
        SELECT c.deed_id, c.sale_date, a.assessed_on, a.assessed_value,
               row_number() OVER (PARTITION BY c.deed_id ORDER BY a.assessed_on DESC, a.assessment_id DESC) AS rn_
        FROM cur c JOIN assessments a
          ON """ + trim("a.parcel_id") + """ = c.parcel_id AND a.assessed_on <= c.sale_date
         AND a.assessed_value IS NOT NULL) WHERE rn_ = 1),
linked AS (
    SELECT c.*, n.next_sale_price, n.days_until_next_sale,
           p.prev_assessed_value, p.days_since_prev_assessment
    FROM cur c JOIN nxt n USING (deed_id) LEFT JOIN prior p USING (deed_id))"""

# transfers: linked deeds of known parcels with the house attributes.
TRANSFERS_CTE = """transfers AS (
    SELECT l.*, h.* EXCLUDE (parcel_id, npa_id)
    FROM linked l JOIN parcels h ON h.parcel_id = l.parcel_id)"""


def _party_type(flag: str, kind: str) -> str:
    return f"""CASE
        WHEN {flag} = 0 AND {trim(kind)} = 'Personal' THEN 'Non-iBuyer (Personal)'
        WHEN {flag} = 0 AND {trim(kind)} = 'Institutional' THEN 'Non-iBuyer (Institutional)'
        WHEN {flag} = 0 AND {trim(kind)} = 'Multiple' THEN 'Non-iBuyer (Multiple)'
        WHEN {flag} = 0 AND {trim(kind)} = 'Unknown' THEN 'Non-iBuyer (Unknown Entity Type)'
        WHEN {flag} = 1 AND {trim(kind)} = 'Institutional' THEN 'iBuyer' END"""


def _entity(name: str, ptype: str, sfr: str) -> str:
    n = trim(name)
    return f"""CASE
        WHEN {n} IN ('OPENDOOR', 'OFFERPAD', 'ZILLOW', 'RIBBON') THEN {n}
        WHEN {ptype} = 'iBuyer' THEN 'OTHER IBUYER'
        WHEN {n} IN ('CERBERUS SFR HOLDINGS', 'SFR JV PROPERTY', 'PROGRESS RESIDENTIAL', 'AMHERST') THEN {n}
        WHEN {sfr} = 1 THEN 'OTHER SFR'
        WHEN {n} IN ('D.R. HORTON', 'NVR', 'MATTAMY HOMES', 'LENNAR CAROLINAS', 'MERITAGE HOMES OF THE CAROLINAS',
                     'PULTE HOME', 'LGI HOMES-NC', 'TRUE HOMES') THEN {n}
        WHEN {ptype} = 'Non-iBuyer (Institutional)' THEN 'OTHER INSTITUTIONAL'
        WHEN {ptype} = 'Non-iBuyer (Personal)' THEN 'PERSONAL'
        WHEN {ptype} = 'Non-iBuyer (Multiple)' THEN 'MULTIPLE'
        WHEN {ptype} = 'Non-iBuyer (Unknown Entity Type)' THEN 'UNKNOWN ENTITY TYPE' END"""


BUYER_TYPE = _party_type("ibuyer_buyer", "entity_type_coarse_buyer")
SELLER_TYPE = _party_type("ibuyer_seller", "entity_type_coarse_seller")

# typed: current deeds with both parties' five-way types.
TYPED_CTE = f"""typed AS (
    SELECT *, {BUYER_TYPE} AS buyer_full_entity_type, {SELLER_TYPE} AS seller_full_entity_type FROM cur)"""

# entities: typed deeds with both parties' entities.
ENTITIES_CTE = f"""entities AS (
    SELECT *, {_entity("cleaned_name_buyer", "buyer_full_entity_type", "sfr_buyer")} AS buyer_entity,
              {_entity("cleaned_name_seller", "seller_full_entity_type", "sfr_seller")} AS seller_entity
    FROM typed)"""

# analysis: transfers with party labels and profit; missing text reads 'NA'.
ANALYSIS_CTE = """analysis AS (
    SELECT t.deed_id, t.parcel_id, t.npa_id, t.sale_date, t.sale_year, t.sale_price,
           coalesce(t.race_desc_seller, 'NA') AS race_desc_seller,
           coalesce(t.race_desc_buyer, 'NA') AS race_desc_buyer,
           coalesce(t.entity_type_coarse_seller, 'NA') AS entity_type_coarse_seller,
           coalesce(t.entity_type_coarse_buyer, 'NA') AS entity_type_coarse_buyer,
           coalesce(e.buyer_full_entity_type, 'NA') AS buyer_full_entity_type,
           coalesce(e.seller_full_entity_type, 'NA') AS seller_full_entity_type,
           coalesce(e.buyer_entity, 'NA') AS buyer_entity,
           coalesce(e.seller_entity, 'NA') AS seller_entity,
           t.next_sale_price - t.sale_price AS profit,
           t.days_until_next_sale, t.next_sale_price,
           t.prev_assessed_value, t.days_since_prev_assessment,
           t.finished_area, t.year_built, t.fireplaces, t.full_baths, t.half_baths, t.bedrooms, t.total_sqft, t.story,
           coalesce(t.built_use_style, 'NA') AS built_use_style, coalesce(t.grade, 'NA') AS grade,
           coalesce(t.heat, 'NA') AS heat, coalesce(t.fuel, 'NA') AS fuel,
           coalesce(t.foundation, 'NA') AS foundation, coalesce(t.external_wall, 'NA') AS external_wall
    FROM transfers t JOIN entities e USING (deed_id))"""

ANALYSIS_CHAIN = ",\n".join([CURRENT_DEEDS_CTE, LINKED_DEEDS_CTE, TRANSFERS_CTE, TYPED_CTE, ENTITIES_CTE, ANALYSIS_CTE])

# chains: iBuyer resale chains and direct sales.
CHAINS_CTE = """seq AS (
    SELECT *, lead(deed_id) OVER w AS n_id, lead(sale_date) OVER w AS n_date, lead(sale_price) OVER w AS n_price,
           lead(ibuyer_seller) OVER w AS n_ib_seller, lead(entity_type_coarse_buyer) OVER w AS n_buyer_type,
           lead(race_desc_buyer) OVER w AS n_buyer_race
    FROM cur WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_date, deed_id)),
chains AS (
    SELECT deed_id AS first_deed_id, n_id AS last_deed_id, parcel_id, npa_id, 1 AS ib_intermediary,
           entity_type_coarse_seller AS bought_from, n_buyer_type AS sold_to, race_desc_seller,
           n_buyer_race AS race_desc_buyer, n_price AS sale_price,
           CAST(date_diff('day', sale_date, n_date) AS INTEGER) AS hold_days
    FROM seq WHERE ibuyer_buyer = 1 AND n_ib_seller = 1
    UNION ALL
    SELECT deed_id, deed_id, parcel_id, npa_id, 0, entity_type_coarse_seller, entity_type_coarse_buyer,
           race_desc_seller, race_desc_buyer, sale_price, 0
    FROM cur WHERE ibuyer_buyer = 0 AND ibuyer_seller = 0)"""

# current indicators: the latest load per (npa, data_year, variable_id).
CURRENT_INDICATORS_CTE = f"""ind AS (
    SELECT npa, data_year, variable_id, raw_data_name, raw, normalized_data_name, normalized, loaded_at FROM (
        SELECT npa, data_year, {trim("variable_id")} AS variable_id, {trim("raw_data_name")} AS raw_data_name,
               CASE WHEN isnan(raw) THEN NULL ELSE raw END AS raw,
               {trim("normalized_data_name")} AS normalized_data_name,
               CASE WHEN isnan(normalized) THEN NULL ELSE normalized END AS normalized, loaded_at,
               row_number() OVER (PARTITION BY npa, data_year, {trim("variable_id")}
                                  ORDER BY loaded_at DESC, indicator_row DESC) AS rn_
        FROM indicators) WHERE rn_ = 1)"""

LATEST_INDICATORS_CTE = """latest AS (
    SELECT npa, 'raw' AS kind, variable_id, raw_data_name AS name, raw AS value
    FROM ind WHERE data_year = 2020 AND raw IS NOT NULL
    UNION ALL
    SELECT npa, 'normalized', variable_id, normalized_data_name, normalized
    FROM ind WHERE data_year = 2020 AND normalized IS NOT NULL)"""

# region counts per neighborhood over current deeds.
REGION_COUNTS_CTE = f"""counts AS (
    SELECT npa_id, count(deed_file_name) AS sale_count,
           coalesce(sum(sfr_buyer), 0) AS sfr_buyer, coalesce(sum(sfr_seller), 0) AS sfr_seller,
           coalesce(sum(ibuyer_buyer), 0) AS ibuyer_buyer, coalesce(sum(ibuyer_seller), 0) AS ibuyer_seller,
           count(*) FILTER (WHERE {trim("race_desc_seller")} = 'White') AS white_seller,
           count(*) FILTER (WHERE {trim("race_desc_seller")} = 'Black/African American') AS black_seller,
           count(*) FILTER (WHERE {trim("race_desc_buyer")} = 'White') AS white_buyer,
           count(*) FILTER (WHERE {trim("race_desc_buyer")} = 'Black/African American') AS black_buyer
    FROM cur GROUP BY npa_id)"""

PERCENT_OF = ("sfr_buyer", "sfr_seller", "ibuyer_buyer", "ibuyer_seller", "white_seller", "black_seller", "white_buyer", "black_buyer")

REGION_PERCENTAGES_CTE = "percents AS (\n    SELECT npa_id, " + ", ".join(
    f"CASE WHEN sale_count = 0 THEN NULL ELSE {c} * 100.0 / sale_count END AS percent_{c}" for c in PERCENT_OF
) + "\n    FROM counts)"
