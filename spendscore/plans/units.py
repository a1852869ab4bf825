"""Names of the raw tables and columns, and SQL fragments shared by the result SQL of the jobs."""

from __future__ import annotations

# Raw tables of a data folder.
BUDGET = "budget_allocation"
BREAKDOWN = "budget_breakdown"
CENSUS = "census_population"
MORTALITY = "mortality_indicators"
HOSPITAL = "hospital_outcomes"
FRAGMENTS = "budget_fragments"
FACILITIES = "health_facilities"
PROFESSIONALS = "health_professionals"
NATIONAL = "national_expenditure"

RAW_TABLES = (BUDGET, BREAKDOWN, CENSUS, MORTALITY, HOSPITAL, FACILITIES, PROFESSIONALS, NATIONAL)

KEY = "county_clean"

# Source table -> column that names the unit.
UNIT_NAME_COLUMNS = {
    BUDGET: "County",
    CENSUS: "Administrative_Unit",
    MORTALITY: "County",
    HOSPITAL: "Administrative_Unit",
}

# Census rows holding a unit's population.
POPULATION_FILTER = {"Background_Characteristic": "Total Population", "Units": "Number"}

# Mortality indicator texts -> silver column names.
MORTALITY_COLUMNS = {
    "Infant Mortality Rate (Per 1,000 Live Births)": "infant_mortality_rate",
    "Under 5 Mortality Rate (Per 1,000 Live Births)": "under_5_mortality_rate",
    "Maternal Mortality Rate (Per 100,000 Live Births)": "maternal_mortality_rate",
    "Crude Death Rate (Per 1,000 Population)": "crude_death_rate_per_1_000_population",
}

# Hospital indicator texts -> silver column names.
HOSPITAL_COLUMNS = {
    "Live Births": "live_births",
    "Still Births": "still_births",
    "Neonatal Deaths": "neonatal_deaths",
    "Maternal Deaths": "maternal_deaths",
}

BUDGET_AMOUNTS = ("Total_Budget", "Health_Total", "Health_Recurrent", "Health_Development")

# Keys of total rows, which never become units of the master.
TOTAL_KEYS = ("total",)


_SQL_WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def sql_strip(text: str) -> str:
    """DuckDB text stripping white space from both ends (same characters as ``strip_space``)."""
    return f"trim({text}, {_SQL_WHITE_SPACE})"


def sql_unit_key(name: str) -> str:
    """DuckDB text of the unit key of a name column (same rules as ``unit_key``)."""
    folded = sql_strip(f"lower({name})")
    cut = f"CASE WHEN suffix({folded}, ' county') THEN left({folded}, length({folded}) - 7) ELSE {folded} END"
    return sql_strip(cut)


def sql_amount(text: str, nil_as_zero: bool = False, as_type: str = "DOUBLE") -> str:
    """DuckDB text parsing a comma-grouped amount (same rules as ``parse_amount``)."""
    digits = f"replace(CAST({text} AS VARCHAR), ',', '')"
    parsed = f"CASE WHEN regexp_matches({digits}, '^[0-9]+$') THEN TRY_CAST({digits} AS {as_type}) END"
    if nil_as_zero:
        return f"CASE WHEN {text} = '-' THEN CAST(0 AS {as_type}) ELSE {parsed} END"
    return parsed
