"""Word lists and lookup tables for the Australian electricity datasets."""

COUNTRY = "Australia"

# Sentinel for a missing state, so these rows are still grouped and loaded into the warehouse.
MISSING_STATE = "NAN"

# States and territories, ordered by statistical code starting at 1.
STATE_NAMES = {
    "NSW": "New South Wales",
    "VIC": "Victoria",
    "QLD": "Queensland",
    "SA": "South Australia",
    "WA": "Western Australia",
    "TAS": "Tasmania",
    "NT": "Northern Territory",
    "ACT": "Australian Capital Territory",
}

# State abbreviations as they appear inside facility and station names.
STATE_WORDS = tuple(state.lower() for state in STATE_NAMES)

# Legal entity designators in company names.
LEGAL_WORDS = (
    "pty",
    "ltd",
    "limited",
    "proprietary",
    "corporation",
    "corp",
    "company",
    "co",
)

# Generic tokens that describe the site type but do not identify a specific site.
GENERIC_WORDS = (
    "solar",
    "wind",
    "hydro",
    "power",
    "station",
    "farm",
    "plant",
    "battery",
    "renewable",
    "energy",
    "project",
    "projects",
    "development",
    "developments",
)

# Fuel names that start a descriptive suffix, as in "Alder Creek - Solar - NSW".
FUEL_SUFFIX_WORDS = (
    "solar",
    "wind",
    "hydro",
    "battery",
    "biomass",
    "gas",
    "coal",
    "diesel",
    "oil",
)

# Stopwords that prevent a geocoder from recognising a place name, in removal order.
PLACE_NAME_STOPWORDS = ("lfg", "power station", "power plant", "station", "plant")

# Keywords for each fuel family. Order matters: the first matching family takes precedence.
FUEL_KEYWORDS = {
    "solar": ("solar",),
    "wind": ("wind",),
    "hydro": ("hydro",),
    "bioenergy": ("biomass", "biogas", "bagasse", "landfill", "waste"),
    "battery": ("battery",),
    "gas": ("gas",),
    "coal": ("coal",),
    "liquid_fuel": ("diesel", "oil", "kerosene", "petrol"),
}
UNKNOWN_FUEL = "unknown"
OTHER_FUEL = "other"

# Renewable fuel families (covered by the station register) and fossil fuel families.
RENEWABLE_FAMILIES = ("solar", "wind", "hydro", "bioenergy")
FOSSIL_FAMILIES = ("coal", "gas", "liquid_fuel")

# Maps the published codes of the eight headline indicators to output column names.
HEADLINE_MEASURES = {
    "INCOME_4": "employee_income_earners_count",
    "INCOME_3": "total_employee_income_million_aud",
    "INCOME_2": "median_employee_income_aud",
    "INCOME_21": "mean_employee_income_aud",
    "CABEE_5": "total_businesses_count",
    "CABEE_10": "business_entries_count",
    "CABEE_15": "business_exits_count",
    "CABEE_23": "utilities_businesses_count",
}

# Maps headers that are SQL keywords to safe column names.
RESERVED_HEADERS = {"type": "row_type", "comment": "station_comment"}

# Alternative source headers for facility columns, in order of preference.
FACILITY_HEADER_ALIASES = {
    "reporting_entity": ("controlling_corporation",),
    "total_scope_1_emissions_t_co2_e": ("scope_1_t_co2_e",),
    "total_scope_2_emissions_t_co2_e": (
        "total_scope_2_emissions_t_co2_e_2",
        "scope_2_t_co2_e",
    ),
    "emission_intensity_t_co2_e_mwh": ("emission_intensity_t_mwh",),
    "grid_connected": ("grid_connected2",),
}

# Strings that represent null in spreadsheets and exports.
NULL_VALUES = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Placeholder for a rolled-up dimension in a subtotal row.
ALL_VALUES = "(all)"
