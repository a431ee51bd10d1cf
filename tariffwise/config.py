"""Regional settings of the comparison, as frozen dataclasses.

The defaults describe the Maine residential market: which staged sales rows are
competitive supplier sales, which suppliers are the standard offer providers
themselves, which grid operator each delivery district belongs to, and how the
survey and migration workbooks are laid out. Other regions pass other values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Date up to which the last rate of the schedule is taken to hold.
DEFAULT_AS_OF = dt.date(2025, 6, 30)


@dataclass(frozen=True)
class SupplierSegment:
    """Which staged sales rows are competitive supplier sales to households."""

    state: str = "ME"
    customer_type: str = "RESIDENTIAL"
    service_type: str = "Energy"
    # Ownership text that marks a retail marketer, matched anywhere, ignoring case.
    ownership_contains: str = "retail"
    default_grid_operator: str = "ISNE"
    # Standard offer providers, matched ignoring case: names containing any of these ...
    excluded_contains: tuple[str, ...] = ("New Brunswick Power Generation", "NEPM", "NextEra")
    # ... or starting with any of these.
    excluded_prefixes: tuple[str, ...] = ("CECG", "Competitive Energy Services")


@dataclass(frozen=True)
class DistrictGrid:
    """Grid operator of each delivery district; districts not listed use the default."""

    operators: tuple[tuple[str, str], ...] = (("MAINE PUBLIC SERVICE", "NBSO"),)
    default: str = "ISNE"


# Customer tiers of the yearly sales survey, in sheet order.
SALES_TIERS: tuple[str, ...] = ("RESIDENTIAL", "COMMERCIAL", "INDUSTRIAL")
# Measures of each tier, in sheet order, with the output column each one feeds.
SALES_MEASURES: tuple[tuple[str, str], ...] = (
    ("revenue", "revenue"),
    ("sales", "sales_kwh"),
    ("customers", "customers"),
)
# Identifying cells at the start of a standard sales row.
SALES_ID_COLUMNS: tuple[str, ...] = (
    "year",
    "utility_number",
    "utility_name",
    "part",
    "service_type",
    "data_type",
    "state",
    "ownership",
    "ba_code",
)


@dataclass(frozen=True)
class SalesSheetLayout:
    """Layout of the first sheet of a yearly sales workbook."""

    sheet_no: int = 0
    header_row: int = 2
    first_data_row: int = 3
    # The layout year is taken from the file name only, never from a folder.
    file_year_pattern: str = r"Sales_Ult_Cust_([0-9]{4})[^/]*$"
    # Years whose files have no balancing authority column.
    no_ba_code_years: tuple[int, ...] = (2012,)
    # Years whose files carry an extra column, found by its header text.
    short_form_years: tuple[int, ...] = (2019,)
    short_form_header: str = "Short Form"
    # Revenue comes in thousand dollars and sales in MWh.
    money_and_energy_scale: float = 1000.0


@dataclass(frozen=True)
class MigrationSheetLayout:
    """One sheet of the competitive migration workbook: where its header is and which cells hold what."""

    sheet: str
    header_row: int
    value_columns: tuple[str, str]
    # (district, customer class, cell of the competitive value; the total is the next cell),
    # counted after the share columns are dropped.
    blocks: tuple[tuple[str, str, int], ...] = (
        ("BANGOR HYDRO DISTRICT", "SMALL", 1),
        ("BANGOR HYDRO DISTRICT", "MEDIUM", 3),
        ("CENTRAL MAINE POWER CO.", "SMALL", 9),
        ("CENTRAL MAINE POWER CO.", "MEDIUM", 11),
        ("MAINE PUBLIC SERVICE", "SMALL", 17),
        ("MAINE PUBLIC SERVICE", "MEDIUM", 19),
    )
    # Header cells of share columns start with this text; those columns are dropped.
    share_prefix: str = "%"
    # Text before the release month in a row above the header.
    release_marker: str = "Released "


LOAD_SHEET = MigrationSheetLayout(sheet="Load", header_row=4, value_columns=("cep_load_mwh", "total_class_load_mwh"))
CUSTOMERS_SHEET = MigrationSheetLayout(sheet="Customers", header_row=3, value_columns=("cep_customers", "total_customers"))


@dataclass(frozen=True)
class RatePageRules:
    """How residential default-rate tables are recognised on fetched pages."""

    title: str = "RESIDENTIAL ELECTRICITY RATES IN MAINE"
    date_header: str = "As of"
    # Header text of the rate column, matched ignoring case.
    rate_header_pattern: str = "supply rate|standard offer"
    # Rows whose cell starts with one of these names, ignoring case, are district rows.
    district_prefixes: tuple[str, ...] = ("Central Maine Power", "Emera Maine", "Versant Power")
    # Date forms of the effective-date header.
    date_formats: tuple[str, ...] = ("MMMM d, yyyy", "MMM d, yyyy", "M/d/yyyy", "yyyy-MM-dd")
    end_year: int = 2023


@dataclass(frozen=True)
class PublishedDistricts:
    """Delivery districts by text in the names that rate pages give them, in any case; the first match counts."""

    names: tuple[tuple[str, str], ...] = (
        ("Central Maine Power", "CENTRAL MAINE POWER CO."),
        ("Bangor", "BANGOR HYDRO DISTRICT"),
        ("BHD", "BANGOR HYDRO DISTRICT"),
        ("Maine Public", "MAINE PUBLIC SERVICE"),
        ("MPS", "MAINE PUBLIC SERVICE"),
    )


@dataclass(frozen=True)
class LaunchLogRules:
    """Category reduction for the launch event log, and where its text form has what."""

    log_name: str = "/launchlog.tsv"
    # Columns with the date, the state code and the vehicle's name.
    log_columns: tuple[str, str, str] = ("Launch_Date", "LVState", "LV_Type")
    # State codes with a display name; every other code, and a missing one, is 'Other'.
    state_names: tuple[tuple[str, str], ...] = (
        ("US", "United States"),
        ("SU", "Soviet Union"),
        ("RU", "Russia"),
        ("CN", "China"),
    )
    # Vehicle families kept by name; every other family is 'Other'.
    families: tuple[str, ...] = (
        "Falcon9",
        "R-7",
        "R-14",
        "Thor",
        "DF5",
        "R-36",
        "Proton",
        "Titan",
        "Zenit",
        "Atlas",
    )
    other: str = "Other"
    date_prefix_length: int = 11


@dataclass(frozen=True)
class SalesKey:
    """The declared key of staged sales rows."""

    columns: tuple[str, ...] = field(
        default=("year", "utility_number", "utility_name", "state", "customer_type", "service_type", "part")
    )
