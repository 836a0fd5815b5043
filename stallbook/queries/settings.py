"""Default settings for the built-in queries."""

from datetime import date

from stallbook.operators.filters import Period
from stallbook.operators.labelling import Labeller
from stallbook.operators.rules import rules_from_table
from stallbook.plans.maintenance import adopt
from stallbook.schemas import Table
from stallbook.sources.scratch import create_scratch_folder
from stallbook.sources.store import Store
from stallbook.sources.tables import TableFolder

AS_OF = date(2025, 10, 15)
REPORT_PERIOD = Period.rolling(AS_OF)
REPORT_PERIODS = (REPORT_PERIOD, Period.year_to_date(AS_OF), Period.all_history())
SELLER_TAG = "Orvex"
HOME_ZONE = "America/New_York"


def default_labeller(tables: TableFolder) -> Labeller:
    """Build a labeller from the folder's rules and the default seller tag."""
    return Labeller(rules_from_table(tables.rules), SELLER_TAG)


def create_store(tables: TableFolder, *seed_tables: Table) -> Store:
    """Create a store in a new scratch folder, optionally seeded with the given input tables."""
    store = Store(tables.spark, create_scratch_folder(tables.spark, "store"))
    if seed_tables:
        adopt(store, {table: tables.path(table.name) for table in seed_tables})
    return store
