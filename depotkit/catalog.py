"""Registry of all entry points, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from depotkit.models import queries as models
from depotkit.operators.accessories import queries as accessories
from depotkit.operators.bins import queries as bins
from depotkit.operators.customers import queries as customers
from depotkit.operators.deliveries import queries as deliveries
from depotkit.operators.invoices import queries as invoices
from depotkit.operators.items import queries as items
from depotkit.operators.orders import queries as orders
from depotkit.operators.payments import queries as payments
from depotkit.operators.pricing import queries as pricing
from depotkit.operators.supersession import queries as supersession
from depotkit.operators.transfers import queries as transfers
from depotkit.operators.upkeep import queries as upkeep
from depotkit.streaming import queries as streaming

AREAS = [
    supersession,
    deliveries,
    transfers,
    bins,
    invoices,
    payments,
    customers,
    pricing,
    orders,
    accessories,
    items,
    upkeep,
    streaming,
    models,
]


def collect_entry_points(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


ENTRY_POINTS = collect_entry_points(*AREAS)
