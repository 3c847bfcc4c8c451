"""Registry of built-in reports by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from fleetgauge.queries import (
    collectors,
    deliveries,
    exports,
    fleet,
    gateway,
    messages,
    models,
    services,
    store,
)


def public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


REPORTS = public_functions(
    exports, messages, collectors, deliveries, store, gateway, services, fleet, models
)
