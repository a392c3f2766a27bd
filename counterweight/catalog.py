"""Discovery of queries and jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from counterweight import jobs, plans, streaming


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the commands defined in ``plans``, ``jobs`` and ``streaming``, keyed by name.

    A command is a public function whose first two parameters are ``spark`` and either ``data`` or ``output``.
    """
    commands = {}
    for package in (jobs, plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                leading_params = tuple(inspect.signature(function).parameters)[:2]
                is_command = leading_params in (
                    ("spark", "data"),
                    ("spark", "output"),
                ) and not name.startswith("_")
                if is_command and function.__module__ == module.name:
                    commands[name] = function
    return commands
