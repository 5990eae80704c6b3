"""Discover all built-in queries, so new ones are tested without manual registration."""

import importlib
import inspect
import pkgutil

import flagfall.queries


def discover_queries():
    """Return (name, function, SQL) per query. SQL is the matching uppercase constant in ``<topic>_sql``, or None."""
    modules = {
        module_info.name: importlib.import_module(
            f"flagfall.queries.{module_info.name}"
        )
        for module_info in pkgutil.iter_modules(flagfall.queries.__path__)
    }
    return [
        (name, function, getattr(modules.get(f"{topic}_sql"), name.upper(), None))
        for topic, module in modules.items()
        if topic != "inputs" and not topic.endswith("_sql")
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]
