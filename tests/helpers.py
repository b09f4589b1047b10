"""Lookup of query functions by name across the plan modules."""

from __future__ import annotations

import importlib

PLAN_MODULES = [
    "tarmac.plans.travel",
    "tarmac.plans.bookings",
    "tarmac.plans.searches",
    "tarmac.plans.routes",
    "tarmac.plans.feeds",
    "tarmac.plans.journeys",
    "tarmac.plans.demand",
    "tarmac.plans.network",
    "tarmac.plans.estimates",
    "tarmac.plans.models",
    "tarmac.plans.steps",
    "tarmac.streaming.incremental",
]


def query_function(name: str):
    for module_name in PLAN_MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module_name:
            return fn
    raise KeyError(name)
