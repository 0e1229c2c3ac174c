"""Job and query discovery by function name."""

import inspect
from collections.abc import Callable
from types import ModuleType


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' functions keyed by name, excluding imported and underscore-prefixed functions."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
