"""Registry of predefined queries by name, built from the public functions of the query modules."""

import inspect

from tillroll.queries import (
    customers,
    dashboard,
    marts,
    models,
    quality,
    sales,
    segments,
    streams,
    updates,
)

QUERIES = {
    name: function
    for module in (
        quality,
        marts,
        customers,
        segments,
        sales,
        dashboard,
        models,
        updates,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
