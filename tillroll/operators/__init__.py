"""DataFrame-to-DataFrame transformations.

Parameter names indicate the kind of DataFrame expected:

* ``raw``: invoice lines as eight string columns
* ``tally``: distinct lines, valid or not, with occurrence counts, from ``cleaning.tally_lines``
* ``lines``: clean lines, from ``cleaning.clean_lines``
* ``orders``: clean lines aggregated per invoice, from ``orders.order_totals``
* ``customers``: one row per customer, from ``customers.rfm`` or ``customers.features``
* ``labelled``: customers with a ``segment``, from ``segments.assign_segments``
"""
