"""Analytics over click events and segment views, each a function from DataFrame to DataFrame.

Operators take no paths and trigger no Spark actions (the iterative identity resolution, which checkpoints each
round, is the one exception); reading and writing stay in ``sources`` and ``plans``.
"""
