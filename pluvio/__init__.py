"""pluvio: rain-gauge network analytics on Spark.

Raw readings from several providers become daily and monthly station totals,
suspect values are screened against neighbouring stations, gaps are filled from
correlated stations, and monthly totals are kriged onto a land grid with
leave-one-out validation and automatic choice of the best map.

Every step is a DataFrame-in, DataFrame-out function, so stations, regions and
dates are grouping columns of one Spark job rather than loops in Python.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Serialise this package's functions by value, so Python workers need not have it installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
