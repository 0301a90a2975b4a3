"""tillwise: retail analytics for a small shop, written as Spark jobs.

Raw invoice exports become product, customer and transaction tables; sales
history drives customer segmentation (RFM and k-means) and demand forecasts
(gradient-boosted trees); the catalogue feeds stock alerts, reorder reports
and dashboards; till events and checkout requests become carts, sales and
stock changes, in batch or as Structured Streaming queries.

Every operator is a plain function from DataFrames to DataFrames. Jobs that
read a folder of tables and write results live in :mod:`tillwise.plans`.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Functions of this package that run inside Spark tasks (pandas UDFs,
    # stream state functions) are pickled with their code, so executors run
    # them without having the package installed.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
