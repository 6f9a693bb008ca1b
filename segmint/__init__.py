"""segmint: customer segmentation on Spark.

Cleans customer exports, derives behavioural features, scales and clusters
them, measures cluster quality, reports on each segment and scores new
customers in batch or from a stream, as DataFrame operators.
"""

import sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's task functions to executors inside their closures,
    so executors need no installed copy of the package."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
