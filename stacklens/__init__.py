"""stacklens: web technology detection as Spark DataFrame jobs.

The library reads a list of domains or stored HTTP captures, extracts evidence
from response headers and HTML (links, div ids, script elements, the meta
generator tag), matches it against a catalogue of substring signatures and
reports per-capture technology stacks together with crawl, detection and
catalogue analytics.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions so Catalyst can prune, push down and
pipeline the work.
"""

import sys

from pyspark import cloudpickle

# Functions and transports of this package run inside executor tasks; ship
# them by value so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schemas"]
