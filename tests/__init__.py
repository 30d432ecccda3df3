"""Library tests. Fake services are pickled by value so that Python workers can load them."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
