"""worklens: Spark jobs for a scholarly-works recommendation and statistics service.

The package turns a corpus export of work records, the raw landing files of the
daily extraction, saved facet responses of a counting service and chat-bot click
payloads into dated statistics, recommendations, serving tables and digests.
Every job is a DataFrame plan; I/O lives in ``sources`` and ``operators.sinks``.
"""

import sys

from pyspark import cloudpickle

# Send the package's own functions to Python workers as code, so that workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
