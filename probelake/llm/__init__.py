"""Prepare text corpora for language model training.

Nothing else in the library imports this package. Its operators are DataFrame transformations, and
`probelake.llm.queries` applies each one to a folder of tables with standard settings.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
