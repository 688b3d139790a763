"""tripwright: Spark jobs for monthly taxi-trip files.

The library loads monthly trip files whose schemas drift, builds one wide
analytical trip table (the "OBT") from them, profiles a modelling frame cut
from that table, and trains and compares regularised linear regressions of the
trip total, with every row-level step running as a Spark job.
"""

__version__ = "0.1.0"
