"""Spark jobs for Brazilian checking-account statements.

Statements arrive as CSV exports and Excel workbooks. The package lands them
in a dated bronze layer, cleans them into a typed silver dataset and an
append-only ledger table, and reports on them (inflow/outflow totals, running
balances, reconciliation, data-quality profiles). Every job is a composition
of DataFrame operations, so Catalyst plans it and Spark runs it in parallel.

Layout:

* ``functions`` - Column -> Column scalars (amount, date and text rules).
* ``operators`` - DataFrame -> DataFrame transforms (silver and ledger rules,
  balances, analytics, delivery-log checks).
* ``sources`` / ``sinks`` - statement file readers and writers.
* ``plans`` - runnable jobs taking a session and paths.
* ``streaming`` - incremental versions of the jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Let executors run this package's Python helpers without installing it.

    Functions defined here (pandas UDFs, ``mapInArrow`` decoders) are pickled
    with their code, so a cluster does not need the package on its Python
    path. Shipping it with ``--py-files`` works as well.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
