"""ledgercube: multi-dimensional subtotal reports on Spark.

The library loads invoice facts and counterparty tiers (as typed tables, as
delivered record feeds, or as dropped delimited files), joins them, and
aggregates every non-empty combination of the report dimensions in a single
grouping-sets pass.  Every step is a DataFrame transformation, so the same code
runs on a laptop and on a cluster.

Sub-packages:

* ``sources``   readers, record parsing and writers (CSV and text sinks)
* ``functions`` column-level helpers (strict integers, field splitting, lines)
* ``operators`` joins, aggregations, labels, ordering and data-quality checks
* ``plans``     end-to-end report plans built from the operators
* ``jobs``      ready-to-run jobs taking ``(spark, data_dir)``
* ``streaming`` Structured Streaming versions of the report jobs
* ``cli``       the command line (``python -m ledgercube``)
"""

from ledgercube.plans.report import ReportSpec, sorted_report, subtotal_report

__all__ = ["ReportSpec", "sorted_report", "subtotal_report"]
