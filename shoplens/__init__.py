"""shoplens: retail analytics jobs expressed as Spark DataFrame plans.

The package turns raw shop data (order lines, tag actions, app, gateway and
search logs, member exports, product titles and customer features) into the
tables a neighbourhood retail business runs on: daily request tables, masked
member profiles, customer preference scores, per-area association rules,
item-based recommendations, category term weights and propensity scores.

Sub-packages:

* ``sources``   - readers and writers (text, delimited, Parquet, partitions).
* ``functions`` - column-level building blocks (rounding, area codes, agents).
* ``operators`` - DataFrame-to-DataFrame operators, one module per family.
* ``plans``     - whole jobs that read named tables from a folder.
* ``streaming`` - Structured Streaming versions of the log loads.
"""

__version__ = "0.1.0"
