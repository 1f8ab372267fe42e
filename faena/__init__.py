"""faena: labour-cost planning for cut-flower farms on Spark.

Weekly production volumes are spread over calendar months with a weighted
calendar, turned into task quantities and priced with per-farm tariffs,
monthly pay uplifts and social-benefit rates.  A second branch rolls weekly
SKU units up into complete product-type by farm grids.

Every operator is a ``DataFrame -> DataFrame`` function made of built-in
Spark expressions, so Catalyst can push filters into the scans, prune
columns and choose join strategies.  Only small, bounded values reach the
driver: the snapshot dates, a report's month or week list, and lookups of
distinct labels and names, each checked against a fixed bound.

Subpackages:

* ``faena.functions`` - column expressions (label parsing, name folding,
  strict number reading).
* ``faena.sources``   - reading the input tables, CSV and wide sheets,
  manifests of named inputs.
* ``faena.operators`` - cleaning, allocation, quantities, costing, the SKU
  grid, reports and input validation.
* ``faena.plans``     - end-to-end jobs that choose a snapshot, write their
  outputs and can be rerun or resumed.
* ``faena.streaming`` - incremental versions of the plans over arriving rows.

Run a job from the command line with ``python -m faena <module>.<function>
<tables_dir>``.
"""

__all__ = ["session"]
