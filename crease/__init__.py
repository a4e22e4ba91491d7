"""crease: a Spark warehouse for raw ball-by-ball cricket feeds.

The package turns landed scorecard files into a star schema and serves batting,
bowling and standings marts, all as DataFrame jobs:

* ``crease.functions`` - column rules shared by every job (name keys, lenient
  casts, sentinel handling, width checks).
* ``crease.sources`` - the landed feed tables, raw line splitting and the stored
  warehouse layers.
* ``crease.operators`` - generic table operators: shifted-row repair, latest row
  per key, dimension building with dense surrogate ids, name lookups, integrity
  checks and top-k ranking.
* ``crease.plans`` - the warehouse jobs themselves: cleaning, dimensions, facts,
  marts, data-quality reports and full rebuilds.
* ``crease.streaming`` - incremental ingestion and running totals over files as
  they land.
"""

from crease.session import build_session, shared_root

__all__ = ["build_session", "shared_root"]
