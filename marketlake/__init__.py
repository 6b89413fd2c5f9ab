"""Spark jobs that prepare Turkish capital-market data.

Three pipelines share this package:

* bonds: a landed disclosure feed and crawled notice pages become a security
  master and a coupon schedule (``marketlake.plans.bonds``);
* prices: loosely written tickers resolve to market symbols and end-of-day
  prices aligned to the Turkish business calendar (``marketlake.plans.prices``);
* offerings: landed listing and company pages keep an insert-only registry of
  public offerings current (``marketlake.plans.ipos``).

Every step is a DataFrame-to-DataFrame function. Records a step cannot turn
into output go to a rejects table with a reason instead of failing the job.
"""

__version__ = "0.1.0"
