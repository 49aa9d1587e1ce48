"""hiresignal: a PySpark analytics engine for technology job-market data.

The package turns landed raw inputs (API responses, crawled pages, scraped
postings, search-interest points and survey answers) into cleaned silver
tables, a star-schema warehouse and analytic reports.  Every step is a
DataFrame function, so Catalyst plans and distributes the work.

Subpackages:

* ``sources``   readers, payload screening and decoders, writers and upserts
* ``functions`` column expressions for the cleaning and scoring rules
* ``operators`` reusable relational building blocks (dedup, top-n, paging)
* ``plans``     silver loads, warehouse build and the reports over them
* ``streaming`` incremental versions of the loads on Structured Streaming
"""

from hiresignal.session import AS_OF, build_session

__all__ = ["AS_OF", "build_session"]
