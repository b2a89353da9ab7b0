"""rentlens: a rental-listing crawl turned into clean tables and reports, on Spark.

Subpackages: ``functions`` (Column functions), ``operators`` (DataFrame
operators), ``sources`` (readers, HTML extraction, writers), ``plans`` (the
named jobs over a folder of stored crawl tables) and ``streaming``
(Structured Streaming jobs). Site-specific values live in ``vocab``.
"""
