"""Named jobs, each a function of (spark, root) over the stored crawl tables."""
