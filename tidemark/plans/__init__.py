"""Named jobs over the shop's feeds.

Every job is a function ``(spark, base_dir) -> DataFrame`` that reads the feeds
it needs from ``base_dir`` and returns its result lazily.  Where plain SQL can
state the result, the module keeps that SQL beside the job as a constant named
for what it computes; the tests compare the two.
"""
