"""Jobs: loading the feed, building report tables and the analytics on them.

Every public job that takes ``(spark, feed_dir)`` reads the raw feed tables in
``feed_dir`` and returns a DataFrame; the caller decides when to run it.
"""
