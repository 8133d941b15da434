"""Discover and track recurring phrases in large log streams with Spark.

The package is a set of ``DataFrame -> DataFrame`` building blocks and the jobs
composed from them:

* ``functions``  column expressions (whitespace stripping, tokens, envelopes, time buckets)
* ``sources``    readers and writers for log files, the message topic and the pattern tables
* ``operators``  mining, dictionary, matching, rollup and tail operators
* ``plans``      batch jobs that read the stored tables and return result DataFrames
* ``streaming``  Structured Streaming versions of the miner, matcher, rollup, tail and producer
"""

from logmotifs.params import Params

__all__ = ["Params"]
