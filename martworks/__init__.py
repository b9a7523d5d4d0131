"""martworks: retail sales landing data to reporting marts, on Spark.

The package turns landed CSV sales files into typed facts, joins them to the
customer, store and sales-team dimensions, and builds the customer and
sales-team marts, the load ledger and a set of sales reports. Every job is a
plain DataFrame plan, so Catalyst and AQE choose the physical strategy.

Layout:
    functions/   column expressions (cell parsing, month keys, names)
    sources/     table loading, landing-folder scans, JDBC and file sinks
    operators/   DataFrame -> DataFrame building blocks and reports
    plans/       end-to-end batch jobs (load run, publish, merge, resume)
    streaming/   Structured Streaming versions of the load and marts
"""

__version__ = "0.1.0"
