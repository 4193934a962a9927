"""storeledger: retail order analytics and bulk order processing on Spark DataFrames.

The package works over four store tables (products, customers, purchase_orders,
order_details) and the raw inputs of the order jobs (basket requests, quantity
changes, a stream of new order lines, customer signups and removal requests).

Layout:

* ``sources``   -- declared schemas, table loading and writing.
* ``functions`` -- column expressions: basket parsing, rule predicates.
* ``operators`` -- DataFrame -> DataFrame building blocks (reports, checks,
  table changes, stock allocation, sketches, skew-safe sequence operators).
* ``plans``     -- jobs that read a table folder, run operators and write results.
* ``streaming`` -- Structured Streaming versions of the change and order jobs.
"""

__version__ = "0.1.0"
