"""DataFrame-to-DataFrame operators.

Tickets are the only large input, so every operator first reduces them with a map-side aggregation. Window
functions run only on aggregated data, over partitions whose size does not grow with the ticket count, such as
the carriers in one market. Operators that reuse an intermediate result persist it with ``materialize``, so
calling them can trigger Spark jobs.
"""
