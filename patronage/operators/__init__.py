"""DataFrame-to-DataFrame building blocks. They read and write no input or output tables of their own.

Any one customer, label or repeated row may hold a large part of a table. So purchases are reduced by a
partial aggregation before they are shuffled, and a window or list per customer only ever spans something
that cannot grow with the data: days, months or labels.

Most operators are lazy. Those that pick a strategy by measuring, or need a value from the data, run a job.
"""
